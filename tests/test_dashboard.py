"""The published dashboard against the single analyses."""

import pytest

from veredas.plans import analytics, dashboard
from veredas.sources.releases import new_release, released


def test_answers_equal_the_single_analyses(spark, odd, tmp_path):
    out = str(tmp_path)
    long = dashboard.publish_dashboard(spark, odd, out).collect()
    for name, key in dashboard.QUESTIONS.items():
        expected = getattr(analytics, name)(spark, odd)
        published = dashboard.published_answer(spark, out, name).select(expected.columns)
        assert sorted(map(repr, published.collect())) == sorted(map(repr, expected.collect()))
        assert len([r for r in long if r["analysis"] == name]) == expected.count() * (len(expected.columns) - len(key))
    groups = {(r["analysis"], r["grp"]) for r in long}
    assert {("headline_kpis", "all"), ("attendance_by_outcome", "Não aprovado"), ("approval_rate_by_year", "2023")} <= groups
    assert any(a == "category_counts" and g.startswith("chamada/") for a, g in groups)

    before = released(spark, out)
    again = dashboard.publish_dashboard(spark, odd, out).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, long)) and released(spark, out) != before


def test_unfinished_refresh_is_not_seen(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        released(spark, str(tmp_path))
    spark.range(1).write.parquet(f"{new_release(str(tmp_path))}/answers/headline_kpis")
    with pytest.raises(FileNotFoundError):
        dashboard.published_answer(spark, str(tmp_path), "headline_kpis")
