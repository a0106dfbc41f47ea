"""Analyses against pandas brute force over the curated tables of the small and odd sets."""

import numpy as np
import pandas as pd
import pytest

from veredas.plans import analytics
from veredas.plans.curation import SchoolDataset


def curated(spark, source_dir, name):
    return SchoolDataset(spark, source_dir).curated(name).toPandas()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request, spark):
    source_dir = request.getfixturevalue(request.param)
    names = ["matriculas", "aprovacoes", "presencas_aulas", "resultados_sim", "simulados"]
    return source_dir, {n: curated(spark, source_dir, n) for n in names}


def approved_ids(t):
    return set(t["aprovacoes"]["aluno_id"])


def test_attendance_rate(spark, tables):
    source_dir, t = tables
    att = t["presencas_aulas"]
    exp = att.assign(a=att["status_presenca"].isin(["Presente", "Atrasado"])).groupby("aluno_id")["a"].agg(["count", "mean"])
    got = analytics.attendance_rate(spark, source_dir).toPandas().set_index("aluno_id")
    assert len(got) == len(exp)
    assert np.allclose(got.loc[exp.index, "taxa_presenca"], exp["mean"])
    assert (got.loc[exp.index, "n_presencas"] == exp["count"]).all()


def test_attendance_by_outcome(spark, tables):
    source_dir, t = tables
    att = t["presencas_aulas"]
    rate = att.assign(a=att["status_presenca"].isin(["Presente", "Atrasado"])).groupby("aluno_id")["a"].mean()
    frame = rate.to_frame("r").assign(ap=lambda d: d.index.isin(approved_ids(t)))
    got = {r.aprovado: r for r in analytics.attendance_by_outcome(spark, source_dir).collect()}
    for flag, grp in frame.groupby("ap"):
        assert got[flag].n_students == len(grp)
        assert got[flag].mean_taxa == pytest.approx(np.round(grp["r"].mean(), 3), abs=1e-9)
        assert got[flag].median_taxa == pytest.approx(np.round(grp["r"].median(), 3), abs=1e-9)


def test_outcome_by_tenure_and_churn(spark, tables):
    source_dir, t = tables
    m = t["matriculas"]
    per = m.groupby("aluno_id").agg(tenure=("ano", "nunique"), n=("ano", "size"))
    per["ap"] = per.index.isin(approved_ids(t))
    exp = per.groupby("tenure")["ap"].agg(["size", "mean"])
    got = analytics.outcome_by_tenure(spark, source_dir).toPandas().set_index("tenure")
    assert (got.loc[exp.index, "n_students"] == exp["size"]).all()
    assert np.allclose(got.loc[exp.index, "taxa_pct"], np.round(100 * exp["mean"], 1))
    churn = m[m["ano"].notna()].assign(c=m["status_matricula"] == "Cancelada").groupby("ano")["c"].mean()
    got_churn = analytics.churn_by_year(spark, source_dir).toPandas().set_index("ano")
    assert np.allclose(got_churn.loc[churn.index, "pct_cancelada"], np.round(100 * churn, 1))


def test_subject_performance(spark, tables):
    source_dir, t = tables
    r = t["resultados_sim"]
    graded = r[r["nota"].notna()].merge(t["simulados"][["simulado_id", "materia"]], on="simulado_id")
    exp = graded.groupby("materia", dropna=False)["nota"].agg(["mean", "size"])
    got = analytics.subject_performance(spark, source_dir).toPandas()
    assert sorted(got["provas"]) == sorted(exp["size"])
    assert list(got["nota_media"]) == sorted(got["nota_media"], reverse=True)


def test_first_last_change(spark, tables):
    source_dir, t = tables
    r = t["resultados_sim"]
    g = r[r["nota"].notna()].copy()
    g["undated"] = g["inicio_simulado"].isna()
    g = g.sort_values(["aluno_id", "undated", "inicio_simulado", "resultado_id"])
    agg = g.groupby("aluno_id")["nota"].agg(["size", "first", "last"])
    agg = agg[agg["size"] >= 5]
    got = analytics.first_last_change(spark, source_dir).toPandas().set_index("aluno_id")
    assert set(got.index) == set(agg.index)
    assert np.allclose(got.loc[agg.index, "delta"], agg["last"] - agg["first"])


def test_box_summary_counts(spark, sf001):
    rows = analytics.box_summary(spark, sf001).collect()
    for r in rows:
        assert r.whisker_low <= r.median <= r.whisker_high or r.n == 1
        assert 0 <= r.n_outliers <= r.n


def test_selected_years_filter_after_rates(spark, sf001):
    full = {r.ano: r for r in analytics.approval_rate_by_year(spark, sf001).collect()}
    some = analytics.approval_rate_selected_years(spark, sf001, [2022, 2024]).collect()
    assert all(r.ano in (2022, 2024) and r == full[r.ano] for r in some)
    assert analytics.approval_rate_selected_years(spark, sf001).count() == len(full)


def test_orphan_rows_add_up_to_profile(spark, tables):
    from veredas.plans import profiling

    source_dir, _ = tables
    counts = {(r.table, r.column): r.n_orphans for r in profiling.profile_orphans(spark, source_dir).collect()}
    listed = profiling.orphan_rows(spark, source_dir).groupBy("table", "column").count().collect()
    listed = {(r.table, r.column): r["count"] for r in listed}
    assert {k: v for k, v in counts.items() if v} == listed


def test_approval_rate_by_channel(spark, tables):
    source_dir, t = tables
    students = curated(spark, source_dir, "estudantes")[["aluno_id", "canal_captacao"]]
    enrolled = t["matriculas"][["aluno_id"]].drop_duplicates().merge(students, on="aluno_id", how="left")
    enrolled["ap"] = enrolled["aluno_id"].isin(approved_ids(t))
    exp = enrolled.groupby("canal_captacao", dropna=False)["ap"].agg(["size", "sum"])
    got = analytics.approval_rate_by_channel(spark, source_dir).toPandas()
    assert sorted(got["n_students"]) == sorted(exp["size"])
    assert got["n_approved"].sum() == exp["sum"].sum()


def test_subject_dispersion_brute_force(spark, tables):
    source_dir, t = tables
    r = t["resultados_sim"]
    graded = r[r["nota"].notna()].merge(
        t["simulados"][t["simulados"]["materia"].notna()][["simulado_id", "materia"]], on="simulado_id"
    )
    exp = graded.groupby("materia")["nota"].agg(["mean", "std", "size"])
    got = analytics.subject_dispersion(spark, source_dir).toPandas().set_index("materia")
    assert sorted(got.index) == sorted(exp.index)
    assert np.allclose(got.loc[exp.index, "media"], np.round(exp["mean"], 1))
    sd = np.round(exp["std"], 1)
    assert np.allclose(got.loc[exp.index, "desvio"].fillna(-1), sd.fillna(-1))
    assert (got.loc[exp.index, "provas"] == exp["size"]).all()
