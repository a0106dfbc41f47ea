"""Yearly series, re-enrolment, attendance trends and capture quality against pandas."""

import numpy as np
import pandas as pd
import pytest

from veredas.plans import analytics, profiling
from veredas.plans.curation import SchoolDataset


@pytest.fixture(scope="module")
def tables(spark, odd):
    ds = SchoolDataset(spark, odd)
    return {name: ds.curated(name).toPandas() for name in ("matriculas", "aprovacoes", "aulas", "presencas_aulas")}


def test_aligned_years(spark, odd, tables):
    got = analytics.align_periods(spark, odd).toPandas().set_index("ano")
    enrolled = tables["matriculas"].groupby("ano")["aluno_id"].nunique()
    approved = tables["aprovacoes"].groupby("ano_vestibular")["aluno_id"].nunique()
    both = pd.DataFrame({"matriculados": enrolled, "aprovados": approved})
    assert [*got.index] == sorted(both.index)
    pd.testing.assert_frame_equal(got[["matriculados", "aprovados"]].astype(float), both.astype(float), check_names=False, check_index_type=False)
    rate = (100 * both["aprovados"] / both["matriculados"]).round(1)
    assert np.allclose(got["taxa_pct"].astype(float), rate, equal_nan=True)


def test_reenrolment(spark, odd, tables):
    enrolled = {(r.aluno_id, r.ano) for r in tables["matriculas"].dropna(subset=["ano"]).itertuples()}
    approved = {(r.aluno_id, r.ano_vestibular) for r in tables["aprovacoes"].itertuples()}
    for r in analytics.reenrolment_by_year(spark, odd).collect():
        students = [s for s, year in enrolled if year == r["ano"]]
        left = [s for s in students if (s, r["ano"]) not in approved]
        back = [s for s in left if (s, r["ano"] + 1) in enrolled]
        assert (r["n_students"], r["n_not_approved"], r["n_returned"]) == (len(students), len(left), len(back))
        assert r["return_pct"] == (round(100 * len(back) / len(left), 1) if left else None)


def test_attendance_trend(spark, odd, tables):
    rows = tables["presencas_aulas"].merge(tables["aulas"][["aula_id", "data_aula"]].dropna(), on="aula_id")
    rows["mes"] = pd.to_datetime(rows["data_aula"]).dt.to_period("M").dt.to_timestamp().dt.date
    rows["on"] = rows["status_presenca"].isin(["Presente", "Atrasado"]).astype(float)
    expected = rows.groupby(["aluno_id", "mes"])["on"].agg(["size", "mean"]).reset_index()
    expected["before"] = expected.groupby("aluno_id")["mean"].shift()
    got = analytics.attendance_decline(spark, odd).toPandas().sort_values(["aluno_id", "mes"])
    assert [*zip(got["aluno_id"], got["mes"], got["n_presencas"])] == [*zip(expected["aluno_id"], expected["mes"], expected["size"])]
    assert np.allclose(got["taxa_presenca"], expected["mean"])
    assert np.allclose(got["queda"].astype(float), expected["before"] - expected["mean"], equal_nan=True)


def test_capture_quality(spark, odd):
    got = {(r["table"], r["column"]): r for r in profiling.source_capture_quality(spark, odd).collect()}
    assert not any(column.endswith("_id") or column == "professor_nome_informado" for _, column in got)
    raw = pd.read_parquet(f"{odd}/resultados_simulados.parquet")["nota"].fillna("").str.strip()
    number = pd.to_numeric(raw.str.replace(",", "."), errors="coerce")
    score = got["resultados_simulados", "nota"]
    assert (score["n_rows"], score["n_blank"]) == (len(raw), (raw == "").sum())
    assert score["n_unusable"] == ((raw != "") & ~number.between(0, 100)).sum()
