"""New students scored by a saved model."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import SCHOOL_TABLES
from veredas.plans import propensity, scoring
from veredas.plans.curation import SchoolDataset


def optimum(design, label, weight):
    """Coefficients and intercept at the exact optimum, by Newton steps."""
    x = np.hstack([design, np.ones((len(design), 1))])
    beta, penalty = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = penalty * beta + x.T @ (weight * (p - label))
        beta -= np.linalg.solve(np.diag(penalty) + x.T @ (x * (weight * p * (1 - p))[:, None]), gradient)
    return beta


def test_approvals_of_new_students_change_nothing(spark, sf001, tmp_path):
    before = {r["aluno_id"]: r["p"] for r in scoring.score_new_students(spark, sf001, 2023, str(tmp_path / "a")).collect()}
    copy = tmp_path / "copy"
    os.makedirs(copy)
    for name in SCHOOL_TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", copy / f"{name}.parquet")
    approvals = pq.read_table(copy / "aprovacoes_vestibular.parquet")
    # Made-up approvals of every new student.
    added = [{**approvals.slice(0, 1).to_pylist()[0], "aprovacao_id": f"new{i}", "aluno_id": a, "chamada": "1"} for i, a in enumerate(before)]
    pq.write_table(pa.concat_tables([approvals, pa.Table.from_pylist(added, approvals.schema)]), copy / "aprovacoes_vestibular.parquet")
    after = {r["aluno_id"]: r["p"] for r in scoring.score_new_students(spark, str(copy), 2023, str(tmp_path / "b")).collect()}
    assert before and after.keys() == before.keys()
    assert all(abs(after[a] - p) < 1e-6 for a, p in before.items())


def test_saved_model_keeps_odd_levels(spark, tmp_path):
    rows = [(f"s{i}", *[float(i % 5 + f) if (i + f) % 7 else None for f in range(8)], level, "x", i % 2) for i, level in enumerate(["it's", 'a"b\\', None, "é"] * 10)]
    names = ["aluno_id", *propensity.NUMERIC, *propensity.CATEGORICAL, "aprovado"]
    students = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n in ('aluno_id', *propensity.CATEGORICAL) else 'int' if n == 'aprovado' else 'double'}" for n in names))
    model = propensity.fit_logistic_model(students, propensity.full_preparation(students))
    scoring.save_model(spark, model, str(tmp_path))
    loaded = scoring.load_model(spark, str(tmp_path))
    assert loaded == model or (loaded.coefficients, loaded.intercept, loaded.prep.columns()) == (model.coefficients, model.intercept, model.prep.columns())
    unseen = students.withColumn("escola_origem", F.lit("never seen")).limit(1)
    assert 0 < scoring.score_with_saved_model(spark, unseen, str(tmp_path)).first()["p"] < 1


def test_contact_list_names_those_who_left(spark, odd):
    ds = SchoolDataset(spark, odd)
    enrolments, approvals, students = (ds.curated(n).toPandas() for n in ("matriculas", "aprovacoes", "estudantes"))
    of = lambda rows, column, year: {*rows.loc[rows[column] == year, "aluno_id"]}
    for year in (2023, 2025):
        rows = scoring.retention_contact_list(spark, odd, year).collect()
        left = of(enrolments, "ano", year) - of(enrolments, "ano", year + 1) - of(approvals, "ano_vestibular", year)
        assert len(rows) == len(left) and {r["aluno_id"] for r in rows} == left
        assert [r["score"] for r in rows] == sorted(r["score"] for r in rows)
        years = enrolments.groupby("aluno_id")["ano"].nunique()
        names = students.set_index("aluno_id")["nome_aluno"]
        assert all(r["tenure"] == years[r["aluno_id"]] and r["nome_aluno"] == names.get(r["aluno_id"]) for r in rows)
