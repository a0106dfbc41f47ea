"""Values of checks, audits, cleaned rows and statistics, on planted rows or against pandas."""

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import SCHOOL_TABLES
from veredas.operators.contracts import ColumnRule, TableContract, evaluate
from veredas.plans import analytics, curation, propensity
from veredas.plans.curation import SchoolDataset


def test_every_check_reports_its_planted_failure(spark):
    rows = [("a", 1, "x"), ("a", 11, "x"), (None, None, None), ("b", -1, "y"), ("c", 10, "x"), ("d", -1, "y")]
    table = spark.createDataFrame(rows, "id string, n int, label string")
    text = T.StringType()
    rules = [
        ColumnRule("id", text, not_null=True, unique=True),
        ColumnRule("n", T.IntegerType(), low=0, high=10),
        ColumnRule("label", text, allowed=["x"]),
        ColumnRule("label", T.LongType()),
        ColumnRule("missing", text, not_null=True),
    ]
    got = evaluate({"t": table}, [TableContract("t", rules), TableContract("absent", rules)]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [
            ("t", "id", "not_null", None),
            ("t", "id", "unique", "a"),
            ("t", "n", "range", "-1"),
            ("t", "n", "range", "11"),
            ("t", "label", "in_set", "y"),
            ("t", "label", "type", None),
            ("t", "missing", "present", None),
        ],
        key=repr,
    )


def test_audit_counts_planted_corrections(spark, sf001, tmp_path):
    before = {tuple(r)[:3]: r.n_rows for r in curation.cleaning_audit(spark, sf001).collect()}
    for name in SCHOOL_TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    enrolments = pq.read_table(tmp_path / "matriculas.parquet")
    row = enrolments.slice(0, 1).to_pylist()[0]
    # Made-up enrolments: three without an id, two repeats of a known one, and an impossible score.
    added = [{**row, "matricula_id": None, "nota_diagnostico": "50"}] * 3 + [{**row, "nota_diagnostico": "1"}, {**row, "nota_diagnostico": "101"}]
    pq.write_table(pa.concat_tables([enrolments, pa.Table.from_pylist(added, enrolments.schema)]), tmp_path / "matriculas.parquet")
    after = {tuple(r)[:3]: r.n_rows for r in curation.cleaning_audit(spark, str(tmp_path)).collect()}
    changes = {k: after[k] - n for k, n in before.items() if after[k] != n}
    assert changes == {("matriculas", "duplicate_key", "matricula_id"): 4, ("matriculas", "outlier_nulled", "nota_diagnostico"): 1}
    rows = len(enrolments) + 5
    kept = SchoolDataset(spark, str(tmp_path)).curated("matriculas").count()
    assert curation.removed_by_dedup(spark, str(tmp_path)).first().n_removed == rows - kept


def cleaned(spark, tmp_path, name, query, row):
    """The cleaned form of one made-up raw row."""
    columns = pq.read_schema(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet").names
    pq.write_table(pa.Table.from_pylist([{c: row.get(c, "") for c in columns}], pa.schema([(c, pa.string()) for c in columns])), tmp_path / f"{name}.parquet")
    return query(spark, str(tmp_path)).first().asDict()


def test_cleaned_teacher_and_student(spark, tmp_path):
    teacher = {
        "professor_id": "PRO1", "nome_professor": "  ana\tDE  souza ", "email_professor": " Ana@X.BR ", "materia_principal": "MATEMATICA.",
        "materias_ensina": "fisica;; Artes ;Mat.", "data_contratacao": "03-16-2023", "status_professor": "ativo", "unidade_base": "?",
        "carga_horaria_semanal": "20,0", "observacoes": " \n ",
    }
    got = cleaned(spark, tmp_path, "professores", curation.clean_teachers, teacher)
    assert got == {
        "professor_id": "PRO1", "nome_professor": "Ana De Souza", "email_professor": "ana@x.br", "materia_principal": "Matemática",
        "materias_ensina": "Física; Artes; Matemática", "data_contratacao": dt.date(2023, 3, 16), "status_professor": "Ativo", "unidade_base": None,
        "carga_horaria_semanal": 20, "observacoes": None,
    }
    student = {
        "aluno_id": "ALU1", "nome_aluno": "JOÃO", "cpf_ficticio": "000.111.222-3", "email_aluno": "", "telefone": " 1  2 ", "data_nascimento": "31/02/2007",
        "cidade": "vila  nova", "escola_origem": "PUBLICA", "data_cadastro": "05/03/2023", "canal_captacao": "-",
    }
    got = cleaned(spark, tmp_path, "estudantes", curation.clean_students, student)
    assert got == {
        "aluno_id": "ALU1", "nome_aluno": "João", "cpf_ficticio": "00001112223", "email_aluno": None, "telefone": "1 2", "data_nascimento": None,
        "cidade": "Vila Nova", "escola_origem": "Pública", "data_cadastro": dt.date(2023, 3, 5), "canal_captacao": "Não informado",
    }


@pytest.fixture(scope="module")
def rates(spark, odd):
    ds = SchoolDataset(spark, odd)
    per_student = analytics.attendance_rate(spark, odd).toPandas()
    approved = {r.aluno_id for r in curation.approved_students(ds).collect()}
    return per_student.assign(aprovado=per_student["aluno_id"].isin(approved))


def test_point_biserial_values(spark, odd, rates):
    row = analytics.point_biserial(spark, odd).first().asDict()
    r = np.corrcoef(rates["aprovado"], rates["taxa_presenca"])[0, 1]
    n = len(rates)
    # The two-sided tail of Student's t, by adding up its density.
    t = abs(r) * np.sqrt((n - 2) / (1 - r * r))
    x = np.linspace(0, 400, 4_000_001)
    density = (1 + x * x / (n - 2)) ** (-(n - 1) / 2)
    p = density[x >= t].sum() / density.sum()
    values = [v for v in row.values() if isinstance(v, float)]
    assert any(abs(v - r) < 1e-9 for v in values) and any(abs(v - p) < 1e-4 for v in values)


def test_box_summary_values(spark, odd, rates):
    got = {(r.series, r.grp): r for r in analytics.box_summary(spark, odd).collect()}
    for flag, values in (100 * rates["taxa_presenca"]).groupby(rates["aprovado"]):
        row = got["attendance_by_outcome", "Aprovado" if flag else "Não aprovado"]
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1) - 1e-9) & (values <= q3 + 1.5 * (q3 - q1) + 1e-9)]
        assert np.allclose([row.q1, row.median, row.q3, row.whisker_low, row.whisker_high], [q1, median, q3, inside.min(), inside.max()])
        assert (row.n, row.n_outliers) == (len(values), len(values) - len(inside))


def test_teacher_performance_and_approximate_queries(spark, odd):
    ds = SchoolDataset(spark, odd)
    results, exams = (ds.curated(n).toPandas() for n in ("resultados_sim", "simulados"))
    graded = results[results["nota"].notna()].merge(exams[["simulado_id", "professor_id", "materia"]], on="simulado_id")
    by_teacher = graded.groupby("professor_id")["nota"].agg(["size", "mean"])
    set_by = exams.groupby("professor_id").size()
    rows = analytics.teacher_exam_performance(spark, odd).collect()
    assert {r.professor_id for r in rows} == {*set_by.index} & {r.professor_id for r in ds.curated("professores").collect()}
    for r in rows:
        n, mean = by_teacher.loc[r.professor_id] if r.professor_id in by_teacher.index else (0, None)
        assert (r.n_simulados, r.n_graded) == (set_by[r.professor_id], n)
        assert r.nota_media is None if mean is None else abs(r.nota_media - mean) < 1e-9

    for r in analytics.approx_score_quantiles_by_subject(spark, odd).collect():
        scores = np.sort(graded.loc[graded["materia"] == r.materia, "nota"])
        assert r.n_graded == len(scores)
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.searchsorted(scores, value), np.searchsorted(scores, value, "right")
            assert ranks[0] - 1 - len(scores) / 10_000 <= share * len(scores) <= ranks[1] + 1 + len(scores) / 10_000
    enrolled = ds.curated("matriculas").toPandas().dropna(subset=["ano"]).groupby("ano")["aluno_id"].nunique()
    got = {r[0]: r[1] for r in analytics.approx_distinct_students_by_year(spark, odd).collect()}
    assert got.keys() == {*enrolled.index} and all(abs(got[y] - n) <= max(2, 0.05 * n) for y, n in enrolled.items())


def test_prepared_features(spark, odd):
    raw = propensity.student_features(spark, odd).toPandas().set_index("aluno_id").sort_index()
    numbers = raw[propensity.NUMERIC].astype(float).replace([np.inf, -np.inf], np.nan)
    filled = numbers.fillna(numbers.median())
    got = propensity.impute_median(spark, odd).toPandas()
    for feature, rows in got.groupby("feature"):
        rows = rows.set_index("aluno_id").sort_index()
        assert np.allclose(rows["value"], filled[feature]) and (rows["imputed"] == numbers[feature].isna()).all()
        assert (rows["has_indicator"] == numbers[feature].isna().any()).all()

    missing = numbers.isna().astype(float).add_prefix("missingindicator_").loc[:, numbers.isna().any().to_numpy()]
    columns = pd.concat([filled, missing], axis=1)
    expected = (columns - columns.mean()) / columns.std(ddof=0).replace(0, 1)
    got = propensity.standardize(spark, odd).toPandas().pivot(index="aluno_id", columns="feature", values="z").sort_index()
    assert {*got.columns} == {*expected.columns} and np.allclose(got[expected.columns], expected)

    got = propensity.one_hot(spark, odd).toPandas()
    for feature in propensity.CATEGORICAL:
        labels = raw[feature].fillna("Não informado")
        rows = got[got["feature"] == feature].pivot(index="aluno_id", columns="level", values="indicator").sort_index()
        assert {*rows.columns} == {*labels} and (rows.idxmax(axis=1) == labels).all() and (rows.sum(axis=1) == 1).all()


def test_a_planted_signal_matters_most(spark, sf001):
    students = propensity.student_features(spark, sf001)
    # Half of the students get a label that their exam mean tells.
    planted = students.withColumn("nota_sim_media", F.pmod(F.xxhash64("aluno_id"), F.lit(100)).cast("double"))
    planted = propensity.checkpointed(planted.withColumn("aprovado", (F.col("nota_sim_media") > 50).cast("int")))
    model = propensity.fit_logistic_model(planted, propensity.full_preparation(planted))
    drops = propensity.permutation_drops(planted, model, repeats=5).groupBy("feature").agg(F.avg("drop").alias("d")).orderBy(F.desc("d")).collect()
    assert drops[0].feature == "nota_sim_media" and drops[0].d > 0.3 and all(r.d < 0.1 for r in drops[1:])
