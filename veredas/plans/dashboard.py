"""The dashboard refresh: curated tables saved, its questions answered from them, answers published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.plans import analytics
from veredas.plans.curation import CuratedFolder
from veredas.plans.datasets import curated_tables, register_views
from veredas.session import job_folder
from veredas.sources import write_parquet
from veredas.sources.releases import new_release, release, released

#: Asked over the views of the saved tables. Starts from the approvals: a year without any is absent.
APPROVAL_RATE_BY_YEAR = """
WITH enrolled AS (SELECT ano, count(DISTINCT aluno_id) AS matriculados FROM matriculas GROUP BY ano),
     approved AS (SELECT ano_vestibular AS ano, count(DISTINCT aluno_id) AS aprovados,
                         avg(nota_final_vestibular) AS nota
                  FROM aprovacoes GROUP BY ano_vestibular)
SELECT ano, matriculados, aprovados,
       round(try_divide(100D * aprovados, matriculados) * 10, 0) / 10 AS taxa_pct,
       round(nota * 10, 0) / 10 AS nota_media
FROM approved LEFT JOIN enrolled USING (ano)
"""

#: Results are added up per exam before they meet the exams.
SUBJECT_PERFORMANCE = """
WITH graded AS (SELECT simulado_id, sum(nota) AS total, count(nota) AS n
                FROM resultados_sim WHERE nota IS NOT NULL GROUP BY simulado_id)
SELECT materia, round(sum(total) / sum(n) * 10, 0) / 10 AS nota_media, sum(n) AS provas
FROM graded JOIN simulados USING (simulado_id) GROUP BY materia
"""

#: The dashboard's questions, and the columns that tell the rows of an answer apart.
QUESTIONS = {
    "headline_kpis": [],
    "approval_rate_by_year": ["ano"],
    "attendance_by_outcome": ["aprovado"],
    "subject_performance": ["materia"],
    "outcome_by_tenure": ["tenure"],
    "category_counts": ["dimension", "value"],
    "mode_by_year": ["ano", "modalidade"],
}


def answers(spark: SparkSession, saved: CuratedFolder) -> dict[str, DataFrame]:
    """The answer to each question, from the saved tables alone. Leaves SQL views of them."""
    register_views(spark, saved)
    asked = {"approval_rate_by_year": spark.sql(APPROVAL_RATE_BY_YEAR), "subject_performance": spark.sql(SUBJECT_PERFORMANCE)}
    return {name: asked[name] if name in asked else getattr(analytics, name)(spark, saved) for name in QUESTIONS}


def in_long_form(name: str, answer: DataFrame) -> DataFrame:
    """``analysis``, ``grp``, ``metric`` and ``value`` for every number of an answer."""
    key = QUESTIONS[name]
    labels = [analytics.outcome_label(F.col(k)) if k == "aprovado" else F.col(k).cast("string") for k in key]
    group = F.concat_ws("/", *labels) if len(key) > 1 else [*labels, F.lit("all")][0]
    metrics = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in answer.columns if c not in key]
    return answer.select(F.lit(name).alias("analysis"), group.alias("grp"), F.inline(F.array(*metrics)))


def publish_dashboard(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curates and saves the nine tables, answers the dashboard's questions from what was saved, and
    publishes one table per question. Returns all answers in one long table.

    Saved tables and answers appear together: until the refresh is complete, ``published_answer``
    gives those of the last one. An answer's missing key is a null ``grp``."""
    out = output_dir or job_folder(spark, "dashboard", source_dir)
    folder = new_release(out)
    for name, table in curated_tables(spark, source_dir).items():
        write_parquet(table, f"{folder}/parquet/{name}")
    for name, answer in answers(spark, CuratedFolder(folder)).items():
        write_parquet(answer.coalesce(1), f"{folder}/answers/{name}")
    release(spark, out, folder)
    return reduce(DataFrame.unionByName, [in_long_form(name, published_answer(spark, out, name)) for name in QUESTIONS])


def published_answer(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The answer to question ``name`` that was published last."""
    return spark.read.parquet(f"{released(spark, output_dir)}/answers/{name}")
