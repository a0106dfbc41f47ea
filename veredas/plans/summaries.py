"""Summaries that reports drill into: approvals with every subtotal, and distinct students over any
range of years from small saved sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.curation import SchoolDataset
from veredas.session import run_folder


def approvals_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approvals by exam year, university and seat type, with the subtotals of every subset of these.

    ``todos_anos``, ``todas_universidades`` and ``todas_vagas`` tell a subtotal, whose column is null
    as well, from a missing value. A student approved in several groups counts once in a subtotal."""
    totals = {"ano_vestibular": "todos_anos", "universidade": "todas_universidades", "modalidade_vaga": "todas_vagas"}
    cube = SchoolDataset(spark, source_dir).curated("aprovacoes").cube(*totals)
    return cube.agg(
        *[(F.grouping(column) == 1).alias(name) for column, name in totals.items()],
        F.count("*").alias("n_aprovacoes"),
        F.count_distinct("aluno_id").alias("n_alunos"),
        F.avg("nota_final_vestibular").alias("nota_media"),
    )


def save_student_sketches(enrolments: DataFrame, sketch_dir: str, precision: int = 14) -> None:
    """Adds one sketch of the distinct students per year of ``enrolments`` to those in ``sketch_dir``.

    Sketches merge without loss, and a student counts once however often they are added. So new
    enrolments can be added alone, and a repeated run changes nothing."""
    sketches = enrolments.where("ano IS NOT NULL").groupBy("ano").agg(F.hll_sketch_agg("aluno_id", precision).alias("sketch"))
    sketches.coalesce(1).write.mode("append").parquet(sketch_dir)


def distinct_students_by_period(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """The approximate number of distinct students for every range of years, from ``de`` to ``ate``,
    out of the saved sketches alone. The standard error is below 1 %."""
    per_year = spark.read.parquet(sketch_dir).groupBy("ano").agg(F.hll_union_agg("sketch").alias("sketch"))
    years = F.array(*[F.lit(r.ano) for r in per_year.select("ano").orderBy("ano").collect()]).cast("array<bigint>")
    ranges = per_year.select("ano", "sketch", F.explode(F.filter(years, lambda y: y <= F.col("ano"))).alias("de"))
    ranges = ranges.select("de", F.explode(F.filter(years, lambda y: y >= F.col("ano"))).alias("ate"), "sketch")
    return ranges.groupBy("de", "ate").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("alunos_approx"))


def approx_distinct_students_by_period(spark: SparkSession, source_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Saves the yearly sketches of all curated enrolments, and answers every range of years from them."""
    folder = sketch_dir or run_folder(spark, "student_sketches")
    save_student_sketches(SchoolDataset(spark, source_dir).curated("matriculas"), folder)
    return distinct_students_by_period(spark, folder)


# SQL (DuckDB, raw tables as views in file order) stating the approvals with their subtotals.
APPROVALS_WITH_SUBTOTALS_SQL = f"""
WITH a AS (SELECT aluno_id, {R.integer('ano_vestibular')} AS ano, upper(nullif({R.key('universidade')}, '')) AS uni,
                  {R.canonical('modalidade_vaga', D.SEAT_TYPES, D.NOT_INFORMED)} AS vaga, {R.number('nota_final_vestibular')} AS nota
           FROM {R.first_per_key('aprovacoes_vestibular', 'aprovacao_id', R.key('chamada') + " <> 'cadastro duplicado'")})
SELECT ano, uni, vaga, grouping(ano) = 1, grouping(uni) = 1, grouping(vaga) = 1,
       count(*), count(DISTINCT aluno_id), avg(nota)
FROM a GROUP BY CUBE (ano, uni, vaga)
"""
