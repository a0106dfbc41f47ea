"""Analyses that put the school's tables on one time line: what was in force when, and what happened
while something else ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veredas.operators.timejoins import join_intervals, latest_before
from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.analytics import was_attended
from veredas.plans.curation import SchoolDataset


def enrolment_at_exam(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mock-exam result, the enrolment that the student had made last by the day of the exam, and
    how many days before. All three are null without one, and for undated results."""
    ds = SchoolDataset(spark, source_dir)
    day = F.to_date("inicio_simulado").alias("dia")
    results = ds.curated("resultados_sim").select("resultado_id", "aluno_id", day)
    enrolments = ds.curated("matriculas").where("aluno_id <> ''").select("aluno_id", "data_matricula", "matricula_id", "oferta_id")
    last = latest_before(results, enrolments, "aluno_id", "dia", "data_matricula", ["matricula_id", "oferta_id"])
    days = F.datediff("dia", "latest.date").cast("long").alias("dias")
    return last.select("resultado_id", "aluno_id", "latest.matricula_id", "latest.oferta_id", days)


def offering_exam_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course offering: the mock exams of its subject held while it ran, and the number, students
    and mean score of the graded results that students enrolled in it had in those.

    Exams are counted per subject and day, and results per student, subject and day, before they
    meet the offerings: no exam's results are multiplied by the offerings that it fits."""
    ds = SchoolDataset(spark, source_dir)
    offerings = ds.curated("ofertas_curso").select("oferta_id", "materia", "data_inicio", "data_fim")
    exams = ds.curated("simulados").where("materia IS NOT NULL AND data_simulado IS NOT NULL").select("simulado_id", "materia", "data_simulado")
    dates = ["data_simulado", "data_inicio", "data_fim"]

    per_day = exams.groupBy("materia", "data_simulado").agg(F.count("*").alias("n"))
    held = join_intervals(per_day, offerings, ["materia"], *dates).groupBy("oferta_id").agg(F.sum("n").alias("n_simulados"))

    graded = ds.curated("resultados_sim").where("nota IS NOT NULL AND aluno_id <> '' AND simulado_id <> ''")
    scores = (
        graded.join(exams, "simulado_id")
        .groupBy("aluno_id", "materia", "data_simulado")
        .agg(F.count("*").alias("n"), F.sum("nota").alias("total"))
    )
    attending = ds.curated("matriculas").where("oferta_id <> ''").select("aluno_id", "oferta_id").distinct().join(offerings, "oferta_id")
    per_student = (
        join_intervals(scores, attending, ["aluno_id", "materia"], *dates)
        .groupBy("oferta_id", "aluno_id")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    scored = per_student.groupBy("oferta_id").agg(
        F.sum("n").alias("n_resultados"), F.count("*").alias("n_alunos"), (F.sum("total") / F.sum("n")).alias("nota_media")
    )
    counts = ["n_simulados", "n_resultados", "n_alunos"]
    found = offerings.select("oferta_id", "materia").join(held, "oferta_id", "left").join(scored, "oferta_id", "left")
    return found.na.fill(0, counts).select("oferta_id", "materia", *counts, "nota_media")


def attendance_last_28_days(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Per student and day with classes: the attendance records of the last ``days`` days, that day
    included, and the share attended. Records of unknown or undated classes are left out.

    Records are added up per day first, so that a student has one row a day in the moving window,
    however many records stand behind it."""
    ds = SchoolDataset(spark, source_dir)
    classes = ds.curated("aulas").where("data_aula IS NOT NULL").select("aula_id", F.col("data_aula").alias("dia"))
    per_day = (
        ds.curated("presencas_aulas")
        .join(classes, "aula_id")
        .groupBy("aluno_id", "dia")
        .agg(F.count("*").alias("n"), F.sum(was_attended(F.col("status_presenca"))).alias("n_attended"))
    )
    recent = Window.partitionBy("aluno_id").orderBy(F.unix_date("dia")).rangeBetween(1 - days, 0)
    n, n_attended = F.sum("n").over(recent), F.sum("n_attended").over(recent)
    return per_day.select("aluno_id", "dia", n.alias("n_presencas"), (n_attended / n).alias("taxa_presenca"))


# SQL (DuckDB, raw tables as views in file order) stating what these analyses return.
_SUBJECT = R.canonical("materia", D.SUBJECTS, None, D.SUBJECT_ALIASES)

ENROLMENT_AT_EXAM_SQL = f"""
WITH r AS (SELECT resultado_id, aluno_id, CAST({R.timestamp('inicio_simulado')} AS DATE) AS dia
           FROM {R.first_per_key('resultados_simulados', 'resultado_id')}),
     m AS (SELECT aluno_id, matricula_id, oferta_id, {R.date('data_matricula')} AS feita
           FROM {R.first_per_key('matriculas', 'matricula_id')} WHERE aluno_id <> ''),
     pairs AS (SELECT r.resultado_id, m.*, row_number() OVER (PARTITION BY r.resultado_id ORDER BY feita DESC, matricula_id DESC) AS place
               FROM r JOIN m ON r.aluno_id = m.aluno_id AND m.feita <= r.dia)
SELECT r.resultado_id, r.aluno_id, p.matricula_id, p.oferta_id, date_diff('day', p.feita, r.dia) AS dias
FROM r LEFT JOIN pairs p ON p.resultado_id = r.resultado_id AND p.place = 1
"""

OFFERING_EXAM_PERFORMANCE_SQL = f"""
WITH o AS (SELECT oferta_id, {_SUBJECT} AS materia, {R.date('data_inicio')} AS inicio, {R.date('data_fim')} AS fim
           FROM {R.first_per_key('ofertas_curso', 'oferta_id')}),
     s AS (SELECT simulado_id, {_SUBJECT} AS materia, {R.date('data_simulado')} AS dia
           FROM {R.first_per_key('simulados', 'simulado_id')}),
     belongs AS (SELECT oferta_id, simulado_id FROM o JOIN s ON o.materia = s.materia AND s.dia BETWEEN o.inicio AND o.fim),
     r AS (SELECT simulado_id, aluno_id, {R.score('nota')} AS nota FROM {R.first_per_key('resultados_simulados', 'resultado_id')}
           WHERE simulado_id <> '' AND aluno_id <> ''),
     m AS (SELECT DISTINCT aluno_id, oferta_id FROM {R.first_per_key('matriculas', 'matricula_id')} WHERE oferta_id <> ''),
     scored AS (SELECT oferta_id, count(*) AS n, count(DISTINCT aluno_id) AS alunos, avg(nota) AS media
                FROM belongs JOIN r USING (simulado_id) JOIN m USING (oferta_id, aluno_id) WHERE nota IS NOT NULL GROUP BY oferta_id)
SELECT oferta_id, materia, (SELECT count(*) FROM belongs b WHERE b.oferta_id = o.oferta_id) AS n_simulados,
       coalesce(n, 0) AS n_resultados, coalesce(alunos, 0) AS n_alunos, media AS nota_media
FROM o LEFT JOIN scored USING (oferta_id)
"""

ATTENDANCE_LAST_28_DAYS_SQL = f"""
WITH p AS (SELECT aluno_id, aula_id, coalesce({R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} IN ('Presente', 'Atrasado'), false) AS veio
           FROM {R.first_per_key('presencas_aulas', 'presenca_id')}),
     a AS (SELECT aula_id, {R.date('data_aula')} AS dia FROM {R.first_per_key('aulas', 'aula_id')}),
     rows AS (SELECT aluno_id, dia, veio FROM p JOIN a USING (aula_id) WHERE dia IS NOT NULL),
     days AS (SELECT DISTINCT aluno_id, dia FROM rows)
SELECT d.aluno_id, d.dia, count(*) AS n_presencas, avg(CASE WHEN veio THEN 1.0 ELSE 0.0 END) AS taxa_presenca
FROM days d JOIN rows r ON r.aluno_id = d.aluno_id AND r.dia BETWEEN d.dia - 27 AND d.dia GROUP BY d.aluno_id, d.dia
"""
