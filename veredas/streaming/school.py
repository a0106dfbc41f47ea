"""Streaming jobs of the school domain: attendance landing, running attendance rates, and running
subject means of mock-exam results. Each job takes a source folder and a work folder for its
progress and output. Called again, with the same work folder or for the same source, it resumes
where it stopped; if a file was replaced in the meantime, it starts anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.functions import round_half_away
from veredas.plans import dictionaries as D
from veredas.plans.cleaning import RECONCILED, ROW_FILTERS, TABLES, TEACHER_NAME_COLUMN, TYPERS
from veredas.plans.curation import SchoolDataset
from veredas.session import job_folder
from veredas.sources import ORDER_COL
from veredas.streaming.landing import land_first_per_key, landed_table, progress_folder, stream_source


def run_landing(
    spark: SparkSession, source_dir: str, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lands every file of ``source`` that has not landed yet and returns the landed table."""
    curated, key, spec = TABLES[source]
    folder = progress_folder(spark, source_dir, source, work_dir)
    target = f"{folder}/{curated}"
    land_first_per_key(
        stream_source(spark, source_dir, source, max_files_per_trigger),
        key,
        TYPERS.get(source, spec),
        target,
        f"{folder}/checkpoint",
        ROW_FILTERS.get(source, lambda df: df),
    ).awaitTermination()
    landed = landed_table(spark, target, key)
    return landed.drop(TEACHER_NAME_COLUMN) if curated in RECONCILED else landed


def stream_land_attendance(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Attendance files streamed into the curated attendance table: cleaned, first row per
    ``presenca_id`` in file order, exactly once across restarts."""
    work = work_dir or job_folder(spark, "stream_attendance", source_dir)
    return run_landing(spark, source_dir, "presencas_aulas", work, max_files_per_trigger)


def stream_attendance_rate(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-student attendance rates over all attendance files that have arrived.

    The stream's state holds, per ``presenca_id``, the student and status of its first row in file
    order. A batch updates the ids that it brings and reads nothing that came before; the rates are
    taken from the state. For more ids than fit in the executors' memory, choose the RocksDB state
    store in the session's settings."""
    work = work_dir or job_folder(spark, "stream_attendance_rate", source_dir)
    checkpoint = f"{progress_folder(spark, source_dir, 'presencas_aulas', work)}/checkpoint"
    cleaned = TABLES["presencas_aulas"][2](stream_source(spark, source_dir, "presencas_aulas", max_files_per_trigger))
    attended = F.coalesce(F.col("status_presenca").isin(*D.ATTENDED), F.lit(False)).alias("attended")
    first = F.min(F.struct(f"{ORDER_COL}.file_name", f"{ORDER_COL}.row_index", "aluno_id", attended))
    updates = cleaned.groupBy("presenca_id").agg(first.alias("first")).writeStream.outputMode("update").format("noop")
    updates.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    state = spark.read.format("statestore").load(checkpoint)
    row = f"value.`{state.schema['value'].dataType.names[0]}`"
    return state.groupBy(F.col(f"{row}.aluno_id").alias("aluno_id")).agg(
        F.count(F.lit(1)).alias("n_presencas"), F.avg(F.col(f"{row}.attended").cast("double")).alias("taxa_presenca")
    )


def stream_results_by_subject(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean mock-exam score per exam subject over all result files landed so far, best first,
    against the curated exam table."""
    work = work_dir or job_folder(spark, "stream_results", source_dir)
    landed = run_landing(spark, source_dir, "resultados_simulados", work, max_files_per_trigger)
    exams = SchoolDataset(spark, source_dir).curated("simulados").select("simulado_id", "materia")
    per_exam = (
        landed.where(F.col("nota").isNotNull())
        .groupBy("simulado_id")
        .agg(F.sum("nota").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_exam.join(exams, "simulado_id")
        .groupBy("materia")
        .agg(round_half_away(F.sum("total") / F.sum("n"), 1).alias("nota_media"), F.sum("n").alias("provas"))
        .orderBy(F.col("nota_media").desc())
    )
