"""Incremental landing of arriving raw files with Structured Streaming.

Each micro-batch keeps its first row per key and writes it, typed and with its position in file
order, to ``<target>/batch_id=<id>``. The landed table is read as the first row per key over all
batches. So it does not matter in which order files arrive or how they are batched, and a batch
costs the same however much has landed before.

A micro-batch that is replayed after a crash sees the same files (they are recorded in the
checkpoint's offset log before the batch runs) and rewrites its own folder, so every file counts
exactly once; the checkpoint's file log lets a restart resume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from veredas.operators.dedup import keep_first_per_key
from veredas.sources.file_record import FileRecord, files_at, replaced
from veredas.sources.raw import ORDER_COL, file_order, table_path
from veredas.sources.releases import new_release, release, released

BATCH_COL = "batch_id"

#: Spark's file source skips files much older than the newest one it has seen. Nothing is that old.
ANY_AGE = "36500d"


def stream_location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Where the files of table ``name`` arrive, and their names: in the folder ``<name>.parquet/``
    when the table is a folder of part files, else as ``<name>*.parquet`` in ``source_dir``."""
    path = table_path(source_dir, name)
    files = spark.read.parquet(path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    return (source_dir.rstrip("/"), f"{name}*.parquet") if is_single_file else (path, "*.parquet")


def stream_source(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File stream of table ``name`` under ``source_dir``. Files of any age are read. Each row
    carries its ``_source_order``."""
    schema = spark.read.parquet(table_path(source_dir, name)).schema
    folder, names = stream_location(spark, source_dir, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*schema.names, file_order().alias(ORDER_COL))


def progress_folder(spark: SparkSession, source_dir: str, name: str, work_dir: str) -> str:
    """The folder under ``work_dir`` where a stream over table ``name`` keeps its progress.

    A file stream never reads a path twice. So when a file that it may have read was replaced under
    the same name since the last call, the stream starts anew in another folder."""
    present = files_at(spark, *stream_location(spark, source_dir, name))
    try:
        folder = released(spark, work_dir)
    except FileNotFoundError:
        folder = None
    known = FileRecord(spark, f"{folder}/files").read()[0] if folder else []
    if folder is None or replaced(known, present):
        folder, known = new_release(work_dir), []
        release(spark, work_dir, folder)
    if new := sorted({*present} - {*known}):
        FileRecord(spark, f"{folder}/files").add(new, finished=True)
    return folder


def land_first_per_key(
    stream: DataFrame,
    key: str,
    typer: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Lands every file not yet processed, then stops. Rows that ``row_filter`` drops never claim
    a key; ``typer`` has to keep ``_source_order``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        first = keep_first_per_key(row_filter(batch), [key], ORDER_COL)
        typer(first).write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def landed_table(spark: SparkSession, target: str, key: str) -> DataFrame | None:
    """The first row per ``key``, in file order, of all that has landed; None before anything
    has."""
    try:
        landed = spark.read.parquet(target)
    except AnalysisException:
        return None
    return keep_first_per_key(landed, [key], ORDER_COL).drop(BATCH_COL, ORDER_COL)
