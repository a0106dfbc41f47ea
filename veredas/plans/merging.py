"""Merges newly arrived raw files into the stored curated tables.

The first row per key in file order stays for good, so rows of later files only ever add to a
table: a merge appends those whose keys it does not hold yet, and rewrites nothing. The record of
merged files tells what is new. A merge that stopped midway is repeated before anything else, and
finds the rows that it had already appended.

A file that sorts before a merged one, or was replaced, can change which row of a key comes first.
Its table is then curated anew from all files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.plans.cleaning import RECONCILED, SOURCES, TABLES, TEACHER_NAME_COLUMN
from veredas.plans.curation import first_rows
from veredas.session import job_folder
from veredas.sources import ORDER_COL, table_path
from veredas.sources.file_record import FileRecord, SourceFile, files_at, replaced
from veredas.sources.raw import file_order


def curate_files(spark: SparkSession, source: str, files: list[SourceFile]) -> DataFrame:
    """The curated rows of some files of a source."""
    raw = spark.read.parquet(*(f.path for f in files))
    curated = first_rows(source, raw.select(*raw.columns, file_order().alias(ORDER_COL))).drop(ORDER_COL)
    return curated.drop(TEACHER_NAME_COLUMN) if source in RECONCILED else curated


def append_new_keys(spark: SparkSession, rows: DataFrame, key: str, target: str) -> None:
    """Appends those of ``rows``, which hold no key twice, whose key the table at ``target`` lacks.

    The table is narrowed down to the keys of ``rows`` first. Where those are few, Spark broadcasts
    them, and the table's own keys are not shuffled."""
    stored = spark.read.parquet(target).select(F.col(key).alias("_stored"))
    known = stored.join(rows.select(F.col(key).alias("_new")), F.expr("_stored <=> _new"), "left_semi")
    rows.join(known, F.expr(f"`{key}` <=> _stored"), "left_anti").write.mode("append").parquet(target)


def merge_source(spark: SparkSession, source_dir: str, source: str, target: str, record: FileRecord) -> None:
    """Brings the table at ``target`` up to all files of a source."""
    key = TABLES[source][1]
    present = files_at(spark, table_path(source_dir, source))
    finished, begun = record.read()
    new = sorted({*present} - {*finished} - {*begun})
    known = finished + begun
    if not finished or replaced(known, present) or (new and new[0] < max(known)):
        gone = {f.path for f in known} - {f.path for f in present}
        if gone:
            raise FileNotFoundError(f"{target} must be curated anew, but merged files are gone: {', '.join(sorted(gone))}")
        record.add(present, finished=False, anew=True)
        curate_files(spark, source, present).write.mode("overwrite").parquet(target)
        record.add(present, finished=True)
        return
    for files in (begun, new):
        if files:
            if files is new:
                record.add(files, finished=False)
            append_new_keys(spark, curate_files(spark, source, files), key, target)
            record.add(files, finished=True)


def upsert_curated_tables(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merges the raw files that are not merged yet into the nine curated tables, which afterwards
    equal what ``curate_dataset`` makes of all files. Returns (table, n_rows).

    ``CuratedFolder(work_dir)`` gives the tables to any analysis."""
    work = work_dir or job_folder(spark, "merged", source_dir)
    parts = []
    for source in SOURCES:
        name = TABLES[source][0]
        target = f"{work}/parquet/{name}"
        merge_source(spark, source_dir, source, target, FileRecord(spark, f"{work}/merged_files/{name}"))
        n_rows = F.count(F.lit(1)).alias("n_rows")
        parts.append(spark.read.parquet(target).agg(n_rows).select(F.lit(name).alias("table"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)
