"""Which files a job has taken in, kept with their length and time so that replaced ones are noticed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.sources.releases import is_readable

RECORD = "path string, length long, modified timestamp, finished boolean"


@dataclass(frozen=True, order=True)
class SourceFile:
    """A file in file order: by name, then path."""

    name: str
    path: str
    length: int
    modified: object


def _files(rows: DataFrame) -> list[SourceFile]:
    return sorted(SourceFile(r.path.rsplit("/", 1)[1], r.path, r.length, r.modified) for r in rows.collect())


def files_at(spark: SparkSession, path: str, names: str = "*.parquet") -> list[SourceFile]:
    """The files at ``path`` whose names match, in file order. Only names and sizes are read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(path)
    return _files(files.select("path", "length", F.col("modificationTime").alias("modified")))


class FileRecord:
    """The files that a job has begun and finished to take in, as a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> tuple[list[SourceFile], list[SourceFile]]:
        """Finished files, and those begun only."""
        if not is_readable(self.spark, self.path):
            return [], []
        rows = self.spark.read.schema(RECORD).parquet(self.path)
        files = rows.groupBy("path", "length", "modified").agg(F.max("finished").alias("finished"))
        return _files(files.where("finished")), _files(files.where("NOT finished"))

    def add(self, files: list[SourceFile], finished: bool, anew: bool = False) -> None:
        """Adds files, or with ``anew`` forgets all others."""
        rows = [(f.path, f.length, f.modified, finished) for f in files]
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("overwrite" if anew else "append").parquet(self.path)


def replaced(known: list[SourceFile], present: list[SourceFile]) -> list[SourceFile]:
    """Files that were taken in and have another length or time now."""
    paths = {f.path for f in known}
    return sorted({f for f in present if f.path in paths} - {*known})
