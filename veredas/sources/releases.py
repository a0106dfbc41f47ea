"""Tables that become visible together.

A release writes its tables to a folder of its own. One row in the register of its root then names
that folder, and readers look there first: they see all tables of a release or none. A job that
stops midway leaves the last release as it was. Earlier releases stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def is_readable(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    try:
        spark.read.text(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def new_release(root: str) -> str:
    """A new folder under ``root``, which readers do not see before it is released."""
    return f"{root.rstrip('/')}/releases/{uuid.uuid4().hex}"


def _register(root: str) -> str:
    return f"{root.rstrip('/')}/register"


def _last(spark: SparkSession, root: str) -> tuple[int, str | None]:
    if not is_readable(spark, _register(root)):
        return 0, None
    register = spark.read.schema("number long, name string").parquet(_register(root))
    last = register.orderBy(F.col("number").desc(), "name").first()
    return tuple(last) if last else (0, None)


def release(spark: SparkSession, root: str, folder: str) -> None:
    """Makes ``folder``, from ``new_release``, the one that readers see."""
    row = [(_last(spark, root)[0] + 1, folder.rsplit("/", 1)[1])]
    spark.createDataFrame(row, "number long, name string").coalesce(1).write.mode("append").parquet(_register(root))


def released(spark: SparkSession, root: str) -> str:
    """The folder of the latest release under ``root``."""
    _, name = _last(spark, root)
    if name is None:
        raise FileNotFoundError(f"nothing was released under {root}")
    return f"{root.rstrip('/')}/releases/{name}"
