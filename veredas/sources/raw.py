"""Raw tables as text, with the position of every row in file order.

"First in file order" must not depend on how Spark splits or shuffles the input, so each row
carries ``_source_order`` = (file name, file path, row index within the file), taken from the
Parquet scan's hidden ``_metadata`` columns before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_source_order"


def table_path(source_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``source_dir``: ``<dir>/<name><suffix>``, which may be a
    single file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def file_order(with_path: bool = True) -> F.Column:
    """Sortable position of a Parquet row: files by name (then path), rows by index. Where no two files
    share a name, the path decides nothing and can be left out."""
    fields = ["file_name", "file_path", "row_index"] if with_path else ["file_name", "row_index"]
    return F.struct(*[F.col(f"_metadata.{f}").alias(f) for f in fields])


def read_raw_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    with_order: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Reads raw table ``name`` as it is (all text, nulls untouched).

    With ``with_order`` the frame gains ``_source_order``, as short as the file names allow, since every
    row carries it through shuffles and sorts; with ``columns`` only those are read, which keeps the
    scan's ``ReadSchema`` narrow."""
    df = spark.read.parquet(table_path(source_dir, name))
    cols = [F.col(c) for c in (columns or df.columns)]
    if with_order:
        names = [path.rsplit("/", 1)[-1] for path in df.inputFiles()]
        cols.append(file_order(with_path=len({*names}) < len(names)).alias(ORDER_COL))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed CSV with every value as text: nothing is inferred, and a missing field is the
    empty string, never null. ``_source_order`` is (file name, file path, split start, position
    in split). Quoted values may hold newlines, which makes each file a single split: export large
    tables as a folder of part files. Without newlines in values, ``multi_line=False`` lets Spark
    split large files."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("lineSep", "\n")
        .csv(path)
    )
    cols = df.columns
    df = df.na.fill("", cols)
    return df.select(
        *cols,
        F.struct(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_index"),
        ).alias(ORDER_COL),
    )
