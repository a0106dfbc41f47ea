"""Small helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.session import shared_root

#: The characters ``[\x20\x09-\x0D]``: what a regular expression calls white space in ASCII text.
ASCII_SPACE = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither compute
    it again nor depend on the executors that made it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does this much faster than ``translate`` where the text holds ASCII only."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text`` and the columns of ``labels`` for at most ``max_labelled`` labelled ids, drawn by
    a hash of the id. That bound also makes the drawn labels small enough to broadcast."""
    drawn = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), *labels.columns).limit(max_labelled)
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), id_col)


def arrays(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The lists of a column of numbers as NumPy arrays, without a copy; null lists are empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        values, offsets = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        yield from (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))
