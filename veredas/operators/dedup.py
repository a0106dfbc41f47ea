"""First row per key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keeps, per distinct ``keys`` (compared exactly), the row with the smallest ``order_col``.

    Rows are spread by key before they are sorted. Otherwise Spark sorts every input split as well,
    to drop repeats early, and a split of a well compressed table holds many millions of rows. The
    order column makes the choice independent of partitioning."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.repartition(*keys).withColumn("_rank_in_key", F.row_number().over(w)).where(
        F.col("_rank_in_key") == 1
    ).drop("_rank_in_key")
