"""Joins on time: the latest earlier row of another table, and points that lie in intervals.

Both are written as joins on equal keys, so that Spark hashes and spreads them. Time is cut into
buckets that become part of the key: one busy key fills many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    best: Sequence[str],
    name: str = "latest",
    bucket: str = "month",
) -> DataFrame:
    """All rows of ``left`` with ``name``: of the rows of ``right`` with the same ``key`` whose date is
    not later, the latest one; of equal dates, the greatest by the columns ``best``. It is a struct of
    the date and ``best``, and null where there is no such row.

    Rows without a date or a key have no match. Within a bucket of time, a running maximum finds
    the latest row; what earlier buckets hand on is known from one row each."""
    usable = F.col(left_date).isNotNull() & F.col(key).isNotNull()
    row = F.struct(F.col(right_date).cast("date").alias("date"), *best)
    asked = left.where(usable).select(
        F.col(key).alias("_key"), F.col(left_date).cast("date").alias("_date"), F.struct(*left.columns).alias("_left"), F.lit(None).cast(right.select(row).schema[0].dataType).alias("_right")
    )
    offered = right.where(F.col(right_date).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_date).cast("date").alias("_date"), F.lit(None).cast(asked.schema["_left"].dataType).alias("_left"), row.alias("_right")
    )
    rows = asked.union(offered).withColumn("_bucket", F.trunc("_date", bucket))
    up_to_now = Window.partitionBy("_key", "_bucket").orderBy("_date")
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        rows.groupBy("_key", "_bucket")
        .agg(F.max("_right").alias("_last"))
        .select("_key", "_bucket", F.max("_last").over(earlier).alias("_before"))
    )
    found = rows.withColumn("_within", F.max("_right").over(up_to_now)).where("_left IS NOT NULL")
    matched = found.join(handed_on, ["_key", "_bucket"]).select("_left.*", F.coalesce("_within", "_before").alias(name))
    return matched.unionByName(left.where(~F.coalesce(usable, F.lit(False))), allowMissingColumns=True)


def _level(days: Column) -> Column:
    """The smallest power of two that is not below a number of days."""
    return F.ceil(F.log2(days)).cast("int")


#: 2^22 days are more than the 9999 years that a date can count.
LEVELS = 22


def join_intervals(points: DataFrame, intervals: DataFrame, on: Sequence[str], point: str, start: str, end: str) -> DataFrame:
    """Pairs of ``points`` and ``intervals`` that agree in the columns ``on``, with the date ``point``
    from ``start`` to ``end``, both included. Nulls match nothing, nor does an end before its start.

    An interval of up to 2^k days touches at most two buckets of 2^k days. It waits in those; points
    look into their bucket of every size that occurs. So neither long intervals nor many on one key
    are compared with all points."""
    day = lambda c: F.unix_date(F.col(c).cast("date"))
    level = F.greatest(_level(day(end) - day(start) + 1), F.lit(0))
    waiting = (
        intervals.where(F.col(end) >= F.col(start))
        .withColumn("_level", level)
        .withColumn("_bucket", F.explode(F.array_distinct(F.array(F.call_function("shiftright", day(start), "_level"), F.call_function("shiftright", day(end), "_level")))))
    )
    looking = (
        points.where(F.col(point).isNotNull())
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .withColumn("_bucket", F.call_function("shiftright", day(point), "_level"))
    )
    pairs = looking.join(waiting, [*on, "_level", "_bucket"]).where(F.col(point).between(F.col(start), F.col(end)))
    return pairs.drop("_level", "_bucket")
