"""Declarative column contracts evaluated as Spark aggregates.

A ``TableContract`` lists column rules: required type, not-null, unique, inclusive range and
allowed value set. ``evaluate`` returns every distinct failure as rows
``(table, column, check, value)``; it never raises, so a report can accompany a write without
blocking it. All rules are evaluated in one pass per table: each row produces an array of
its failed rules, which is exploded and reduced with ``distinct`` (partial aggregation keeps a
frequent failing value from piling up in one task). Of stored tables, whose rows can be read again
at little cost, the unique columns are read by themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ColumnRule:
    column: str
    dtype: T.DataType
    not_null: bool = False
    unique: bool = False
    low: float | None = None
    high: float | None = None
    allowed: Sequence[str] | None = None


@dataclass(frozen=True)
class TableContract:
    table: str
    rules: Sequence[ColumnRule] = field(default_factory=tuple)


def _failure(table: str, column: str, check: str, value) -> F.Column:
    return F.struct(
        F.lit(table).alias("table"),
        F.lit(column).alias("column"),
        F.lit(check).alias("check"),
        value.cast("string").alias("value") if value is not None else F.lit(None).cast("string").alias("value"),
    )


def evaluate_table(df: DataFrame, contract: TableContract, stored: bool = False) -> DataFrame:
    """Distinct failures of one table against its contract.

    A table that is not ``stored`` is computed once. Rows that are already spread and sorted by a
    unique column, as first rows per key are, stay where they are for its check."""
    spark: SparkSession = df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    static_rows = []
    row_checks = []
    uniques = []
    t = contract.table
    for rule in contract.rules:
        if rule.column not in present:
            static_rows.append((t, rule.column, "present", None))
            continue
        if present[rule.column] != rule.dtype:
            static_rows.append((t, rule.column, "type", None))
            continue
        col = F.col(rule.column)
        if rule.not_null:
            row_checks.append(F.when(col.isNull(), _failure(t, rule.column, "not_null", None)))
        if rule.low is not None or rule.high is not None:
            bad = F.lit(False)
            if rule.low is not None:
                bad = bad | (col < F.lit(rule.low))
            if rule.high is not None:
                bad = bad | (col > F.lit(rule.high))
            row_checks.append(F.when(col.isNotNull() & bad, _failure(t, rule.column, "range", col)))
        if rule.allowed is not None:
            row_checks.append(
                F.when(
                    col.isNotNull() & ~col.isin(*rule.allowed),
                    _failure(t, rule.column, "in_set", col),
                )
            )
        if rule.unique and stored:
            uniques.append(rule.column)
        elif rule.unique:
            copies = f"_copies_of_{rule.column}"
            df = df.withColumn(copies, F.count(F.lit(1)).over(Window.partitionBy(rule.column)))
            row_checks.append(F.when(col.isNotNull() & (F.col(copies) > 1), _failure(t, rule.column, "unique", col)))
    parts = [spark.createDataFrame(static_rows, FAILURE_SCHEMA)]
    if row_checks:
        failures = df.select(F.explode(F.filter(F.array(*row_checks), lambda x: x.isNotNull())).alias("f"))
        parts.append(failures.select("f.*").distinct())
    for column in uniques:
        repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
        parts.append(
            repeated.select(
                F.lit(t).alias("table"),
                F.lit(column).alias("column"),
                F.lit("unique").alias("check"),
                F.col(column).cast("string").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def evaluate(tables: Mapping[str, DataFrame], contracts: Sequence[TableContract], stored: bool = False) -> DataFrame:
    """Distinct failures of every present table; absent tables are skipped."""
    parts = [evaluate_table(tables[c.table], c, stored) for c in contracts if c.table in tables]
    return reduce(DataFrame.unionByName, parts)
