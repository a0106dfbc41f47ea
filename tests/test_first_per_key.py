"""Deduplication sorts rows once, and only after they are spread by key."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from veredas.operators.contracts import ColumnRule, TableContract, evaluate_table
from veredas.operators.dedup import keep_first_per_key
from veredas.sources import ORDER_COL, read_raw_table


def test_rows_are_sorted_only_after_they_are_spread(spark):
    df = spark.range(1000).select((F.col("id") % 100).alias("k"), "id")
    first = keep_first_per_key(df, ["k"], "id")
    executed = first._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Sort [") == 1 and executed.index("Sort [") < executed.index("Exchange ")
    assert sorted(r.id for r in first.collect()) == list(range(100))


def test_rows_carry_their_path_only_where_file_names_repeat(spark, tmp_path):
    for folder, names in (("one.parquet", ["p=1/a", "p=2/b"]), ("two.parquet", ["p=1/a", "p=2/a"])):
        for i, name in enumerate(names):
            file = tmp_path / folder / f"{name}.parquet"
            file.parent.mkdir(parents=True)
            pq.write_table(pa.table({"k": ["x", "y"], "v": [i, i]}), file)
    one, two = (read_raw_table(spark, str(tmp_path), name) for name in ("one", "two"))
    assert one.schema[ORDER_COL].dataType.names == ["file_name", "row_index"]
    assert two.schema[ORDER_COL].dataType.names == ["file_name", "file_path", "row_index"]
    for rows in (one, two):
        assert {(r.k, r.v) for r in keep_first_per_key(rows, ["k"], ORDER_COL).collect()} == {("x", 0), ("y", 0)}


def test_first_rows_are_computed_once_for_all_column_rules(spark):
    rows = spark.range(1000).select((F.col("id") % 100).cast("string").alias("k"), "id")
    rules = TableContract("t", [ColumnRule("k", StringType(), not_null=True, unique=True), ColumnRule("id", LongType(), high=97)])
    failures = evaluate_table(keep_first_per_key(rows, ["k"], "id"), rules)
    executed = failures._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Range (") == 1 and executed.count("Sort [") == 1
    assert sorted(r.value for r in failures.collect()) == ["98", "99"]
    repeated = rows.where("id < 102 AND id <> 98").unionByName(spark.createDataFrame([(None, 1), (None, 2)], rows.schema))
    found = [{tuple(r) for r in evaluate_table(repeated, rules, stored).collect()} for stored in (False, True)]
    assert found[0] == found[1] == {
        ("t", "k", "unique", "0"), ("t", "k", "unique", "1"), ("t", "k", "not_null", None),
        *(("t", "id", "range", v) for v in ("99", "100", "101")),
    }
