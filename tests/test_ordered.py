"""Distributed order statistics against brute force on rows built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from veredas.operators.ordered import exact_quantiles, positions, roc_auc


def rows(seed=7):
    rnd = random.Random(seed)
    out = []
    for g, n in [("a", 1), ("b", 2), ("c", 501), ("hot", 4000)]:
        for _ in range(n):
            v = None if rnd.random() < 0.05 else float(rnd.randint(0, 40))
            out.append((g, v, rnd.randint(0, 1)))
    out.append(("d", None, 1))
    return out


def test_exact_quantiles_match_numpy(spark):
    data = rows()
    df = spark.createDataFrame(data, "g string, v double, y int").repartition(5)
    got = {
        r.g: r
        for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}, count_name="n").collect()
    }
    for g in {g for g, _, _ in data}:
        vals = [v for gg, v, _ in data if gg == g and v is not None]
        if not vals:
            assert g not in got
            continue
        exp = np.percentile(vals, [25, 50, 75])
        assert got[g].n == len(vals)
        assert np.allclose([got[g].q1, got[g].m, got[g].q3], exp)


def test_auc_matches_pair_count(spark):
    data = rows(3)
    df = spark.createDataFrame(data, "g string, v double, y int")
    for r in roc_auc(df, "v", "y", ["g"]).collect():
        pos = np.array([v for g, v, y in data if g == r.g and v is not None and y == 1])
        neg = np.array([v for g, v, y in data if g == r.g and v is not None and y == 0])
        if len(pos) == 0 or len(neg) == 0:
            assert r.auc is None
            continue
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert abs(r.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_auc_is_the_same_however_scores_are_cut(spark):
    df = spark.createDataFrame(rows(3), "g string, v double, y int")
    expected = sorted(roc_auc(df, "v", "y", ["g"]).collect(), key=repr)
    for cuts in ([], [0.0], [-1e9, -1.0, 0.5, 0.5, 2.0, 1e9]):
        assert sorted(roc_auc(df, "v", "y", ["g"], cuts=cuts).collect(), key=repr) == expected


def test_reversed_score_gives_complement(spark):
    data = [(float(i % 17), i % 3 == 0) for i in range(300)]
    df = spark.createDataFrame(data, "v double, y boolean").withColumn("y", F.col("y").cast("int"))
    a = roc_auc(df, "v", "y").first().auc
    b = roc_auc(df.withColumn("v", -F.col("v")), "v", "y").first().auc
    assert abs(a + b - 1) < 1e-12


def test_positions_are_dense_and_partition_independent(spark):
    df = spark.range(0, 3000).withColumn("g", (F.col("id") % 3).cast("int"))
    df = df.withColumn("h", F.xxhash64(F.lit(42), F.col("id")))
    one = positions(df.coalesce(1), ["g"], "h", ["id"]).select("id", "position")
    many = positions(df.repartition(7), ["g"], "h", ["id"]).select("id", "position")
    assert sorted(one.collect()) == sorted(many.collect())
    stats = many.join(df, "id").groupBy("g").agg(
        F.min("position"), F.max("position"), F.count_distinct("position"), F.count("*")
    ).collect()
    for r in stats:
        assert r[1] == 0 and r[2] == r[4] - 1 and r[3] == r[4]
