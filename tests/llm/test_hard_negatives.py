"""Hard negatives against all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from veredas.llm import hard_negatives as mining


def by_all_scores(rows, anchors, n_positives, n_negatives):
    """``rows`` has id: (label, vector in whole steps). Every ranking is by all scores."""
    found = set()
    for a in anchors:
        score = {i: int(sum(x * y for x, y in zip(rows[a][1], v))) for i, (_, v) in rows.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if rows[i][0] == rows[a][0]][:n_positives]:
            window = [i for i in best if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(window[:n_negatives], 1)}
    return found


def test_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(4)
    # Few steps make equal scores, some vectors are short or zero, and most lie in a few directions.
    vectors = np.round(rng.normal(size=(500, 20)) * np.geomspace(2, 0.1, 20) * rng.choice([0.2, 1, 3], (500, 1)), 1)
    rows = [(i, int(rng.integers(0, 3)), v[: rng.choice([20, 20, 20, 7])].tolist()) for i, v in enumerate(vectors)]
    rows[10] = (10, 9, rows[10][2])
    rows[20] = (20, 0, [0.0] * 20)
    rows[30] = (30, 1, [])
    odd = [(None, 1, [1.0]), (600, None, [1.0]), (610, 1, None), (620, 1, [math.nan]), (630, 1, [math.inf]), (640, 2, [1.0, None])]
    df = spark.createDataFrame([*rows, *odd, rows[3], rows[40]], "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x"))
    whole = {i: (label, [math.floor(float(np.float32(x)) * 4) for x in v]) for i, label, v in rows}
    expected = by_all_scores(whole, range(0, 500, 10), 5, 3)
    assert len(expected) > 200
    for blocks in ({}, {"block_rows": 130, "block_anchors": 20}, {"block_rows": 250, "block_anchors": 2}):
        got = mining.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, scale=4, **blocks)
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert mining.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_index_leaves_out_what_cannot_reach():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(300, 24)) * np.geomspace(100, 1, 24))
    index, queries = mining.ScoreIndex(vectors), vectors[:9]
    scores = queries @ vectors.T
    for least in (-1e9, 0, 2e4, 1e9):
        got = index.reaching(queries, np.full(9, least), np.ones(scores.shape, bool))
        assert {*zip(*(x.tolist() for x in got))} == {(q, r, scores[q, r]) for q, r in zip(*np.nonzero(scores >= least))}
