"""The search over binary codes against all distances."""

import numpy as np

from veredas.llm import hamming_search as search


def by_all_distances(codes, query, k):
    """``codes`` are (id, code) pairs."""
    return sorted((bin((c ^ query) & (2**64 - 1)).count("1"), i is None, i) for i, c in codes)[:k]


def clustered(rng, n):
    """Codes around a few centres, many of them equal."""
    centres = rng.integers(-(2**63), 2**63, 5)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 20), replace=False)) for _ in range(n)], np.int64)
    return rng.choice(centres, n) ^ flips


def test_index_is_exact():
    rng = np.random.default_rng(1)
    for n, k in ((0, 3), (2, 3), (500, 1), (3000, 10)):
        codes = np.concatenate([clustered(rng, n // 2), rng.integers(-(2**63), 2**63, n - n // 2)])
        index = search.MultiIndex(codes.view(np.uint64))
        for query in [*codes[:20], *rng.integers(-(2**63), 2**63, 20)]:
            places, distances = index.nearest(np.int64(query).view(np.uint64), k)
            expected = by_all_distances(enumerate(codes.tolist()), int(query), k)
            assert [*zip(distances.tolist(), places.tolist())] == [(d, i) for d, _, i in expected]


def test_blocks_are_merged(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(c)) for i, c in enumerate(clustered(rng, 400))] + [(None, 5), (7, None), (8, 8), (8, 8)]
    df = spark.createDataFrame(rows, "id long, code long").repartition(4)
    got = search.nearest_codes(df, df.where("id % 20 = 0"), k=5, block_codes=90, block_queries=7).collect()
    for query in range(0, 400, 20):
        mine = sorted((r["rank"], r["distance"], r["neighbour_id"]) for r in got if r["query_id"] == query)
        expected = by_all_distances([r for r in rows if r[1] is not None], dict(rows[:400])[query], 5)
        assert mine == [(n, d, i) for n, (d, _, i) in enumerate(expected, 1)]
    assert search.nearest_codes(df.limit(0), df.limit(0)).count() == 0


def test_codes_follow_the_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0, None]), (2, [1.0, 2.1, 0.0]), (3, [-1.0, -2.0, 4.0]), (4, None), (5, []), (6, [1.0])], "id int, v array<float>")
    codes = {r["id"]: r["code"] for r in vectors.select("id", search.binary_codes(vectors, "v").alias("code")).collect()}
    distance = lambda a, b: sum(bin((x ^ y) & (2**64 - 1)).count("1") for x, y in zip(codes[a], codes[b], strict=True))
    assert distance(1, 2) < distance(1, 3) and codes[4] is codes[5] is codes[6] is None
    assert vectors.limit(0).select(search.binary_codes(vectors.limit(0), "v")).count() == 0


def test_neighbours_are_those_by_cosine(spark, sf01, tmp_path):
    vectors = search.read_table(spark, sf01, "embeddings")
    rows = {r["vec_id"]: np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) for r in vectors.collect()}
    ids, matrix = np.array([*rows]), np.array([*rows.values()])
    # Every row twice: each query then has two full answers of pairs.
    vectors.union(vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    for source_dir, copies in ((sf01, 1), (str(tmp_path), 2)):
        found = {}
        for r in search.embedding_neighbours(spark, source_dir, candidates=100).collect():
            found.setdefault(r["query_id"], []).append(r["neighbour_id"])
        assert found.keys() == {i for i in rows if i % 20 == 0}
        hits = 0
        for query, neighbours in found.items():
            nearest = ids[np.argsort(-(matrix @ rows[query]), kind="stable")[: 10 // copies]]
            assert len(neighbours) == 10 * copies
            hits += len({*neighbours} & {*nearest.tolist()}) / len(nearest)
        assert hits / len(found) >= 0.9
