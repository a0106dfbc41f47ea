"""Nearest neighbours of vectors by exact search over binary codes, ranked by cosine.

A vector becomes a code of 256 bits: on which side of 256 random directions it lies, seen from the
mean of a bounded sample. Incremental multi-index hashing finds the codes nearest to a query's
exactly. Codes are cut into segments of 16 bits, each with an index of its own. A search looks up
codes with a segment that differs from the query's in no bit, then in one, then in two, and measures
the whole distance of what it finds. Any code not found after radius r differs by more than r in
every segment: as soon as the k-th distance is below (r + 1) times the number of segments, the result
is exact. Of the vectors with the nearest codes, those with the largest cosine are the neighbours.

The codes are dealt into blocks, and so are the queries. Each task indexes one block of codes and
answers one block of queries; the best answers of all blocks are merged per query.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from veredas.llm.common import materialised, read_table
from veredas.llm.phrase_index import ranges

BITS, WIDTH = 256, 16
#: To look up one segment value takes about as long as to compare so many codes.
LOOK_UP = 8

#: By radius: every way to flip that many bits of a segment.
FLIPS = [np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), r)], np.int64) for r in range(WIDTH + 1)]


def segments_of(codes: np.ndarray) -> np.ndarray:
    """The segments of codes, which are one or more 64-bit numbers each: a row per code."""
    return np.ascontiguousarray(codes.reshape(len(codes), codes.shape[1] if codes.ndim > 1 else 1)).view(np.uint16)


class MultiIndex:
    """Codes that can be looked up by each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = segments_of(codes)
        self.columns = np.ascontiguousarray(self.codes.T)
        self.order = [np.argsort(v, kind="stable") for v in self.codes.T]
        self.ends = [np.concatenate([[0], np.cumsum(np.bincount(v, minlength=1 << WIDTH))]) for v in self.codes.T]

    def at_radius(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of codes with a segment that differs from the query's in ``radius`` bits."""
        found = []
        for value, order, ends in zip(code.astype(np.int64), self.order, self.ends):
            values = value ^ FLIPS[radius]
            found.append(order[ranges(ends[values], ends[values + 1] - ends[values])])
        return np.concatenate(found)

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and distances of the ``k`` nearest codes; of codes at the same distance,
        those at the first places."""
        code = segments_of(np.reshape(code, (1, -1)))[0]
        k = min(k, len(self.codes))
        found, distance = np.empty(0, np.int64), np.empty(0, np.int32)
        for radius in range(WIDTH + 1):
            if len(found) >= k and (not k or np.partition(distance, k - 1)[k - 1] < len(code) * radius):
                break
            if len(FLIPS[radius]) * len(code) * LOOK_UP > len(self.codes):
                # All further radii at once: to look them up would take longer than to compare every code.
                found = np.arange(len(self.codes))
                distance = np.bitwise_count(self.columns ^ code[:, None]).sum(0, dtype=np.int32)
                break
            found = np.union1d(found, self.at_radius(code, radius))
            distance = np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int32)
        if k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            found, distance = found[near], distance[near]
        order = np.argsort(distance, kind="stable")[:k]
        return found[order], distance[order]


def binary_codes(vectors: DataFrame, vector_col: str, sample_rows: int = 10_000, bits: int = BITS) -> Column:
    """The codes of the vectors in a column, as arrays of longs. The mean comes from the first
    ``sample_rows`` vectors by hash. Nulls inside a vector count as 0; a vector of another length
    than most in the sample has no code."""
    sample = vectors.select(F.col(vector_col).alias("v")).where("size(v) > 0").orderBy(F.xxhash64("v")).limit(sample_rows)
    rows = [r["v"] for r in sample.toLocalIterator()]
    size = max({len(r) for r in rows}, key=lambda n: sum(len(r) == n for r in rows), default=1)
    mean = np.nan_to_num(np.array([r for r in rows if len(r) == size], float).reshape(-1, size)).mean(0) if rows else np.zeros(size)
    directions = np.random.default_rng(7).standard_normal((size, bits))

    def encode(column: pa.Array) -> pa.Array:
        lists = column.to_pylist()
        usable = [v is not None and len(v) == size for v in lists]
        x = np.nan_to_num(np.array([v for v, u in zip(lists, usable) if u], float).reshape(-1, size))
        codes = iter(np.packbits((x - mean) @ directions > 0, axis=1).view("<i8").tolist())
        return pa.array([next(codes) if u else None for u in usable], pa.list_(pa.int64()))

    return F.arrow_udf(encode, "array<bigint>")(vector_col)


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """A column of numbers, or of lists of equally many, as an array. Nulls in lists become 0."""
    column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    return np.nan_to_num(pc.list_flatten(column).to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, candidates: int | None = None, block_codes: int = 50_000, block_queries: int = 10_000
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance`` in bits: the ``k`` rows of
    ``codes`` nearest to each of ``queries``. Both have ``id`` and ``code``, a long or an array of
    equally many.

    With ``candidates``, both also have ``vector``. The rows of every block with that many nearest
    codes are then ranked by the cosine of their vectors, in the column ``cosine``, largest first; a
    vector of zeros has cosine 0.

    Of equally near rows, those with the smallest ids come first, and rows without an id last. Rows
    without a code take no part. Each row of ``queries`` gets an answer of its own, also when it
    repeats an id."""
    columns = ["id", "code", *(["vector"] if candidates else [])]
    codes = codes.where("code IS NOT NULL").select(columns)
    queries = materialised(queries.where("code IS NOT NULL").select(*columns, F.monotonically_increasing_id().alias("query")))
    n_codes, n_queries = (max(1, math.ceil(df.count() / size)) for df, size in ((codes, block_codes), (queries, block_queries)))

    # Blocks are small but long to search. A stated number of partitions keeps adaptive execution
    # from putting many into one task.
    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # New names, since Spark mixes up columns that both sides have from the same table.
        return df.select(
            *[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64("id", "code"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        ).repartition(2 * n_codes * n_queries, "c", "q")

    def unit(table: pa.Table) -> np.ndarray:
        vectors = numbers(table["vector"]).astype(float)
        return vectors / np.maximum(np.sqrt(np.square(vectors).sum(1, keepdims=True)), 1e-300)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(block) or not len(asked):
            return schema.empty_table()
        block = block.sort_by([("id", "ascending")])
        index = MultiIndex(numbers(block["code"]).view(np.uint64))
        vectors, directions = (unit(block), unit(asked)) if candidates else (None, None)
        found = []
        for i, code in enumerate(numbers(asked["code"]).view(np.uint64)):
            places, distances = index.nearest(code, max(k, candidates or 0))
            cosines = np.zeros(len(places))
            if candidates:
                cosines = vectors[places] @ directions[i]
                best = np.lexsort([places, -cosines])[:k]
                places, distances, cosines = places[best], distances[best], cosines[best]
            found.append((places, distances, cosines))
        of = pa.array(np.repeat(np.arange(len(found)), [len(p) for p, *_ in found]))
        places, distances, cosines = (np.concatenate(x) for x in zip(*found))
        columns = [asked["query"].take(of), asked["id"].take(of), block["id"].take(pa.array(places)), pa.array(distances), pa.array(cosines)]
        return pa.table(columns, schema)

    kind, arrow_kind = codes.schema["id"].dataType.simpleString(), to_arrow_type(codes.schema["id"].dataType)
    schema = pa.schema({"query": pa.int64(), "query_id": arrow_kind, "neighbour_id": arrow_kind, "distance": pa.int32(), "cosine": pa.float64()})
    found = (
        dealt(codes, "c", n_codes, "q", n_queries)
        .groupBy("c", "q")
        .cogroup(dealt(queries, "q", n_queries, "c", n_codes).groupBy("c", "q"))
        .applyInArrow(search, f"query bigint, query_id {kind}, neighbour_id {kind}, distance int, cosine double")
    )
    nearest = F.col("cosine").desc() if candidates else F.col("distance")
    order = Window.partitionBy("query").orderBy(nearest, F.col("neighbour_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbour_id", "distance", *(["cosine"] if candidates else []))


def embedding_neighbours(spark: SparkSession, source_dir: str, candidates: int = 400) -> DataFrame:
    """The ten nearest embeddings, itself included, of every one whose id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    codes = materialised(vectors.select(F.col("vec_id").alias("id"), binary_codes(vectors, "embedding").alias("code"), F.col("embedding").alias("vector")))
    return nearest_codes(codes, codes.where("id % 20 = 0"), candidates=candidates)
