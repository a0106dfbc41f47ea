"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products. A search takes all rows that reach a threshold, and lowers the threshold
until every anchor has as many rows as it needs. Within a block of rows, each group of dimensions has
a list of the rows that it is indexed for. Rows are left out of the lists from where on the norm of
the rest of their vector is too small to reach the threshold alone. Scores add up from list to list;
pairs that cannot reach the threshold with what is left of both norms are dropped on the way, and the
last ones are completed from the vectors themselves.

Rows and anchors are dealt into blocks, every two of which meet in one task. The first pass finds the
positives of each anchor, the second one the negatives under each positive's score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veredas.llm.common import materialised

DIMENSIONS = 8
#: Anchors that are searched at once, which bounds the memory for partial scores.
ANCHORS = 64
#: Pairs are followed one by one once so few are left of all.
FEW = 0.05


class ScoreIndex:
    """Finds rows by their inner product with a query. ``vectors`` has one row each."""

    def __init__(self, vectors: np.ndarray):
        # The dimensions that say most come first, so that little is left after few of them.
        self.dims = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = vectors[:, self.dims]
        self.starts = range(0, vectors.shape[1], DIMENSIONS)
        self.rest = self.norms_from_each_start(self.vectors)

    def norms_from_each_start(self, vectors: np.ndarray) -> np.ndarray:
        """The norms of what is left of the vectors from each group of dimensions on, and 0."""
        squares = np.square(vectors)
        return np.sqrt(np.stack([*(squares[:, s:].sum(1) for s in self.starts), np.zeros(len(vectors))]))

    def reaching(self, queries: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, rows and scores of the allowed pairs whose score is at least the query's
        ``least``. ``allowed`` has a row per query and a column per row."""
        queries = queries[:, self.dims]
        query_rest = self.norms_from_each_start(queries)
        # Norms are rounded, scores are not.
        bound = least - 1e-6 * (1 + np.abs(least))
        # How many lists each row is in, and the rows with the most first: every list is then a slice.
        lists = (self.rest[:-1] * query_rest[:-1].max(1)[:, None] >= bound.min()).sum(0)
        order = np.argsort(-lists, kind="stable")
        lists = lists[order]
        vectors, rest, allowed = self.vectors[order], self.rest[:, order], allowed[:, order] & (lists > 0)
        partial = np.zeros(allowed.shape)
        for group, start in enumerate(self.starts):
            n, dims = int((lists > group).sum()), slice(start, start + DIMENSIONS)
            partial[:, :n] += queries[:, dims] @ vectors[:n, dims].T
            added = np.minimum(lists, group + 1)
            allowed &= partial + query_rest[added].T * rest[added, np.arange(len(order))] >= bound[:, None]
            if allowed.mean() <= FEW:
                break
        query, row = np.nonzero(allowed)
        scores = np.einsum("ij,ij->i", queries[query], vectors[row])
        enough = scores >= least[query]
        return query[enough], order[row[enough]], scores[enough]


def fill_windows(index: ScoreIndex, queries: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores, or all, in each window: columns of query, window, row and score.

    ``low`` and ``high`` hold the ends of every query's windows, in hundredths, one column a window.
    Of equal scores, the first rows are taken."""
    largest = np.sqrt(np.square(queries).sum(1)) * index.rest[0].max(initial=0) + 1
    end = np.maximum(np.where(low <= high, low, np.inf).min(1) / 100, -largest)
    least = np.maximum(np.minimum(np.where(low <= high, high, -np.inf).max(1) / 100, 0.5 * largest), end)
    waiting, filled = np.flatnonzero(end < np.inf), [np.empty((4, 0))]
    while len(waiting):
        query, row, score = index.reaching(queries[waiting], least[waiting], allowed[waiting])
        order = np.lexsort([row, -score, query])
        query, row, score = query[order], row[order], score[order]
        full, found = least[waiting] <= end[waiting], []
        counts = np.full(len(waiting), k)
        for window in range(low.shape[1]):
            own_low, own_high = low[waiting, window], high[waiting, window]
            inside = np.flatnonzero((own_low[query] <= 100 * score) & (100 * score <= own_high[query]))
            n = np.bincount(query[inside], minlength=len(waiting))
            counts = np.where(own_low <= own_high, np.minimum(counts, n), counts)
            inside = inside[np.arange(len(inside)) - (np.cumsum(n) - n)[query[inside]] < k]
            found.append(np.stack([query[inside], np.full(len(inside), window), row[inside], score[inside]]))
        full |= counts >= k
        found = np.concatenate(found, axis=1)
        found = found[:, full[found[0].astype(int)]]
        found[0] = waiting[found[0].astype(int)]
        filled.append(found)
        waiting = waiting[~full]
        least = np.maximum(least - 0.1 * largest, end)
    return np.concatenate(filled, axis=1)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, with zeros behind the end of shorter ones."""
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = pc.list_flatten(lists).to_numpy()
    return rows


def search_block(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool, percent: tuple[int, int]) -> pa.Table:
    """The best rows of a block for each anchor, or for each positive that an anchor brings."""
    rows = rows.sort_by("id")
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (rows, anchors)) or 1
    index, queries = ScoreIndex(matrix(rows["vector"], width)), matrix(anchors["vector"], width)
    ids, asked = ([*t["id"].to_pylist()] for t in (rows, anchors))
    _, labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (rows, anchors)]), return_inverse=True)
    place = {own: i for i, own in enumerate(ids)}
    positives = anchors["positives"].to_pylist()
    scores = np.full((len(asked), max(map(len, positives), default=1) or 1), np.nan)
    for own, found in zip(scores, positives):
        own[: len(found)] = [p["score"] for p in found]
    found = [np.empty((4, 0))]
    for start in range(0, len(asked), ANCHORS):
        some = slice(start, start + ANCHORS)
        allowed = (labels[len(ids) :][some, None] == labels[: len(ids)]) == same_label
        for i, own in enumerate(asked[some]):
            if own in place:
                allowed[i, place[own]] = False
        if same_label:
            low = np.full((len(allowed), 1), -np.inf)
            high = -low
        else:
            # A window that is missing is as empty as one under a negative score.
            low, high = (np.nan_to_num(p * scores[some], nan=e) for p, e in zip(percent, (1, 0)))
        part = fill_windows(index, queries[some], allowed, low, high, k)
        part[0] += start
        found.append(part)
    anchor, window, row, score = np.concatenate(found, axis=1)
    anchor, window, row = (x.astype(np.int64) for x in (anchor, window, row))
    columns = {"anchor_id": anchors["id"].take(pa.array(anchor))}
    if not same_label:
        columns["positive"] = pa.array([positives[a][w] for a, w in zip(anchor, window)], anchors.schema.field("positives").type.value_type)
    return pa.table(columns | {"id": rows["id"].take(pa.array(row)), "score": pa.array(score, pa.float64())})


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 10_000,
    block_anchors: int = 10_000,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``: for each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score between ``percent`` of the positive's score.

    Components are rounded down to whole steps of 1 / ``scale``, which makes scores whole numbers.
    Of equal scores, smaller ids come first. An anchor is neither its own positive nor negative.
    Rows without an id, a label or a vector, or with a null or infinite component or NaN, take no
    part. Missing components of shorter vectors count as 0. Of rows that repeat an id, the least by
    label, then vector, counts. ``is_anchor`` is a condition on ``rows``, null for no."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    chosen = F.struct(F.col(label_col).alias("label"), steps.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    own = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(F.col(id_col).alias("id"), chosen.alias("row"))
    table = materialised(own.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    n_rows, n_anchors = table.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = math.ceil(n_rows / block_rows) or 1, math.ceil(n_anchors / block_anchors) or 1
    id_sql = table.schema["id"].dataType.simpleString()
    positive_sql = f"struct<id: {id_sql}, score: double>"

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # New names, since Spark mixes up columns that both sides have from the same table.
        blocks = df.select([F.col(c).alias(c) for c in df.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
        blocks = blocks.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
        # A stated number of partitions keeps adaptive execution from putting many blocks into one task.
        return blocks.repartition(2 * n_own * n_other, "r", "a").groupBy("r", "a")

    def best(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        def search(block: pa.Table, asked: pa.Table) -> pa.Table:
            return search_block(block, asked, k, same_label, percent) if len(block) and len(asked) else nothing.empty_table()

        blocks = dealt(table.select("id", "label", "vector"), "r", row_blocks, "a", anchor_blocks)
        asked = dealt(anchors.select("id", "label", "vector", "positives"), "a", anchor_blocks, "r", row_blocks)
        kept = ["anchor_id"] if same_label else ["anchor_id", "positive"]
        schema = f"anchor_id {id_sql}, {'' if same_label else f'positive {positive_sql}, '}id {id_sql}, score double"
        nothing = to_arrow_schema(StructType.fromDDL(schema))
        order = Window.partitionBy(*kept).orderBy(F.col("score").desc(), "id")
        found = blocks.cogroup(asked).applyInArrow(search, schema)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = table.where("is_anchor")
    first = best(anchors.withColumn("positives", F.array().cast(f"array<{positive_sql}>")), positives, True)
    pairs = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return best(materialised(anchors.join(pairs, "id")), negatives, False).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positive.score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
