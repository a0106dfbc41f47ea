"""Finds near copies: documents whose sets of five-word shingles overlap by 0.8 or more.

The join follows chosen paths. A set is represented by tokens: the minimum of its shingles under
each of some hash functions, which two sets share as often as their similarity says. In each run,
sets are split by the values of one or two sampled tokens; buckets that are still too large are
split again by other tokens, and small ones are compared by brute force. Two similar sets may part
ways in one run, so as many runs are made as the target recall needs.

Documents with the same words are joined first and count as one set. What buckets find are only
candidates: the shingles themselves are compared within each connected group of candidates. No
pair is ever written out: a comparison returns, per set, the number of its links and one link
towards its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import arrays, materialised, read_table
from veredas.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 64
MAX_BUCKET = 1000
MAX_DEPTH = 6

_random = np.random.default_rng(20)
WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
TOKEN_FACTORS = _random.integers(1, 2**32, (TOKENS, 1), dtype=np.uint32) | np.uint32(1)
TOKEN_OFFSETS = _random.integers(0, 2**32, (TOKENS, 1), dtype=np.uint32)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash per run of ``SHINGLE_WORDS`` words, given the words' hashes; a shorter text is one
    shingle."""
    words = words.view(np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for i, factor in enumerate(WORD_FACTORS[: len(words)]):
        mixed += words[i : i + n] * factor
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def min_tokens(shingles: np.ndarray) -> np.ndarray:
    small = shingles.astype(np.uint32)
    tokens = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(small), 4096):
        np.minimum(tokens, (TOKEN_FACTORS * small[start : start + 4096] + TOKEN_OFFSETS).min(1), out=tokens)
    return tokens.view(np.int32)


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "\\s+"), lambda w: w != "")


def set_key(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ")))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def drawn_tokens(run: int, level: int) -> np.ndarray:
    """The tokens by which one run splits large buckets of ``level``: one or, once in
    1 / ``SIMILARITY`` - 1, two."""
    chance = np.random.default_rng((run, level))
    return chance.choice(TOKENS, 1 + int(chance.random() < 1 / SIMILARITY - 1), replace=False)


def simulated_pairs(seed: int, pairs: int = 400_000) -> np.ndarray:
    """Which tokens (rows) are equal in pairs of sets (columns) at exactly ``SIMILARITY``."""
    chance = np.random.default_rng(seed)
    return np.array([chance.random(pairs, np.float32) < SIMILARITY for _ in range(TOKENS)])


def found_in_run(equal: np.ndarray, run: int) -> np.ndarray:
    """Which pairs still share a bucket of this run after ``MAX_DEPTH`` splits."""
    return np.all([equal[drawn_tokens(run, level)].any(0) for level in range(MAX_DEPTH)], axis=0)


@cache
def search_effort(recall: float) -> tuple[int, int]:
    """How many runs to make, and how many equal tokens to want of a candidate, so that ``recall``
    of the pairs at exactly ``SIMILARITY`` are found even where all buckets are split to the end.

    All runs draw from the same tokens, so their chances are not independent: they are counted on
    simulated pairs. The tokens wanted may lose half of what ``recall`` leaves."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    equal = simulated_pairs(seed=0)
    n_equal = equal.sum(0)
    least = int(np.quantile(n_equal, (1 - recall) / 2, method="lower"))
    runs, found = 0, np.zeros(len(n_equal), bool)
    while (found & (n_equal >= least)).mean() < recall:
        found |= found_in_run(equal, runs)
        runs += 1
    return runs, least


def next_paths(run: int, level: int, path: Column) -> list[Column]:
    """Where one run sends a set from ``path``: one path or two, each named after a token."""
    return [F.xxhash64(path, F.lit(int(t)), F.get("tokens", F.lit(int(t)))) for t in drawn_tokens(run, level)]


def shared_buckets(sets: DataFrame, runs: int) -> DataFrame:
    """``key``, ``bucket`` and ``size`` for the buckets that more than one of ``sets`` reach."""

    def with_sizes(nodes: DataFrame) -> DataFrame:
        sizes = nodes.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        return materialised(nodes.join(sizes, "bucket"))

    def split(nodes: DataFrame, level: int, from_path: Callable[[int], Column]) -> DataFrame:
        steps = [F.array(*[F.struct(F.lit(r).alias("run"), p.alias("bucket")) for p in next_paths(r, level, from_path(r))]) for r in range(runs)]
        if level:
            step = F.coalesce(*[F.when(F.col("run") == r, s) for r, s in enumerate(steps)])
        else:
            step = F.flatten(F.array(*steps))
        return nodes.select("key", F.explode(step).alias("step")).select("key", "step.*")

    nodes = with_sizes(split(sets, 0, lambda run: F.lit(run)))
    done = nodes.where(F.col("size") <= MAX_BUCKET)
    for level in range(1, MAX_DEPTH):
        large = nodes.where(F.col("size") > MAX_BUCKET)
        if large.isEmpty():
            return done
        nodes = with_sizes(split(large.join(sets, "key"), level, lambda run: F.col("bucket")))
        done = done.union(nodes.where(F.col("size") <= MAX_BUCKET))
    return done.union(nodes.where(F.col("size") > MAX_BUCKET))


def in_blocks(rows: DataFrame, group: str, max_rows: int = MAX_BUCKET) -> DataFrame:
    """``rows`` dealt so that every two of a group meet in exactly one ``block`` of about
    ``max_rows`` rows or fewer. ``size`` is the number of rows of the group. A large group is cut
    into parts, and each two parts make a block; ``part`` is then 0 or 1, and only rows of
    different parts are to be compared. Rows of one part meet in a block where ``part`` is null."""
    parts = F.when(F.col("size") <= max_rows, 1).otherwise(F.ceil(F.col("size") * 2 / max_rows)).cast("int")
    own = F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts")).cast("int")
    return (
        rows.withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("part", F.when(F.col("own") != F.col("other"), (F.col("own") > F.col("other")).cast("int")))
        .drop("parts", "own", "other")
    )


def compare_blocks(rows: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compares the rows of each ``block``: ``key``, ``links`` (the weights of the linked rows
    added up) and ``towards``, the smallest key that links within the block lead to, for every row
    with a link.

    ``similar`` gets a block's rows and returns a square matrix of truth values."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, "block"):
            if len(block) < 2:
                continue
            linked = similar(block)
            np.fill_diagonal(linked, False)
            if block["part"].null_count == 0:
                part = block["part"].to_numpy()
                linked &= part[:, None] != part
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            weights = block["weight"].to_numpy()[some]
            keys = np.array([block["key"][int(i)].as_py() for i in some], object)
            rank = np.argsort(np.argsort(keys))
            least, before = rank, None
            while before is None or (least != before).any():
                before = least
                least = np.minimum(least, np.where(linked, least, len(some)).min(1))
            towards = np.sort(keys)[least]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(linked @ weights), pa.array(towards, pa.binary())],
                ["key", "links", "towards"],
            )

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "key binary, links bigint, towards binary")


def sorted_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The groups of rows with the same value, of batches sorted by ``column``."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[column].to_numpy()
        ends = [*(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        start = 0
        for end in ends:
            if open_rows and open_rows[-1][column][-1].as_py() != values[start]:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_rows.append(batch.slice(start, end - start))
            start = end
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def similar_tokens(block: pa.Table, least: int) -> np.ndarray:
    """Pairs that may reach ``SIMILARITY``: ``least`` or more of their tokens are equal."""
    tokens = np.stack([*arrays(block["tokens"])])
    equal = np.zeros((len(tokens), len(tokens)), np.uint8)
    for column in tokens.T:
        equal += column[:, None] == column
    return equal >= least


def similar_shingles(block: pa.Table) -> np.ndarray:
    """Pairs whose sets of shingles overlap by ``SIMILARITY`` or more."""
    sets = [np.unique(shingle_hashes(w)) for w in arrays(block["words"])]
    sizes = np.array([len(s) for s in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    shared = np.empty((len(sets), len(sets)), np.int64)
    present = np.zeros(len(distinct), np.int32)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        own = numbers[start : start + size]
        present[own] = 1
        shared[i] = np.add.reduceat(present[numbers], starts)
        present[own] = 0
    return shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-9


def join_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Words are what stands between white space, in lower case. ``n_links`` is the number of other
    rows whose shingles overlap by ``SIMILARITY`` or more. Rows linked directly or through others
    share ``class_id``, the smallest id among them. ``recall`` is the share of links at exactly
    that similarity which a search has to find; closer copies are found more surely.

    Texts with fewer than five words are one shingle. Null, empty and blank texts have no links
    and are classes of their own. Ids may be missing or repeated; other columns do not appear."""
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    tokens = F.arrow_udf(lambda w: pa.array([min_tokens(shingle_hashes(x)) for x in arrays(w)], pa.list_(pa.int32())), "array<int>")
    rows = materialised(
        texts.select("id", F.when(F.size("words") > 0, set_key(F.col("words"))).alias("key"), word_hashes(F.col("words")).alias("hashes"))
        .select("id", "key", F.when(F.col("key").isNotNull(), tokens("hashes")).alias("tokens"))
    )
    sets = materialised(
        rows.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("weight"), F.first("tokens").alias("tokens"))
    )

    runs, least = search_effort(recall)
    buckets = shared_buckets(sets.select("key", "tokens"), runs)
    candidates = compare_blocks(
        in_blocks(buckets.select("key", "bucket", "size").join(sets, "key"), "bucket"), lambda block: similar_tokens(block, least)
    )
    groups = connected_components(candidates, "key", "towards")
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")

    wanted = sized.join(sets.select("key", "weight"), F.col("node") == F.col("key")).drop("node")
    compared = (
        texts.select(set_key(F.col("words")).alias("key"), F.array_join("words", " ").alias("text"))
        .dropDuplicates(["key"])
        .join(wanted, "key")
        .withColumn("words", word_hashes(F.split("text", " ")))
        .drop("text")
    )
    links = materialised(compare_blocks(in_blocks(compared, "component"), similar_shingles))
    classes = connected_components(links, "key", "towards")

    per_set = (
        sets.select("key", "weight")
        .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("key", F.coalesce("component", "key").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    )
    smallest = rows.groupBy("key").agg(F.min("id").alias("id")).join(per_set, "key").groupBy("class").agg(F.min("id").alias("class_id"))
    answer = per_set.where("n_links > 0").join(smallest, "class").select("key", "class_id", "n_links")
    return rows.join(answer, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return join_near_copies(read_table(spark, source_dir, "documents"))
