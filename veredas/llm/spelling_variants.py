"""Groups words that are one typing error apart, and names the usual spelling of each.

Two words differ by one inserted, deleted or replaced character exactly when their common prefix and
their common suffix together reach the length of the longer one less one. One of the two is then at
least half as long as the word, so only words that share a half are compared: sorted by that half,
they are cut into tiles, each a matrix of code points, and every tile is compared densely with
itself and with those after it that hold the same half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veredas.llm.common import ascii_lower, materialised

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
TILE = 128


def count_words(docs: DataFrame, text_col: str = "text", word_pattern: str = LATIN_WORD, max_held: int = 500_000) -> DataFrame:
    """``word``, with A-Z in lower case, and ``n``: how often it stands in all texts. Null texts
    have no words.

    Each task adds up its own words first and hands them on whenever it holds ``max_held``."""
    pattern = re.compile(word_pattern)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(pattern.findall(text.as_py() or ""))
                if len(held) >= max_held:
                    yield handed_on()
                    held.clear()
        yield handed_on()

    counted = docs.select(text_col).mapInArrow(count, "word string, n bigint")
    return counted.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def code_points(words: list[str], from_end: bool = False) -> np.ndarray:
    """One word a row, padded with zeros at its end; with ``from_end``, the words are reversed."""
    if from_end:
        words = [w[::-1] for w in words]
    width = max(map(len, words))
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def common_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points each row of ``left`` and each of ``right`` have in common from the
    start. Padding may count as common; a length beyond the shorter word means that it is whole."""
    length = np.zeros((len(left), len(right)), np.int32)
    equal = np.ones(length.shape, bool)
    for a, b in zip(left.T, right.T):
        equal &= a[:, None] == b[None, :]
        length += equal
    return length


def near_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``rows`` of words that are one edit apart. Rows are sorted by ``key``."""
    key, words = rows["key"].combine_chunks(), rows["word"].to_pylist()
    changed = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    group = np.concatenate([[0], np.cumsum(changed)])
    longest, from_end, part, mixed = (rows[c].to_numpy() for c in ("longest", "from_end", "part", "mixed"))
    sizes = np.array([len(w) for w in words])
    tiles = [slice(i, min(i + TILE, len(words))) for i in range(0, len(words), TILE)]
    forward = [code_points(words[t]) for t in tiles]
    backward = [code_points(words[t], from_end=True) for t in tiles]
    found = [np.empty((2, 0), np.int64)]
    for i, a in enumerate(tiles):
        for j in range(i, len(tiles)):
            b = tiles[j]
            if group[b.start] > group[a.stop - 1]:
                break
            shorter = np.minimum(sizes[a, None], sizes[None, b])
            longer = np.maximum(sizes[a, None], sizes[None, b])
            prefix = np.minimum(common_lengths(forward[i], forward[j]), shorter)
            suffix = np.minimum(common_lengths(backward[i], backward[j]), shorter)
            near = (prefix + suffix >= longer - 1) & (prefix < longer) & (longer - shorter <= 1)
            # A pair counts in one group: that of its longer word, and of the first half if it has that in common.
            near &= (group[a, None] == group[None, b]) & (longer == longest[a, None])
            near &= ~(from_end[a, None] & (prefix >= longer // 2))
            near &= ~mixed[a, None] | (part[a, None] != part[None, b])
            if i == j:
                near = np.triu(near, 1)
            left, right = np.nonzero(near)
            found.append(np.stack([left + a.start, right + b.start]))
    return tuple(np.concatenate(found, axis=1))


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of all near pairs. Batches come sorted by ``key``; a group that goes on in
    the next batch waits for it."""
    waiting = None
    for batch in chain(batches, [None]):
        if batch is None:
            rows, waiting = waiting, None
        else:
            rows = pa.concat_tables([*filter(None, [waiting]), pa.Table.from_batches([batch])])
            whole = pc.index(rows["key"], rows["key"][-1]).as_py() if len(rows) else 0
            rows, waiting = rows[:whole], rows[whole:]
        if rows:
            left, right = near_pairs(rows)
            own, other = np.concatenate([left, right]), np.concatenate([right, left])
            near = pa.table([rows["word"].take(pa.array(own)), rows["word"].take(pa.array(other)), rows["n"].take(pa.array(other))], ["word", "near", "near_n"])
            yield from near.combine_chunks().to_batches(max_chunksize=100_000)


def near_words(words: DataFrame, group_words: int = 20_000) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``; no word twice)
    that differ by exactly one inserted, deleted or replaced code point, in both directions.

    Words that share a half meet in one task. Where more than ``group_words`` do, they are dealt
    into parts, and every two parts meet in a task of their own."""
    size = F.char_length("word")
    half = F.expr("longest div 2").cast("int")
    halves = (
        words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end"))
        .withColumn("half", F.when(F.col("from_end"), F.expr("right(word, longest - longest div 2)")).otherwise(F.substring("word", F.lit(1), half)))
    )
    names = ["longest", "from_end", "half"]
    large = halves.groupBy(names).count().where(F.col("count") > group_words)
    parts = F.coalesce(F.ceil(F.col("count") / group_words), F.lit(1)).cast("int")
    dealt = (
        halves.join(large, names, "left")
        .withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    )
    key = F.concat_ws(" ", "longest", "from_end", F.least("part", "other"), F.greatest("part", "other"), "half")
    rows = dealt.select(key.alias("key"), "word", "n", "longest", "from_end", "part", (F.col("part") != F.col("other")).alias("mixed"))
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare_groups, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, ratio: float = 5, group_words: int = 20_000) -> DataFrame:
    """Every one of ``words`` (``word``, ``n``) with ``form``, the usual spelling that it is
    probably an error of, and ``root``, where the forms of forms end.

    The form is the most frequent near word (of equally frequent ones, the first in code-point
    order), if it is at least ``ratio`` times as frequent as the word; else it is null, and the
    word is its own root. ``n_near`` counts the near words, ``form_n`` is the form's ``n``. Rows
    without a word take no part; no word may come twice. ``ratio`` must be above 1, so that forms
    never lead back."""
    words = materialised(words.select("word", "n").where("word IS NOT NULL"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, group_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = materialised(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Each round doubles how many forms a word is ahead on its way. Frequencies bound that way.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest_way = math.log(most / least, ratio) if least else 0
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest_way + 1)) if longest_way else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialised(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """The spelling variants among words of at least ``min_chars`` characters that stand at least
    ``min_count`` times in the texts of ``docs``."""
    words = count_words(docs).where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count))
    return spelling_variants(words)
