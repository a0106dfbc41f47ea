"""Finds passages of test sets in training texts, and cuts them out.

A test item leaks where ten of its words in a row stand in a text; an item of fewer words leaks
where all of them do. Each task turns shards of its texts into FM-indexes, searches them for all
phrases of the test items backwards, locates what it finds and merges overlapping places. Texts are
read once and not shuffled.

Test items reach the tasks in blocks of bounded size. More than one block takes one pass over the
texts each, and a pass goes on from the places that those before it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import materialised, read_table
from veredas.llm.phrase_index import PhraseIndex, ranges

PHRASE_WORDS = 10

#: For each byte of UTF-8: digits, letters and all that is not ASCII make up words, A-Z in lower case.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
SPANS_SQL = "array<struct<first: int, last: int>>"
FOUND_SQL = f"n_words bigint, spans {SPANS_SQL}, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Phrases:
    """All phrases of a block of test items, as numbers of their words, by length.

    ``items`` are pairs of an id, which may be null, and a text in UTF-8."""

    def __init__(self, items: list[tuple[str | None, bytes]], phrase_words: int):
        self.numbers: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items if name is not None})
        place = {name: i for i, name in enumerate(self.names)}
        by_length: dict[int, tuple[list, list]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if words:
                length = min(phrase_words, len(words))
                phrases, owners = by_length.setdefault(length, ([], []))
                phrases.append(np.lib.stride_tricks.sliding_window_view(np.array(words), length))
                owners.append(np.full(len(phrases[-1]), place.get(name, -1)))
        #: Per length: distinct phrases, and the items of each one after the other.
        self.by_length = []
        for length, (phrases, owners) in sorted(by_length.items()):
            distinct, which = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
            self.by_length.append((distinct, np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), pairs[1]))
        self.shortest = min(by_length, default=0)


def search_shard(texts: list[np.ndarray], earlier: list[list[dict]], phrases: Phrases) -> tuple[list, list]:
    """Per text, the merged places of phrases as (first, last) words, and the items they are from.
    Texts are word numbers, 0 for words that no item has, and end with a 0; ``earlier`` has the
    places known before."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts, words = ends - sizes, np.concatenate(texts)
    # Changes in the number of phrases that cover a word.
    change = np.zeros(len(words) + 1, np.int64)
    for start, spans in zip(starts, earlier):
        for span in spans:
            change[start + span["first"]] += 1
            change[start + span["last"] + 1] -= 1

    # A stretch of words that items have, shorter than any phrase, cannot hold one.
    edges = np.flatnonzero(np.diff(words > 0, prepend=False))
    long = edges[1::2] - edges[::2] >= phrases.shortest
    runs, run_sizes = edges[::2][long], edges[1::2][long] - edges[::2][long] + 1
    places = ranges(runs, run_sizes)
    hits = [np.empty((2, 0), np.int64)]
    if len(places):
        index = PhraseIndex(words[places], len(phrases.numbers))
        for distinct, item_starts, items in phrases.by_length:
            rows, found = index.find(distinct)
            at = places[index.locate(ranges(rows, found))]
            np.add.at(change, at, 1)
            np.add.at(change, at + distinct.shape[1], -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), np.repeat(np.arange(len(distinct)), found)]), axis=1)
            n_items = np.diff(item_starts)[pairs[1]]
            hits.append(np.stack([np.repeat(pairs[0], n_items), items[ranges(item_starts[pairs[1]], n_items)]]))

    # Words behind each other that phrases cover make one span. Breaks are never covered.
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    first, last = edges[::2], edges[1::2] - 1
    text_of = np.searchsorted(ends, first, "right")
    spans = np.split(np.stack([first - starts[text_of], last - starts[text_of]], axis=1), np.searchsorted(text_of, np.arange(1, len(texts))))
    pairs = np.unique(np.concatenate(hits, axis=1), axis=1)
    pairs = pairs[:, pairs[1] >= 0]
    items = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(texts))))
    return spans, [[phrases.names[i] for i in own] for own in items]


def phrase_search(items: list[tuple[str | None, bytes]], phrase_words: int, shard_words: int):
    """A function over columns of texts, and of the spans and items known before."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        phrases = Phrases(items, phrase_words)
        number = phrases.numbers.get
        for batch in batches:
            rows, shard, spans, names, size = [], [], [], [], 0
            for last, (text, old_spans, old_names) in enumerate(zip(*batch), 1 - len(batch[0])):
                words = words_of((text.as_py() or "").encode())
                shard.append(np.fromiter(map(number, chain(words, [b""]), repeat(0)), np.int64, len(words) + 1))
                spans.append(old_spans.as_py() or [])
                names.append(old_names.as_py() or [])
                size += len(words)
                if size >= shard_words or not last:
                    for own, found, new in zip(shard, *search_shard(shard, spans, phrases)):
                        rows.append((len(own) - 1, [{"first": a, "last": b} for a, b in found.tolist()], new))
                    shard, spans, size = [], [], 0
            n_words, found, new = zip(*rows) if rows else ((), (), ())
            items_found = [sorted({*a, *b}) for a, b in zip(names, new)]
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(found, SPANS), pa.array(items_found, pa.list_(pa.string()))],
                ["n_words", "spans", "items"],
            )

    return search


def find_test_items(
    docs: DataFrame,
    tests: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
    shard_words: int = 1_000_000,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """``docs`` with a column ``leaks``: ``n_words`` of the text, ``spans`` of words (first and
    last, from 0) that phrases of the test items cover, and the ``items`` they are from, as text.

    Words are runs of digits, letters and characters beyond ASCII; only A-Z lose their case. Spans
    are in order, and neither touch nor overlap. Null and empty texts have no words, on either
    side. Rows of ``tests`` may repeat an id, whose texts then count as one item; the phrases of an
    item without an id are found, but it is not named. The column replaces one of that name; other
    columns stay, and rows that repeat each other are treated alike.

    An index covers some ``shard_words`` words. Test items are searched in blocks of about
    ``block_bytes`` bytes."""

    def blocks() -> Iterator[list[tuple[str | None, bytes]]]:
        block, size = [], 0
        for name, text in tests.select(F.col(item_col).cast("string"), item_text_col).toLocalIterator():
            if text:
                block.append((name, text.encode()))
                size += len(block[-1][1])
            if size >= block_bytes:
                yield block
                block, size = [], 0
        yield block

    spans, names = F.lit(None).cast(SPANS_SQL), F.lit(None).cast("array<string>")
    for n, block in enumerate(blocks()):
        if n:
            docs = materialised(docs)
            spans, names = F.col("leaks.spans"), F.col("leaks.items")
        search = F.arrow_udf(phrase_search(block, phrase_words, shard_words), FOUND_SQL)
        docs = docs.withColumn("leaks", search(text_col, spans, names))
    return docs


def cut_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of their spans and what stands between those."""
    kept = []
    for whole, own in zip(text.cast(pa.binary()), spans):
        whole, own = whole.as_py(), own.as_py()
        if whole and own:
            in_word = np.frombuffer(whole.translate(WORD_BYTES), np.uint8) != 32
            edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            cuts = [0, *(int(edges[e]) for s in own for e in (2 * s["first"], 2 * s["last"] + 1)), len(whole)]
            whole = b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        kept.append(whole)
    return pa.array(kept, pa.binary()).cast(pa.string())


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """A text without the words of ``leaks.spans``; a null text stays null."""
    return F.arrow_udf(cut_spans, "string")(text, spans)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words stand in passages of the benchmark, of how many items,
    a digest of those items' ids, and where the passages are."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return find_test_items(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id",
        "leaks.n_words",
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
        (F.size("leaks.spans") > 0).alias("contaminated"),
        "leaks.spans",
    )
