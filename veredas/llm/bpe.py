"""Byte-level BPE encoding through a table of distinct words, and decoding through a piece table.

A text's tokens never cross the border between two words, so a word's ids are the same wherever
it stands. Documents are read in pages of some million characters. Every page sends its distinct
words, dealt into buckets, to the tasks that hold the buckets' words of all pages; there each
distinct word is encoded once, and its ids go back to the pages that asked. A page then puts the
ids of its texts together by position.

Pages keep the exchange small: a word crosses it once per page and not once per occurrence, and
its ids return in the order in which the page can list its words again. White space and special
tokens, of which there are few kinds, are encoded on the spot.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from veredas.llm.common import arrays, read_table
from veredas.llm.tokens import part_encoder, tokenizer_json

SPACE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A run of other characters with the space before it; white space that is left over.
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

PAGE_CHARS = 8_000_000
DECODED_ROWS = 500


class WordSplitter:
    """Cuts texts into words; a tokenizer's special tokens are words of their own."""

    def __init__(self, definition: str):
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def split(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        return self.words(text)

    def distinct(self, texts: Iterable[str]) -> set[str]:
        """The words of all texts. Only one text at a time is held in pieces, which take some ten
        times its size."""
        found: set[str] = set()
        for text in texts:
            found.update(self.split(text))
        return found

    @staticmethod
    def words(text: str) -> list[str]:
        # Where all white space is single spaces and line ends between words, cutting there gives
        # the same words in a fraction of the time.
        if text and "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return WORDS.findall(text)


@lru_cache(maxsize=2)
def word_splitter(definition: str) -> WordSplitter:
    return WordSplitter(definition)


def pages(batches: Iterator[pa.RecordBatch], page_chars: int) -> Iterator[tuple[int, list, list[str]]]:
    """The partition's documents as (page number, ids, texts), each page of ``page_chars``
    characters or one document more."""
    page, ids, texts, chars = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= page_chars:
                yield page, ids, texts
                page, ids, texts, chars = page + 1, [], [], 0
    if ids:
        yield page, ids, texts


def dealt_words(words: set[str], buckets: int) -> list[bytes]:
    """Per bucket, its share of ``words`` in order, one a line. White space is left out."""
    dealt: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in sorted(w.encode("utf-8", "replace") for w in words if not w.isspace()):
        dealt[zlib.crc32(word) % buckets].append(word)
    return [b"\n".join(share) for share in dealt]


def encode_texts(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", page_chars: int = PAGE_CHARS
) -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for every row of ``docs``.

    ``definition`` is the JSON of a byte-level BPE tokenizer without a normaliser. The ids equal
    those of encoding each whole text without adding special tokens; a null text counts as empty
    and has none. Rows that repeat an id are encoded one by one; other columns do not appear.

    ``docs`` is read twice. Should a page hold other rows the second time, as can happen after a
    shuffle without a fixed order, its words are encoded on the spot."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(id_col, text_col)
    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def page_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_splitter(definition)
        for page, _, page_texts in pages(batches, page_chars):
            dealt = {b: zstandard.compress(w) for b, w in enumerate(dealt_words(words.distinct(page_texts), buckets)) if w}
            if dealt:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page] * len(dealt)), pa.array(dealt.keys(), pa.int32()), pa.array(dealt.values())],
                    ["page", "bucket", "words"],
                )

    def encoded_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All pages' requests for a word are in this task: the encoder has to remember its words,
        # and none of other tasks.
        encoder = part_encoder(definition)
        encoder.forget()
        for batch in batches:
            for page, bucket, packed in zip(*batch.columns):
                words = zstandard.decompress(packed.as_py())
                found = encoder.encode_parts(words.decode().split("\n"))
                sizes = np.array([len(f) // 4 for f in found], "<u4").tobytes()
                row = page.as_py(), bucket.as_py(), zlib.crc32(words), zstandard.compress(sizes), zstandard.compress(b"".join(found))
                yield pa.RecordBatch.from_pylist([dict(zip(answer.names, row))], answer)
        encoder.forget()

    def page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for page, ids, page_texts in pages(batches, page_chars):
            packed = [packer.compress(t.encode("utf-8", "replace")) for t in page_texts]
            yield pa.RecordBatch.from_arrays([pa.array([page] * len(ids)), pa.array(ids, id_type), pa.array(packed)], ["page", "id", "packed"])

    def joined(left: pa.Table, right: pa.Table) -> pa.Table:
        splitter = word_splitter(definition)

        def unpacked() -> Iterator[str]:
            return (zstandard.decompress(p.as_py()).decode() for p in left["packed"])

        words = splitter.distinct(unpacked())
        dealt = dealt_words(words, buckets)
        ids_of: dict[str, bytes] = {}
        for batch in right.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            own = dealt[row["bucket"]]
            if zlib.crc32(own) == row["checksum"]:
                ends = np.cumsum(np.frombuffer(zstandard.decompress(row["sizes"]), "<u4"), dtype=np.int64) * 4
                ids, ends = zstandard.decompress(row["ids"]), ends.tolist()
                ids_of.update(zip(own.decode().split("\n"), (ids[a:b] for a, b in zip([0, *ends], ends))))
        if missing := [w for w in words if w not in ids_of]:
            ids_of.update(zip(missing, part_encoder(definition).encode_parts(missing)))
        del words, dealt
        found, offsets = bytearray(), [0]
        for text in unpacked():
            found += b"".join(map(ids_of.__getitem__, splitter.split(text)))
            offsets.append(len(found) // 4)
        values = pa.array(np.frombuffer(found, "<i4"))
        return pa.table({id_col: left["id"], "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)})

    answer = pa.schema({"page": pa.int64(), "bucket": pa.int32(), "checksum": pa.int64(), "sizes": pa.binary(), "ids": pa.binary()})
    id_sql = docs.schema[id_col].dataType.simpleString()
    dictionary = (
        texts.mapInArrow(page_words, "page bigint, bucket int, words binary")
        .repartition(buckets, "bucket")
        .mapInArrow(encoded_words, "page bigint, bucket int, checksum bigint, sizes binary, ids binary")
    )
    return (
        texts.mapInArrow(page_texts, f"page bigint, id {id_sql}, packed binary")
        .groupBy("page")
        .cogroup(dictionary.groupBy("page"))
        .applyInArrow(joined, f"`{id_col}` {id_sql}, ids array<int>")
    )


def piece_table(definition: str) -> list[bytes]:
    """The bytes of every id. In a byte-level vocabulary printable bytes stand for themselves and
    the others, in order, for the characters from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in tokenizer["model"]["vocab"].items() if not set(token) - byte_of.keys()}
    pieces |= {t["id"]: t["content"].encode() for t in tokenizer["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def texts_of(ids: pa.Array, pieces: list[bytes], rows: int = DECODED_ROWS) -> Iterator[pa.Array]:
    """The texts that lists of ids stand for, at most ``rows`` at a time: a batch of Spark may hold tens
    of megabytes, and decoding it takes several times its size."""
    for start in range(0, len(ids), rows):
        some = arrays(ids.slice(start, rows))
        yield pa.array([b"".join(map(pieces.__getitem__, i.tolist())).decode("utf-8", "replace") for i in some], pa.string())


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ids stand for, special tokens included.

    Every id is joined with its piece; the table of pieces is as large as the vocabulary and goes
    to every task. Null ids give an empty text, bytes that are no UTF-8 the replacement
    character."""
    pieces = piece_table(definition)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from texts_of(batch, pieces)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from
    them."""
    definition = tokenizer_json("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, source_dir, "documents"), definition)
    return decode_ids(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
