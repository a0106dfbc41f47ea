"""Packs examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that bear loss. Each
example needs some of each, which makes this vector bin packing. The sequence being filled takes,
from a window of waiting examples, the one whose needs have the largest dot product with the room
left, so that it uses most of what there is most of. When no waiting example fits, the longest is
cut to fill the sequence to its end. A sequence that another limit closes early is cut back to a
power of two, and what was cut off waits again.

Every task packs the examples of its own partition, in one pass and without a shuffle. What is
left at its end goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from veredas.llm.common import read_table
from veredas.llm.tokens import part_encoder, tokenizer_json

END_ID = 2
ID_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Waiting:
    """The part of an example that is not packed yet: tokens ``start`` to ``end``. Tokens from
    ``loss_from`` on bear loss."""

    example: object
    start: int
    end: int
    loss_from: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))


@dataclass(frozen=True)
class Piece:
    example: object
    start: int
    length: int
    offset: int


class Packer:
    """Fills sequences from a window of waiting examples."""

    def __init__(self, limits: Limits, window: int = 256):
        self.limits, self.window = limits, window
        self.waiting: list[Waiting] = []
        self.needs = np.zeros((window, 3))
        self.left = 0

    def add(self, example: object, n_tokens: int, loss_from: int = 0) -> None:
        item = Waiting(example, 0, n_tokens, loss_from)
        self.needs[len(self.waiting)] = item.needs()
        self.waiting.append(item)
        self.left += n_tokens

    def take(self, i: int, length: int) -> Waiting:
        """Takes ``length`` tokens off waiting example ``i``, which leaves the window if that is
        all of it."""
        item = self.waiting[i]
        taken = Waiting(item.example, item.start, item.start + length, item.loss_from)
        item.start += length
        if item.start < item.end:
            self.needs[i] = item.needs()
        else:
            last = self.waiting.pop()
            if i < len(self.waiting):
                self.waiting[i] = last
                self.needs[i] = self.needs[len(self.waiting)]
        self.left -= length
        return taken

    def give_back(self, taken: Waiting) -> None:
        """Lets tokens that were taken wait again."""
        self.left += taken.end - taken.start
        for i, item in enumerate(self.waiting):
            if item.example is taken.example and item.start == taken.end:
                item.start = taken.start
                self.needs[i] = item.needs()
                return
        self.needs[len(self.waiting)] = taken.needs()
        self.waiting.append(taken)

    def fill(self, capacity: int) -> list[Piece]:
        """The pieces of one sequence: ``capacity`` tokens, or a smaller power of two."""
        whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        room = np.array([capacity, self.limits.segments, self.limits.loss_tokens], float)
        taken: list[Waiting] = []
        while self.waiting and room[0] > 0 and room[1] > 0:
            needs = self.needs[: len(self.waiting)]
            value = np.where((needs <= room).all(1), needs @ (room / whole**2), -1)
            i = int(value.argmax())
            length = int(needs[i, 0])
            if value[i] < 0:
                i = int(needs[:, 0].argmax())
                item = self.waiting[i]
                without_loss = max(0, item.loss_from - item.start)
                length = int(min(room[0], needs[i, 0], without_loss + room[2]))
                if not length:
                    break
            taken.append(self.take(i, length))
            room -= taken[-1].needs()
        size = int(capacity - room[0])
        surplus = size - (1 << size.bit_length() - 1) if room[0] else 0
        while surplus:
            last = taken.pop()
            cut = max(last.start, last.end - surplus)
            surplus -= last.end - cut
            self.give_back(Waiting(last.example, cut, last.end, last.loss_from))
            if cut > last.start:
                taken.append(Waiting(last.example, last.start, cut, last.loss_from))
        offsets = accumulate((t.end - t.start for t in taken), initial=0)
        return [Piece(t.example, t.start, t.end - t.start, offset) for t, offset in zip(taken, offsets)]

    def pack(self, examples: Iterable[tuple[object, int, int]]) -> Iterator[list[Piece]]:
        """Sequences of all ``examples``: pairs of any object, its length and where loss starts."""
        for example, n_tokens, loss_from in examples:
            if n_tokens:
                self.add(example, n_tokens, loss_from)
            while len(self.waiting) == self.window:
                yield self.fill(self.limits.tokens)
        while self.left:
            yield self.fill(min(self.limits.tokens, 1 << (self.left.bit_length() - 1)))


PIECES = (
    "start bigint, length bigint, ids binary, example_tokens bigint, sequence_id bigint, offset bigint"
)


def pack_texts(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    limits: Limits = Limits(),
    prompt_col: str | None = None,
    max_remembered: int = 1_000_000,
) -> DataFrame:
    """One row per piece of a text: ``id_col``, where the piece starts among the text's tokens and
    its length, its ids (little-endian unsigned 32-bit), the text's number of tokens, and the
    sequence and the offset there.

    ``definition`` is a tokenizer's JSON; ``end_id`` ends every text. All its tokens bear loss.
    ``prompt_col`` holds what comes before a text and bears none; a null prompt is empty. Each
    token is in exactly one piece, and the pieces of a sequence follow each other without a gap.
    Null and empty texts have the end token only. Repeated ids are packed like any others; other
    columns of ``docs`` do not appear.

    Up to twice ``max_remembered`` words are remembered with their ids by every Python worker: more
    make rare words faster, fewer leave memory to the jobs that follow."""
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(definition, max_remembered)
        first = TaskContext.get().partitionId() << 40

        def examples():
            for batch in batches:
                doc_ids, *texts = batch.columns
                *prompts, answers = (encoder.encode(t.as_py() for t in column) for column in texts)
                for doc_id, prompt, ids in zip(doc_ids, *prompts or [repeat(b"")], answers):
                    ids = prompt + ids + end
                    yield (doc_id.as_py(), ids), len(ids) // ID_BYTES, len(prompt) // ID_BYTES

        rows = []
        for n, pieces in enumerate(Packer(limits).pack(examples())):
            for p in pieces:
                doc_id, ids = p.example
                piece = ids[p.start * ID_BYTES : (p.start + p.length) * ID_BYTES]
                rows.append((doc_id, p.start, p.length, piece, len(ids) // ID_BYTES, first + n, p.offset))
            if len(rows) >= 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    schema = f"`{id_col}` {id_type.simpleString()}, {PIECES}"
    names = [id_col, *(c.split()[0] for c in PIECES.split(", "))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    kinds = [to_arrow_type(id_type), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(id_col, *filter(None, [prompt_col]), text_col).mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None, max_remembered: int = 1_000_000) -> DataFrame:
    """Where every piece of the documents' texts went, with a checksum of its ids."""
    pieces = pack_texts(docs, tokenizer_json("word_bpe_49k.json", tokenizer_folder), max_remembered=max_remembered)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, source_dir, "documents"))
