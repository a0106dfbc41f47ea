"""Encoding, decoding and packing against the tokenizers library."""

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from veredas.llm import bpe, packing
from veredas.llm.tokens import PartEncoder, tokenizer_json

# Made-up texts with every kind of white space, special tokens, controls and long words.
TEXTS = [
    None, "", " ", "a", "  a  b \n\n c\t", "<|endoftext|>", "a  <|endoftext|>  b", "don't  it's", "x\x1cy \x1f z\x85w", "é é İ Σς ﬁ",
    "a b　 c", "😀😀 ‍", "word " * 30000, "w" * 5000, "tab\t\ttab\r\n", "\x00", "a\n b\n\nc",
    "a\tb\tc\n\n", "a\xa0b  c", "a\x1cb\x1fc\n\n",
]
ODD_TEXT = st.text(st.sampled_from("ab' \n\t\x1c\x85 ́é1.<|>É "), max_size=40)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "a", "x"), (3, "another", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def encode_all(name, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_and_decoding_equal_the_library(docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    rows = docs.select("doc_id", "text").collect()
    tokenizer, expected = encode_all("byte_bpe_50k.json", [r["text"] for r in rows])
    encoded = bpe.encode_texts(docs, definition, page_chars=1000)
    got = sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in bpe.decode_ids(encoded, definition).collect()), key=repr)
    assert got == sorted(((r["doc_id"], i, tokenizer.decode(i, skip_special_tokens=False)) for r, i in zip(rows, expected)), key=repr)
    assert bpe.encode_texts(docs.limit(0), definition).count() == 0


@pytest.fixture(scope="module")
def encoders():
    byte, word = tokenizer_json("byte_bpe_50k.json"), tokenizer_json("word_bpe_49k.json")
    return Tokenizer.from_str(byte), bpe.WordSplitter(byte), Tokenizer.from_str(word), PartEncoder(word, max_remembered=20), PartEncoder(byte)


@settings(max_examples=300, deadline=None)
@given(text=ODD_TEXT)
def test_words_and_parts_never_split_a_token(encoders, text):
    byte, splitter, word, parts, _ = encoders

    def ids(tokenizer, t):
        return tokenizer.encode(t, add_special_tokens=False).ids

    words = splitter.split(text)
    assert "".join(words) == text and [i for w in words for i in ids(byte, w)] == ids(byte, text)
    assert np.frombuffer(*parts.encode([text]), "<u4").tolist() == ids(word, text)


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.characters(min_codepoint=32, max_codepoint=0x24F) | st.sampled_from("aé.,'İ\u0301"), max_size=12))
def test_latin_words_and_punctuation_equal_the_library(encoders, text):
    for tokenizer, encoder in (encoders[0], encoders[4]), (encoders[2], encoders[3]):
        for part in [*text.split(), *(f" {p}" for p in text.split())]:
            assert np.frombuffer(*encoder.encode_parts([part]), "<u4").tolist() == tokenizer.encode(part, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_accents_or_punctuation_go_straight_to_the_model(name):
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def encode_batch_fast(self, parts, **options):
            self.seen += parts
            return self.tokenizer.encode_batch_fast(parts, **options)

    encoder = PartEncoder(tokenizer_json(name))
    encoder.tokenizer = Counting(encoder.tokenizer)
    encoder.encode_parts(["Maçã,", " über", "word", " word.", "END!!", "don't", "x1"])
    assert {*encoder.tokenizer.seen} == {",", ".", "!!", "don't", "x1"}


def test_distinct_words_of_a_page_take_little_memory(encoders):
    splitter = encoders[1]
    texts = [f"some  words\tof text number {i} " * 400 for i in range(100)]
    expected = {w for t in texts for w in splitter.split(t)}
    tracemalloc.start()
    try:
        assert splitter.distinct(texts) == expected
        assert tracemalloc.get_traced_memory()[1] < sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_a_large_batch_is_decoded_in_small_ones():
    ids = [[i % 7, 1] * (i % 3) if i % 5 else None for i in range(1_200)]
    pieces = [f"piece {i} ".encode() for i in range(7)]
    found = [*bpe.texts_of(pa.array(ids, pa.list_(pa.int32())), pieces)]
    assert [t for texts in found for t in texts.to_pylist()] == ["".join(f"piece {i} " for i in row or []) for row in ids]
    assert max(map(len, found)) <= 500


def test_packed_pieces_hold_every_token_once(docs):
    rows = docs.select("doc_id", "text").where("doc_id <> 3 OR text <> 'a'").collect()
    _, expected = encode_all("word_bpe_49k.json", [r["text"] for r in rows])
    pieces = packing.pack_texts(docs.where("doc_id <> 3 OR text <> 'a' OR doc_id IS NULL"), tokenizer_json("word_bpe_49k.json")).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p["doc_id"]].append((p["start"], p["ids"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for r, ids in zip(rows, expected):
        assert r["doc_id"] is None or b"".join(i for _, i in sorted(parts[r["doc_id"]])) == np.array([*ids, 2], "<u4").tobytes()
    for spans in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and (ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0)
    assert packing.pack_texts(docs.limit(0), tokenizer_json("word_bpe_49k.json")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 90), st.integers(0, 90)), max_size=60), st.integers(1, 8), st.integers(4, 64))
def test_sequences_keep_all_limits(examples, segments, loss_tokens):
    limits = packing.Limits(64, segments, loss_tokens)
    sequences = list(packing.Packer(limits, window=8).pack((i, n, loss) for i, (n, loss) in enumerate(examples)))
    covered = defaultdict(list)
    for pieces in sequences:
        loss = sum(max(0, p.start + p.length - max(p.start, examples[p.example][1])) for p in pieces)
        assert 0 < sum(p.length for p in pieces) <= 64 and len(pieces) <= segments and loss <= loss_tokens
        for p in pieces:
            covered[p.example] += range(p.start, p.start + p.length)
        size = sum(p.length for p in pieces)
        assert size & (size - 1) == 0 and [p.offset for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
    assert all(sorted(covered[i]) == list(range(n)) for i, (n, _) in enumerate(examples))


def test_remembered_parts_are_bounded():
    encoder = PartEncoder(tokenizer_json("word_bpe_49k.json"), max_remembered=50, max_chars=1_000)
    plain = PartEncoder(tokenizer_json("word_bpe_49k.json"))
    texts = [" ".join(["the", "x" * (i * 7 % 90), *(f"w{i + k}" for k in range(9))]) for i in range(300)]
    for text in texts:
        assert [*encoder.encode([text])] == [*plain.encode([text])]
        held = [*encoder.known, *encoder.older]
        assert len(held) <= 2 * (50 + 11) and sum(map(len, held)) <= 2 * (1_000 + 200)


def test_prompts_bear_no_loss(spark):
    rows = [(i, "a b c " * (i % 7), "d e " * (i % 5)) for i in range(400)] + [(400, None, "x"), (401, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id int, prompt string, text string").coalesce(1)
    definition, limits = tokenizer_json("word_bpe_49k.json"), packing.Limits(256, 30, 40)
    pieces = packing.pack_texts(docs, definition, limits=limits, prompt_col="prompt").collect()
    prompts, answers = (encode_all("word_bpe_49k.json", [t or "" for t in column])[1] for column in [*zip(*rows)][1:])
    loss, covered = defaultdict(int), defaultdict(list)
    for p in pieces:
        covered[p["doc_id"]].append((p["start"], p["ids"]))
        loss[p["sequence_id"]] += max(0, p["start"] + p["length"] - max(p["start"], len(prompts[p["doc_id"]])))
    assert max(loss.values()) == 40
    for i, (prompt, answer) in enumerate(zip(prompts, answers)):
        assert b"".join(ids for _, ids in sorted(covered[i])) == np.array([*prompt, *answer, 2], "<u4").tobytes()
