"""Passages of test items, against a search word by word."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from veredas.llm import decontamination as leaks
from veredas.llm.phrase_index import PhraseIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_words(text, items, phrase_words):
    """The number of words, those that phrases cover, and the items of these."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        length = min(phrase_words, len(item))
        for i in range(len(item) - length + 1 if item else 0):
            for j in range(len(words) - length + 1):
                if words[j : j + length] == item[i : i + length]:
                    hit.update(range(j, j + length))
                    found |= {str(name)} - {"None"}
    return len(words), sorted(hit), sorted(found)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 9))
def test_index_finds_every_place(words, step):
    words = np.array([*words, 0])
    text = np.where(words == 0, np.cumsum(words == 0) - 1, words + 99).tolist()
    assert suffix_order(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    index = PhraseIndex(words, 3, step)
    for length in (1, 2, 3):
        phrases = np.stack(np.meshgrid(*[[1, 2, 3]] * length), -1).reshape(-1, length)
        for phrase, first, n in zip(phrases.tolist(), *index.find(phrases)):
            expected = [i for i in range(len(words)) if words[i : i + length].tolist() == phrase]
            assert sorted(index.locate(np.arange(first, first + n)).tolist()) == expected


def found_in(spark, texts, items, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, leaks string").repartition(3)
    tests = spark.createDataFrame(items, "item_id int, text string")
    got = leaks.find_test_items(docs, tests, **options).withColumn("rest", leaks.without_spans("text", "leaks.spans"))
    return {r["n"]: r for r in got.collect()}


def test_texts_are_searched_as_by_words(spark):
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(["a", "B", "é", "x1", "İ", "no", "-", "\n", "c"], n, p=[.2, .2, .1, .1, .1, .1, .1, .05, .05]))
    items = [(int(i) % 30, draw(rng.integers(1, 14))) for i in range(40)] + [(None, draw(6)), (50, None), (51, ""), (52, "?!")]
    passage = draw(300)
    items += [(60, passage), (60, "only B"), (61, passage[40:200])]
    texts = [draw(n) for n in rng.integers(0, 80, 60)] + [None, "", " - ", passage, "z " + passage + " z", passage * 20, passage, passage]
    for options in ({}, {"shard_words": 50, "block_bytes": 90}, {"phrase_words": 3}):
        rows = found_in(spark, texts, items, **options)
        for n, text in enumerate(texts):
            got = rows[n]["leaks"]
            n_words, hit, names = by_words(text, items, options.get("phrase_words", 10))
            assert got["n_words"] == n_words and got["items"] == names
            assert [w for s in got["spans"] for w in range(s["first"], s["last"] + 1)] == hit
            assert all(a["last"] + 1 < b["first"] for a, b in zip(got["spans"], got["spans"][1:]))
            assert words_of(rows[n]["rest"]) == [w for i, w in enumerate(words_of(text)) if i not in set(hit)]


def test_nothing_to_search_or_to_find(spark):
    assert found_in(spark, [], [(1, "a b")]) == {}
    row = found_in(spark, ["Ein Text."], [])[0]
    assert (row["leaks"]["n_words"], row["leaks"]["spans"], row["leaks"]["items"], row["rest"]) == (2, [], [], "Ein Text.")


def test_leaks_of_whole_tables(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(7, f"Zero {item}!"), (8, "one two three"), (9, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, item.upper()), (9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r[1:6] for r in leaks.document_leaks(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows == {7: (12, 11, 2, digest("10,9"), True), 8: (3, 0, 0, digest(""), False), 9: (0, 0, 0, digest(""), False)}
