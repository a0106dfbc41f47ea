"""Near words and usual spellings, against all pairs."""

import numpy as np

from veredas.llm import spelling_variants as spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


def drawn_words(rng, n):
    """Words of few letters, so that many are near, one beyond the basic plane among them."""
    words = {"".join(rng.choice([*"abé𝒳"], rng.integers(1, 9), p=[.5, .3, .1, .1])) for _ in range(n)}
    return {w: int(5 ** rng.uniform(1, 7)) for w in words}


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    counts = drawn_words(rng, 900) | {"": 40, "x": 5, "xy": 25, "xyz": 125, "xyzw": 625, "xyzwv": 3125}
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    expected = by_all_pairs(counts)
    for group_words in (20_000, 30):
        got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words, group_words=group_words).collect()}
        assert got == expected
    assert any(form and root != form for form, root, *_ in expected.values())
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Ação ação, AÇÃO! x" + " end" * 30_000, None, "", "end-END\nİx ÀB"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r["word"]: r["n"] for r in spelling.count_words(docs, max_held=2).collect()}
    assert counts == {"ação": 2, "aÇÃo": 1, "x": 2, "end": 30_002, "Àb": 1}
    rows = spelling.document_spelling_variants(docs, min_chars=3, min_count=2).collect()
    assert {r["word"]: r["root"] for r in rows} == {"ação": "ação", "end": "end"}
