"""The near-copy join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from veredas.llm import jaccard_join as near
from veredas.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(rows):
    """Per row: the smallest id that links lead to, and the number of links."""
    sets = [shingles(t) for _, t in rows]
    linked = [
        [j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)
    ]
    found = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        found.append((rows[i][0], min((rows[j][0] for j in seen if rows[j][0] is not None), default=None), len(linked[i])))
    return sorted(found, key=repr)


def made_up_texts(seed=3, originals=60, words=120):
    """Texts of invented words, with exact copies, copies with a few changed words, and chains of
    copies of copies."""
    rnd = random.Random(seed)
    texts = []
    for _ in range(originals):
        text = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([3, 20, words, 3 * words]))]
        texts.append(" ".join(text))
        for _ in range(rnd.choice([0, 0, 1, 2, 12])):
            text = list(text)
            for _ in range(rnd.choice([0, 1, 2])):
                text[rnd.randrange(len(text))] = "changed"
            texts.append(rnd.choice(["  ", "\n"]).join(text).upper())
    return texts


def joined(df, **kwargs):
    return sorted((tuple(r) for r in near.join_near_copies(df, **kwargs).collect()), key=repr)


def test_equals_all_pairs(spark):
    rows = [*enumerate([*made_up_texts(), None, "", " \n", "one", "One", "x " * 50000, "x " * 40000])]
    rows += [(5, rows[5][1]), (None, rows[9][1]), (7, "another text with an id that is taken")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(5)
    assert joined(df) == by_brute_force(rows)
    assert joined(df.limit(0)) == []


def test_large_groups_are_split_and_compared_in_blocks(spark, monkeypatch):
    rows = [*enumerate(made_up_texts(seed=4, originals=30))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near, "MAX_BUCKET", 4)
    monkeypatch.setattr(near.in_blocks, "__defaults__", (4,))
    assert joined(df) == by_brute_force(rows)


@pytest.mark.parametrize("recall", [0.9, 0.99, 0.999])
def test_runs_and_token_filter_reach_the_recall_at_full_depth(recall):
    runs, least = near.search_effort(recall)
    equal = near.simulated_pairs(seed=1)
    together = np.zeros(equal.shape[1], bool)
    for run in range(runs):
        path = np.ones(equal.shape[1], bool)
        for level in range(near.MAX_DEPTH):
            path &= equal[near.drawn_tokens(run, level)].any(0)
        together |= path
    missed = 1 - (together & (equal.sum(0) >= least)).mean()
    assert missed <= (1 - recall) * 1.1  # the simulation's own error
    assert near.search_effort(0.999)[0] > near.search_effort(0.9)[0] > 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(9, i) for i in range(20)] + [(30, 31), (None, 3)]])
def test_components(spark, links):
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    expected = {}
    for a, b in [(a, b) for a, b in links if a is not None and a != b] * 50:
        expected[a] = expected[b] = min(expected.get(a, a), expected.get(b, b))
    assert got == expected
