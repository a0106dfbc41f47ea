"""Line and exact deduplication against plain Python."""

import hashlib
import re
from collections import defaultdict

from veredas.llm.exact_dedup import find_copies
from veredas.llm.line_dedup import drop_repeated_lines

MENU = "Home | About | Contact"

# Made-up pages with a shared menu, repeated rows and ids, and odd white space.
ROWS = [
    (1, f"{MENU}\nfirst text here\n{MENU}"), (2, f"  {MENU.upper()}\t\nsecond text here\nshort"), (3, f"short\n{MENU}\x0b"),
    (3, f"short\n{MENU}\x0b"), (3, f"{MENU}\nsame id, other text"), (None, MENU), (None, MENU), (4, None), (5, ""), (6, "\n\n"),
    (7, "É" * 12), (8, "é" * 12), (9, "ab " * 40000 + "\n" + "\n".join(f"line number {i}" for i in range(20000))),
    (10, "\n".join(f"LINE number {i}" for i in range(0, 20000, 2))), (11, "a b\tc"), (12, "a  bc"), (12, "abc"), (13, "abc\xa0"),
]
SPACE = " \t\n\x0b\x0c\r"


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def test_repeated_lines(spark):
    holders = defaultdict(set)
    for i, text in ROWS:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[line_key(line)].add(i)
    expected = []
    for i, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(line_key(x)) < 10 or i == min(holders[line_key(x)])]
        expected.append((i, "\n".join(kept), "x", len(lines), len(lines) - len(kept)))
    df = spark.createDataFrame([(*r, "x", 0) for r in ROWS], "doc_id long, text string, hash string, n_lines int").repartition(4)
    got = drop_repeated_lines(df).select("doc_id", "text", "hash", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert drop_repeated_lines(df, counts=False).columns == df.columns
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_threshold_counts_documents(spark):
    df = spark.createDataFrame([(i, "a line to count") for i in (1, 1, 1, 2)], "doc_id int, text string")
    assert drop_repeated_lines(df, min_documents=3).where("n_dropped > 0").count() == 0
    assert drop_repeated_lines(df, min_documents=2).where("n_dropped > 0").count() == 1


def test_copies(spark):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(7)
    for fan_in in (2, 16):
        got = defaultdict(list)
        for r in find_copies(df, fan_in=fan_in).collect():
            got[r["text_sha256"]].append(r)
        assert len(got) == len(groups)
        for text, members in groups.items():
            rows = got[hashlib.sha256(text.encode()).hexdigest()]
            best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
            assert sorted((r["doc_id"] for r in rows), key=repr) == sorted((m[2] for m in members), key=repr)
            assert {(r["keep_id"], r["group_size"]) for r in rows} == {(best, len(members))}
            assert [r["doc_id"] for r in rows if r["kept"]] == [best]
    assert find_copies(df.limit(0)).count() == 0
