"""The classifiers and the whole pipeline on a small corpus built here. All texts, and the words
that count as abusive in them, are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from veredas.llm import quality, toxicity

FOOTER = "This footer stands under every page of the site"


def build_corpus(n=600):
    """(doc_id, text, quality, toxic) rows: one in six is shouted junk, one in five has words that
    begin with "grub" or "idiot"."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice(["ka", "lo", "mi", "ren", "tas", "u"]) for _ in range(rnd.randint(1, 4))) for _ in range(3000)]
    rows = []
    for i in range(n):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([12, 60, 200]))]
        toxic, good = int(i % 5 == 0), int(i % 6 != 0)
        if toxic:
            for _ in range(1 + len(words) // 30):
                words.insert(rnd.randrange(len(words)), rnd.choice(["idiot", f"grub{rnd.choice(vocabulary)}"]))
        text = " ".join(words).capitalize() + "."
        rows.append((i, text if good else text.upper().replace(" ", "!!## "), good, toxic))
    return rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = build_corpus()
    docs = [(i, f"{text}\n{FOOTER}" if good else text, "x", "x") for i, text, good, _ in rows]
    long = next(text for i, text, _, _ in rows if i % 5 and i % 6 and len(text.split()) == 200)
    docs += [(1000, rows[2][1], "a copy", None), (1001, f"{long} Changed.", None, None), (1002, None, None, None), (1003, "", None, None)]
    docs += [(1004, " ".join(rows[i][1] for i in range(600) if i % 5 and i % 6), "long", None), (None, "Kalo miren tas u ka lo miren.", None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, score string, row string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, good, toxic) for i, _, good, toxic in rows if i % 7] + [(None, 1, 1), (5000, None, None), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r for r in rows}


def test_unlabelled_documents_are_judged_right(spark, corpus):
    folder, rows = corpus
    good = {r["doc_id"]: r["predicted"] for r in quality.document_quality(spark, folder).collect()}
    toxic = {r["doc_id"]: r["is_toxic"] for r in toxicity.document_toxicity(spark, folder).collect()}
    unseen = [r for i, r in rows.items() if i % 7 == 0]
    assert len(good) == len(toxic) == 606
    assert sum(good[i] == q for i, _, q, _ in unseen) >= 0.98 * len(unseen)
    assert sum(toxic[i] == t for i, _, _, t in unseen) >= 0.95 * len(unseen)


def test_stages(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns
            docs = docs.checkpoint()
            seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(rows[i][2] for i in seen["quality"] if i in rows and i % 7)
    assert sum(rows[i][3] for i in seen["toxicity"] if i in rows) <= 3
    assert sum(FOOTER in (t or "") for t in seen["line_dedup"].values()) == 1
    assert seen["line_dedup"][1000] == "" and seen["near_copies"][1000] == ""
    assert seen["line_dedup"].keys() - seen["near_copies"].keys() == {1001}
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == seen["near_copies"].keys()


def test_run_and_empty_tables(spark, corpus, tmp_path):
    folder, _ = corpus
    assert corpus_pipeline.run(spark, folder).agg(F.countDistinct("doc_id")).first()[0] > 300
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
