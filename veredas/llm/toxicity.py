"""Scores texts for categories of toxicity with a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the probabilities of the
categories before it. To train a later model on probabilities as uncertain as those it will meet,
these come from models that did not see the document (out of fold).

The models' features are evidence from words and word beginnings: how much more often each occurs
in toxic than in other labelled documents. A document's own label never counts in its own
evidence while the models are trained.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import labelled_texts, materialised, read_table
from veredas.llm.linear import fit_logistic, sigmoid, with_intercept

#: English words by which labelled toxic documents are told apart into kinds.
KINDS = {
    "insult": ["idiot", "moron", "loser", "clown", "stupid"],
    "contempt": ["trash", "scum", "worthless", "pathetic", "disgusting"],
}

FOLDS = 3
BEGINNINGS = (4, 6)
REJECT_SCORE = 0.5

LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_terms(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case, and their beginnings marked with a hyphen."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(LETTERS).split())
    return words.union(*({w[:n] + b"-" for w in words if len(w) >= n} for n in BEGINNINGS))


@dataclass(frozen=True)
class Evidence:
    """Log-odds weights by term (a row of ``weights``), fold left out (the last: none) and
    category."""

    rows: dict[bytes, int]
    weights: np.ndarray

    def features(self, text: str | None, fold: int = FOLDS) -> np.ndarray:
        """Per category: the two strongest weights, and the logarithm of the number of terms
        with clear evidence."""
        found = sorted(self.rows[t] for t in text_terms(text) & self.rows.keys())
        top = np.zeros((3, self.weights.shape[2]))
        if found:
            held = self.weights[found, fold]
            held.sort(axis=0)
            top[: min(2, len(found))] = held[:-3:-1]
            top[2] = np.log1p((held > 2).sum(0))
        return top.T.ravel()


@dataclass(frozen=True)
class ToxicityModel:
    evidence: Evidence
    chain: list[np.ndarray]

    def score(self, texts) -> np.ndarray:
        """A row of probabilities per text, by category."""
        x = np.array([self.evidence.features(t) for t in texts]).reshape(-1, 3 * len(self.chain))
        for beta in self.chain:
            x = np.column_stack([x, sigmoid(with_intercept(x) @ beta)])
        return x[:, -len(self.chain) :]


def terms_of(texts: pa.Array) -> pa.Array:
    """The terms of each text. Only those of 200 texts at a time are Python objects."""
    slices = [texts[i : i + 200] for i in range(0, len(texts), 200)]
    kind = pa.list_(pa.binary())
    return pa.chunked_array([pa.array([list(text_terms(t.as_py())) for t in part], kind) for part in slices], kind).combine_chunks()


def term_evidence(labelled: DataFrame, categories: list[str], min_documents: int, max_terms: int) -> Evidence:
    """Weights of the terms found in at least ``min_documents`` documents of a category; of these
    the ``max_terms`` with most evidence."""
    terms = F.arrow_udf(terms_of, "array<binary>")
    by_fold = [(c, k) for k in range(FOLDS) for c in ("1", *categories)]
    counts = [F.sum(F.expr(f"IF(fold = {k}, {c}, 0)")).alias(f"n_{k}_{i}") for i, (c, k) in enumerate(by_fold)]
    totals = np.array(labelled.agg(*counts).fillna(0).first(), float).reshape(FOLDS, -1)
    most = F.greatest(F.lit(0), *[sum(F.col(f"n_{k}_{i}") for i, (x, k) in enumerate(by_fold) if x == c) for c in categories])
    found = (
        labelled.select("fold", *categories, F.explode(terms("text")).alias("term"))
        .groupBy("term")
        .agg(*counts)
        .withColumn("most", most)
        .where(F.col("most") >= min_documents)
        .orderBy(F.desc(F.col("most") / sum(F.col(f"n_{k}_{i}") + 1 for i, (x, k) in enumerate(by_fold) if x == "1")), F.desc("most"), "term")
        .limit(max_terms)
        .drop("most")
        .toPandas()
    )
    n = found.drop(columns="term").to_numpy(float).reshape(len(found), FOLDS, 1 + len(categories))

    def log_odds(n, totals):
        """Odds of the category given the term over its usual odds; few documents tell little."""
        usual = (totals[1:] + 1) / (totals[0] + 2 + totals[1:])
        inside, outside = n[:, 1:] + 5 * usual, n[:, :1] - n[:, 1:] + 5 * (1 - usual)
        return np.maximum(0, np.log(inside / outside) - np.log(usual / (1 - usual)))

    whole = n.sum(1)
    weights = [log_odds(whole - n[:, k], totals.sum(0) - totals[k]) for k in range(FOLDS)]
    return Evidence(
        {bytes(t): i for i, t in enumerate(found["term"])}, np.stack([*weights, log_odds(whole, totals.sum(0))], axis=1)
    )


def fit_chain(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``y``; each also gets the earlier ones' out-of-fold predictions."""
    chain = []
    for target in y.T:
        chain.append(fit_logistic(x, target))
        unseen = np.zeros(len(x))
        for k in set(fold.tolist()):
            beta = fit_logistic(x[fold != k], target[fold != k])
            unseen[fold == k] = sigmoid(with_intercept(x[fold == k]) @ beta)
        x = np.column_stack([x, unseen])
    return chain


def fit_toxicity(
    labelled: DataFrame, categories: list[str], min_documents: int = 4, max_terms: int = 50_000
) -> ToxicityModel:
    """A chain over ``categories``, columns of 0 and 1 in ``labelled``, predicted in this order.

    ``labelled`` also has ``text``, and as many rows as the driver can hold numbers for: draw them
    with ``labelled_texts``. Copies of a text count once, with the smallest labels. The model keeps
    the evidence of at most ``max_terms`` terms. Without labelled rows, every category gets a
    probability of one half."""
    drawn = materialised(
        labelled.groupBy(F.xxhash64("text").alias("hash"))
        .agg(F.min(F.struct("text", *categories)).alias("row"))
        .select("row.*", F.pmod("hash", F.lit(FOLDS)).cast("int").alias("fold"))
    )
    evidence = term_evidence(drawn, categories, min_documents, max_terms)

    def features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        x = [evidence.features(t.as_py(), f.as_py()) for t, f in zip(texts, folds)]
        return pa.array(x, pa.list_(pa.float64()))

    rows = drawn.select(F.arrow_udf(features, "array<double>")("text", "fold").alias("x"), "fold", *categories).toPandas()
    x = np.array(rows["x"].tolist()).reshape(-1, 3 * len(categories))
    return ToxicityModel(evidence, fit_chain(x, rows[categories].to_numpy(float), rows["fold"].to_numpy()))


def toxicity_score(model: ToxicityModel, categories: list[str], text: Column) -> Column:
    """A struct with a whole text's probability per category. A null text counts as an empty
    one."""

    def score(texts: pa.Array) -> pa.Array:
        p = model.score(t.as_py() for t in texts)
        return pa.StructArray.from_arrays([pa.array(p[:, i]) for i in range(len(categories))], categories)

    return F.arrow_udf(score, f"struct<{', '.join(f'`{c}`: double' for c in categories)}>")(text)


def with_kinds(labelled: DataFrame) -> DataFrame:
    """``labelled`` with a column per kind of toxic wording that ``KINDS`` names."""

    def kind(words: list[str]) -> Column:
        return (F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({'|'.join(words)})\b")

    return labelled.withColumns({name: kind(words).cast("int") for name, words in KINDS.items()})


def fitted_toxicity_score(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Column:
    """The toxicity score of the column ``text``: a probability for each of ``KINDS`` and for
    ``toxic``, any toxicity. Learns from at most ``max_labelled`` rows of ``labels`` whose
    ``toxic`` is 0 or 1, and the texts of the documents that they name."""
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    categories = [*KINDS, "toxic"]
    model = fit_toxicity(with_kinds(labelled_texts(docs, labels, max_labelled)), categories)
    return toxicity_score(model, categories, F.col("text"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the probability of each kind of toxicity and of any, and the decision."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    score = fitted_toxicity_score(docs, read_table(spark, source_dir, "labels"))
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id", "score.*", (F.col("score.toxic") >= REJECT_SCORE).cast("int").alias("is_toxic")
    )
