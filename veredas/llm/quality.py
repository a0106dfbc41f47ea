"""Scores the quality of texts with a regularised quadratic discriminant.

Each text is reduced to a few statistics, transformed so that they spread alike in short and long
texts. For good and for bad texts, a mean and a covariance shrunk towards its diagonal are fitted
to a bounded sample of labelled documents. The score compares a text's two log densities, which
are Mahalanobis distances computed with the inverse Cholesky factors kept in the model; a logistic
curve over that difference, fitted to the same sample, makes it a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import labelled_texts, read_table
from veredas.llm.linear import fit_logistic, sigmoid

STATISTICS = ("symbols", "capitals", "repeats", "variety", "word_length")
KEEP_SCORE = 0.3


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text. The constants pull short texts towards usual values."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals = counts[65:91].sum()
    letters = capitals + counts[97:123].sum() + counts[128:].sum()
    common = counts[9:14].sum() + counts[48:58].sum() + sum(counts[ord(c)] for c in " ,.'-")
    repeats = sum(map(eq, words, words[1:]))
    return [
        np.sqrt((len(data) - letters - common + 0.2) / (len(data) + 40)),
        np.sqrt((capitals + 1) / (letters + 40)),
        np.sqrt((repeats + 0.1) / (n + 10)),
        np.log((len(set(words)) + 8) / (n + 8)) / np.log(n + 12),
        np.log((letters + 20) / (n + 4)),
    ]


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, x: np.ndarray, shrinkage: float) -> Gaussian:
        covariance = np.cov(x.T) if len(x) > 1 else np.eye(x.shape[1])
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        factor = np.linalg.cholesky(covariance + 1e-6 * np.eye(x.shape[1]))
        return cls(x.mean(0), np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return -0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1) - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    """``classes`` holds the densities of bad and good texts; without both, ``share`` is every
    text's score."""

    share: float
    classes: tuple[Gaussian, ...] = ()
    curve: tuple[float, ...] = ()

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density difference, drawn together far from the border."""
        bad, good = self.classes
        return np.arcsinh(good.log_density(x) - bad.log_density(x))

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(x), self.share)
        return sigmoid(self.curve[0] + self.curve[1] * self.margin(x))


def fit_quality(x: np.ndarray, good: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """The model of statistics ``x``, one row per text, with labels 0 and 1. Without any label,
    every text scores 0.5."""
    if len(set(good.tolist())) < 2:
        return QualityModel(float(good.mean()) if len(good) else 0.5)
    model = QualityModel(float(good.mean()), tuple(Gaussian.fit(x[good == k], shrinkage) for k in (0, 1)))
    return QualityModel(model.share, model.classes, tuple(fit_logistic(model.margin(x)[:, None], good, ridge=0.1)))


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_labelled: int
) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``max_labelled`` documents, drawn by a hash of their id."""
    labels = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    statistics = F.arrow_udf(lambda t: pa.array([text_statistics(x.as_py()) for x in t], pa.list_(pa.float64())), "array<double>")
    rows = (
        labelled_texts(docs, labels, max_labelled, id_col, text_col)
        .select(F.col(id_col).alias("id"), "label", statistics("text").alias("x"))
        .toPandas()
        .sort_values(["id", "label"])
    )
    return np.array(rows["x"].tolist()).reshape(-1, len(STATISTICS)), rows["label"].to_numpy(float)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> QualityModel:
    """Learns from at most ``max_labelled`` rows of ``labels`` whose label is 0 or 1, and the
    texts of the documents that they name."""
    return fit_quality(*labelled_statistics(docs, labels, id_col, text_col, label_col, max_labelled))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a whole text is good, which only the text decides. A null text counts
    as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
        return pa.array(model.score(x))

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: whether it was held out from learning, its quality score and decision."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    return docs.select("doc_id", quality_score(fit_quality_model(docs, labels), F.col("text")).alias("score")).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
