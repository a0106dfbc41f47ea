"""Turns a table of raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the stages before
it kept. ``source_dir`` also holds the ``labels`` from which the two classifiers learn. All stages
but the last return the columns of ``docs``; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import read_table
from veredas.llm.jaccard_join import join_near_copies
from veredas.llm.line_dedup import drop_repeated_lines
from veredas.llm.packing import packed_pieces
from veredas.llm.quality import KEEP_SCORE, fit_quality_model, held_out, quality_score
from veredas.llm.toxicity import REJECT_SCORE, fitted_toxicity_score
from veredas.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose text is probably good. Null texts count as empty."""
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels").where(~held_out()))
    return docs.where(quality_score(model, F.col("text")) >= KEEP_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose text is probably not toxic. Null texts count as empty."""
    score = fitted_toxicity_score(docs, read_table(spark, source_dir, "labels"))
    return docs.where(score["toxic"] < REJECT_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier document holds as well. Null texts
    become empty, and so does a text that loses all its lines; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(kind))
    return cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id. Texts without words are
    no copies of each other. Rows that repeat an id stay or go together; rows without one stay."""
    copies = join_near_copies(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of the documents' texts goes in sequences of at most 4096 tokens. Few words
    are remembered, since the workers that do so also serve the other stages."""
    return packed_pieces(docs, max_remembered=150_000)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``source_dir``; each stage's result is written
    to the shared checkpoint folder and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
