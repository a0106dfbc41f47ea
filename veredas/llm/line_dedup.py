"""Removes lines that many documents share: navigation, footers, licence blurbs, boilerplate.

Lines are exploded, normalised and hashed; distinct documents are counted per hash; the lines of
hashes found in enough documents are dropped everywhere but in the first document; the rest is
put together again by position. Only hashes and positions are shuffled for the counting, and a
line is reduced to one row per document before its documents are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import ASCII_SPACE, ascii_lower, materialised, read_table


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
    counts: bool = True,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Lines compare equal after stripping ASCII white space at both ends and lower-casing A-Z; keys
    shorter than ``min_chars`` characters are always kept. The document with the smallest id
    keeps its copies of a repeated line. The result has the columns of ``docs`` and, with
    ``counts``, ``n_lines`` (before dropping) and ``n_dropped``, which replace input columns of
    these names.

    A null text counts as one empty line and becomes empty. Rows with the same id are one
    document. Rows without an id are kept whole and do not count as documents. A document that
    loses all its lines stays, with an empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    added = ("n_lines", "n_dropped") if counts else ()
    rest = [c for c in docs.columns if c not in (text_col, *added)]
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("version"),
        F.split(text, "\n").alias("lines"),
    )

    line_key = F.trim(ascii_lower(F.col("line")), F.lit(ASCII_SPACE))
    lines = materialised(
        whole.where("id IS NOT NULL")
        .select("id", "version", F.posexplode("lines").alias("position", "line"))
        .select("id", "version", "position", line_key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "position", F.unhex(F.md5("key")).alias("hash"))
    )
    repeated = (
        lines.select("hash", "id")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min("id").alias("first_id"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "first_id")
    )
    dropped = (
        lines.join(repeated, "hash")
        .where("id <> first_id")
        .groupBy("id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )

    kept = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>"))
    )
    joined = whole.join(dropped, ["id", "version"], "left").select(
        "row", "lines", kept.alias("kept"), F.size("lines").alias("n_lines")
    )
    rebuilt = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    numbers = {"n_lines": F.col("n_lines"), "n_dropped": F.col("n_lines") - F.size("kept")}
    return joined.select(
        *[(rebuilt if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns if c not in added],
        *[numbers[c].cast("long").alias(c) for c in added],
    )


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and a digest of what stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
