"""Finds documents whose texts are identical but for white space.

Every input partition sorts the digests of its texts into a run. In each round, the runs of
``fan_in`` neighbouring partitions exchange their digests and are merged, so the number of runs
falls by that factor until one is left. Every merge keeps, per digest, only the best row seen so
far and the number of rows behind it: a text with millions of copies reaches each merge as one
row per run, and no merge gathers a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.llm.common import materialised, read_table


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when they are identical after deleting all ASCII white space; a null text
    equals an empty one. Of equal texts, the row with the most characters stays, then the one
    with the smallest id (a missing id comes last); of rows that also repeat the id exactly one
    is marked as kept. The digest has 256 bits and is compared together with the length of the
    normalised text. Other columns of ``docs`` play no part and do not appear."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = materialised(
        docs.select(
            F.col(id_col).alias("id"),
            F.char_length(text).alias("chars"),
            F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "").alias("normalised"),
        ).select(
            "id",
            F.struct(
                F.unhex(F.sha2("normalised", 256)).alias("sha256"),
                F.octet_length("normalised").alias("bytes"),
            ).alias("digest"),
            # Smallest first: most characters, then the smallest id, then the first row.
            F.struct(
                (-F.col("chars")).alias("chars"),
                F.col("id").isNull().alias("no_id"),
                F.col("id").alias("id"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("rank"),
            F.spark_partition_id().alias("run"),
        )
    )

    runs = digests.groupBy("run", "digest").agg(F.min("rank").alias("best"), F.count("*").alias("copies"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = runs.groupBy(F.expr(f"run div {fan_in}").alias("run"), "digest").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
        left = -(-left // fan_in)

    return digests.join(runs.drop("run"), "digest").select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(read_table(spark, source_dir, "documents").select("doc_id", "text"))
