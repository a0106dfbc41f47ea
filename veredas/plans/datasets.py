"""Landing and curation jobs that write tables, and the contract check of the curated set.

Output folders are arguments; without one, a job writes to its own folder for that source under
the session's shared root (see ``veredas.session``). Every write replaces earlier output, so a
rerun after a stop gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.operators.contracts import evaluate
from veredas.plans.cleaning import CURATED, SOURCE_OF, SOURCES, TABLES
from veredas.plans.contract import CONTRACTS
from veredas.plans.curation import SchoolDataset, cleaning_audit
from veredas.session import job_folder
from veredas.sources import ORDER_COL, read_raw_table, table_path, write_csv, write_parquet
from veredas.sources.raw import read_csv_text
from veredas.sources.releases import is_readable, new_release, release


def missing_sources(spark: SparkSession, source_dir: str, names=SOURCES) -> list[str]:
    """Sources of ``names`` with no readable table under ``source_dir``."""
    missing = []
    for name in names:
        try:
            spark.read.parquet(table_path(source_dir, name)).schema
        except AnalysisException:
            missing.append(name)
    return missing


def land_raw_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lands the nine raw tables unchanged as text under their canonical names, each row with
    its file-order position (``_source_file``, ``_source_row``). Fails, landing nothing, when
    any source is missing. Returns (table, source, n_rows) read back from the landed data."""
    missing = missing_sources(spark, source_dir)
    if missing:
        raise FileNotFoundError(f"missing raw sources: {', '.join(missing)}")
    out = output_dir or job_folder(spark, "landed", source_dir)
    parts = []
    for source in SOURCES:
        curated = TABLES[source][0]
        raw = read_raw_table(spark, source_dir, source)
        landed = raw.select(
            *[c for c in raw.columns if c != ORDER_COL],
            F.col(f"{ORDER_COL}.file_name").alias("_source_file"),
            F.col(f"{ORDER_COL}.row_index").alias("_source_row"),
        )
        write_parquet(landed, f"{out}/{curated}")
        back = spark.read.parquet(f"{out}/{curated}")
        parts.append(
            back.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
                F.lit(curated).alias("table"), F.lit(source).alias("source"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def choose_exports(spark: SparkSession, export_dir: str) -> dict[str, str]:
    """The CSV export of each source under ``export_dir``: all full exports ``<source>.csv``, or, if
    there is none of them, all samples ``amostra_<curated name>.csv``. Samples never stand in for
    single full exports: fails naming those that are missing."""
    full = {source: table_path(export_dir, source, ".csv") for source in SOURCES}
    samples = {source: table_path(export_dir, f"amostra_{TABLES[source][0]}", ".csv") for source in SOURCES}
    for exports in (full, samples):
        missing = [path.rsplit("/", 1)[1] for path in exports.values() if not is_readable(spark, path)]
        if not missing:
            return exports
        if len(missing) < len(exports):
            break
    raise FileNotFoundError(f"missing exports under {export_dir}: {', '.join(missing)}")


def land_csv_exports(spark: SparkSession, export_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lands the CSV exports of the nine sources as untouched text: nothing is trimmed or read as
    null, and a missing value is empty text. Values may hold commas, quotes and line breaks.

    All nine tables become visible together, or none if an export is missing or a write fails. Give
    ``LandedFolder(released(spark, output_dir))`` to any analysis to read them. Returns, per table:
    its name, the export's name, records, columns, and fields that hold empty text."""
    exports = choose_exports(spark, export_dir)
    out = output_dir or job_folder(spark, "landed_exports", export_dir)
    folder = new_release(out)
    parts = []
    for source, path in exports.items():
        name = TABLES[source][0]
        rows = read_csv_text(spark, path)
        columns = [c for c in rows.columns if c != ORDER_COL]
        order = [F.col(f"{ORDER_COL}.file_name").alias("_source_file"), F.col(f"{ORDER_COL}.row_index").alias("_source_row")]
        write_parquet(rows.select(*columns, *order), f"{folder}/{name}")
        empty = reduce(lambda a, b: a + b, [F.count_if(F.col(c) == "") for c in columns])
        parts.append(
            spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows"), empty.alias("n_empty")).select(
                F.lit(name).alias("table"),
                F.lit(path.rsplit("/", 1)[1]).alias("source"),
                "n_rows",
                F.lit(len(columns)).cast("long").alias("n_columns"),
                "n_empty",
            )
        )
    release(spark, out, folder)
    return reduce(DataFrame.unionByName, parts)


def curated_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The nine curated tables, lazily, by curated name."""
    ds = SchoolDataset(spark, source_dir)
    return {name: ds.curated(name) for name in CURATED}


def validate_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct failure of the curated tables against the column contract:
    (table, column, check, value). Failures are reported, never raised."""
    return evaluate(curated_tables(spark, source_dir), CONTRACTS)


def curate_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cleans, deduplicates, reconciles and writes the nine curated tables as Parquet and as a
    headed UTF-8 CSV copy (nulls empty), plus the validation report and the cleaning audit.

    Each table is written once as Parquet; the CSV copy, the validation and the row counts read
    the written Parquet back, which cuts the lineage instead of recomputing the cleaning.
    Returns (table, n_rows, n_columns)."""
    out = output_dir or job_folder(spark, "curated", source_dir)
    written: dict[str, DataFrame] = {}
    for name, df in curated_tables(spark, source_dir).items():
        write_parquet(df, f"{out}/parquet/{name}")
        written[name] = spark.read.parquet(f"{out}/parquet/{name}")
        write_csv(written[name], f"{out}/csv/{name}")
    write_parquet(evaluate(written, CONTRACTS, stored=True), f"{out}/validation")
    write_parquet(cleaning_audit(spark, source_dir), f"{out}/audit")
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns")
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def register_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Exposes the nine curated tables to Spark SQL as temporary views under their curated
    names; returns the names."""
    for name, df in curated_tables(spark, source_dir).items():
        df.createOrReplaceTempView(name)
    return list(CURATED)


def profile_completeness(
    spark: SparkSession, source_dir: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Actual against declared row counts per raw source: 'complete' when the actual count
    reaches the declared one, 'truncated' when it falls short, 'undeclared' without a
    declaration. Declarations come from ``manifest`` (table, declared_rows) or, when absent,
    from ``<source_dir>/manifest.parquet`` if that exists."""
    if manifest is None:
        try:
            manifest = spark.read.parquet(table_path(source_dir, "manifest"))
        except AnalysisException:
            manifest = None
    actual = reduce(
        DataFrame.unionByName,
        [
            read_raw_table(spark, source_dir, name, with_order=False)
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(F.lit(name).alias("table"), "n_rows")
            for name in SOURCES
        ],
    )
    if manifest is None:
        out = actual.withColumn("declared_rows", F.lit(None).cast("long"))
    else:
        # A table exported in several parts is declared in several rows.
        declared = manifest.groupBy(F.trim("table").alias("table")).agg(
            F.sum("declared_rows").cast("long").alias("declared_rows")
        )
        out = actual.join(declared, "table", "left")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("n_rows") >= F.col("declared_rows"), F.lit("complete"))
        .otherwise(F.lit("truncated"))
    )
    return out.select("table", "n_rows", "declared_rows", status.alias("status"))


# SQL (DuckDB, raw tables and the manifest as views) stating what ``profile_completeness`` returns.
SOURCE_COMPLETENESS_SQL = f"""
WITH actual AS ({" UNION ALL ".join(f"SELECT '{t}' AS name, count(*) AS n_rows FROM {t}" for t in SOURCES)}),
     declared AS (SELECT trim("table") AS name, sum(declared_rows)::BIGINT AS declared_rows FROM manifest GROUP BY 1)
SELECT name AS "table", n_rows, declared_rows,
       CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN n_rows >= declared_rows THEN 'complete'
            ELSE 'truncated' END AS status
FROM actual LEFT JOIN declared USING (name)
"""
