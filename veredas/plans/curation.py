"""Curation of the nine school tables: clean, keep the first row per primary key in file order,
reconcile typed teacher names, and count every correction.

``SchoolDataset`` builds each stage lazily from the raw tables, so a query that needs two
curated columns reads two raw columns (plus the key and file position) and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from veredas.functions import title_case
from veredas.operators.dedup import keep_first_per_key
from veredas.plans import duckdb_rules as R
from veredas.plans.cleaning import (
    RECONCILED,
    ROW_FILTERS,
    TYPERS,
    SCORE_RANGE,
    SOURCE_OF,
    SOURCES,
    TABLES,
    TEACHER_NAME_COLUMN,
    is_flagged_duplicate,
    is_outlier,
)
from veredas.sources import ORDER_COL, read_raw_table


def first_rows(source: str, raw: DataFrame) -> DataFrame:
    """Cleaned rows of raw table ``source``, first per primary key in file order.

    Cleaning never changes a key or a row's file position, so the raw rows are deduplicated
    first and typed afterwards: the cleaning expressions then run after the key shuffle, in
    parallel and only on the rows that survive."""
    _, key, typer = TABLES[source]
    if source in ROW_FILTERS:
        raw, typer = ROW_FILTERS[source](raw), TYPERS[source]
    return typer(keep_first_per_key(raw, [key], ORDER_COL))


class CuratedFolder(str):
    """The folder that ``curate_dataset`` wrote. Given to an analysis in place of the folder of
    raw tables, it makes the analysis read the curated tables instead of curating again."""


class LandedFolder(str):
    """A folder of landed tables, as ``land_raw_tables`` or ``land_csv_exports`` wrote them. Given to
    an analysis, it takes the place of the folder of raw tables."""


class SchoolDataset:
    """Lazy raw, cleaned and curated views of the school tables under ``source_dir``; of a
    ``LandedFolder``, views of the landed tables, and of a ``CuratedFolder``, the curated tables as
    they were written."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._memo: dict[tuple, DataFrame] = {}

    def _once(self, key: tuple, build) -> DataFrame:
        """One DataFrame per stage and table, so a query that uses a table twice plans it once
        (and Spark can reuse its exchange)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def raw(self, source: str, with_order: bool = True) -> DataFrame:
        def build() -> DataFrame:
            if not isinstance(self.source_dir, LandedFolder):
                return read_raw_table(self.spark, self.source_dir, source, with_order=with_order)
            order = F.struct("_source_file", "_source_row")
            landed = self.spark.read.parquet(f"{self.source_dir}/{TABLES[source][0]}")
            landed = landed.withColumn(ORDER_COL, order) if with_order else landed
            return landed.drop("_source_file", "_source_row")

        return self._once(("raw", source, with_order), build)

    def cleaned(self, source: str) -> DataFrame:
        """Cleaned rows, repeats kept, with ``_source_order``."""
        _, _, spec = TABLES[source]
        return self._once(("cleaned", source), lambda: spec(self.raw(source)))

    def deduplicated(self, source: str) -> DataFrame:
        """Cleaned rows, first per primary key in file order, still with every column."""
        return self._once(("deduplicated", source), lambda: first_rows(source, self.raw(source)))

    def curated(self, name: str) -> DataFrame:
        """Curated table by curated name (``aprovacoes``, ``resultados_sim`` or a source name)."""
        source = SOURCE_OF[name]

        def build() -> DataFrame:
            if isinstance(self.source_dir, CuratedFolder):
                return self.spark.read.parquet(f"{self.source_dir}/parquet/{name}")
            df = self.deduplicated(source).drop(ORDER_COL)
            return df.drop(TEACHER_NAME_COLUMN) if name in RECONCILED else df

        return self._once(("curated", name), build)


def approved_students(ds: SchoolDataset) -> DataFrame:
    """Distinct students with an approval in any year (the outcome label of the analyses)."""
    return ds.curated("aprovacoes").select("aluno_id").distinct()


def with_outcome(per_student: DataFrame, approved: DataFrame) -> DataFrame:
    """Adds ``aprovado`` (boolean, never null) to one-row-per-student data by a left join with
    the distinct approved ids. Both sides hold one row per student, so no key can fan out."""
    flag = approved.select("aluno_id", F.lit(True).alias("_approved"))
    return per_student.join(flag, "aluno_id", "left").withColumn(
        "aprovado", F.coalesce(F.col("_approved"), F.lit(False))
    ).drop("_approved")


# --------------------------------------------------------------------------------------------
# Queries over single cleaning steps
# --------------------------------------------------------------------------------------------


def _cleaned_query(source: str, **counts: Callable[[DataFrame], Column]):
    """A query for the cleaned rows of ``source``. It also makes ``counts`` of the raw rows in
    the same pass; pass an ``Observation`` to read them once the result has been computed."""

    def query(spark: SparkSession, source_dir: str, observation: Observation | None = None) -> DataFrame:
        ds = SchoolDataset(spark, source_dir)
        if not counts:
            return ds.cleaned(source).drop(ORDER_COL)
        raw = ds.raw(source)
        metrics = [F.count_if(condition(raw)).alias(name) for name, condition in counts.items()]
        return TABLES[source][2](raw.observe(observation or f"clean_{source}", *metrics)).drop(ORDER_COL)

    return query


def _outlier_in(column: str) -> Callable[[DataFrame], Column]:
    return lambda raw: is_outlier(column, *SCORE_RANGE)


clean_teachers = _cleaned_query("professores")
clean_students = _cleaned_query("estudantes")
clean_offerings = _cleaned_query("ofertas_curso")
clean_enrolments = _cleaned_query("matriculas", outliers_nulled=_outlier_in("nota_diagnostico"))
clean_approvals = _cleaned_query("aprovacoes_vestibular", flagged_dropped=is_flagged_duplicate)
clean_exams = _cleaned_query("simulados")
_scores_cleaned = _cleaned_query("resultados_simulados", outliers_nulled=_outlier_in("nota"))
clean_classes = _cleaned_query("aulas")
clean_attendance = _cleaned_query("presencas_aulas")
for _fn, _doc in [
    (clean_teachers, "Typed teacher table: names, e-mails, subjects, hire dates, status, hours."),
    (clean_students, "Typed student table: names, tax ids, contacts, dates, city, school, channel."),
    (clean_offerings, "Typed course offerings: year, class, shift, unit, subject, mode, price, dates."),
    (clean_enrolments, "Typed enrolments; diagnostic scores outside 0-100 become null."),
    (clean_approvals, "Approvals without flagged re-registrations, typed and normalised."),
    (clean_exams, "Typed mock exams: year, date, subject, difficulty, type, topic, limits."),
    (clean_classes, "Typed classes: year, date, subject, class code, topic, duration, mode."),
    (clean_attendance, "Typed attendance: status, minutes late, excuse."),
]:
    _fn.__doc__ = _doc + " One row per input row; repeats are kept."


def clean_results(
    spark: SparkSession, source_dir: str, outliers: Observation | None = None, limits: Observation | None = None
) -> DataFrame:
    """Typed mock-exam results; scores outside 0-100 null, start times parsed. One row per input
    row; repeats are kept.

    In the same pass ``outliers`` gets the number of scores nulled, and ``limits`` the numbers of
    results over their exam's question count and over its time limit."""
    cleaned = _scores_cleaned(spark, source_dir, outliers)
    exams = SchoolDataset(spark, source_dir).deduplicated("simulados").select(
        F.col("simulado_id").alias("_exam"), F.col("total_questoes").alias("_questions"), F.col("tempo_limite_min").alias("_limit")
    )
    return (
        cleaned.join(exams, F.col("simulado_id") == F.col("_exam"), "left")
        .observe(
            limits or "results_over_limits",
            F.count_if(F.col("acertos") > F.col("_questions")).alias("over_question_count"),
            F.count_if(F.col("tempo_finalizacao_min") > F.col("_limit")).alias("over_time_limit"),
        )
        .select(cleaned.columns)
    )


def dedup_keep_first(
    spark: SparkSession, source_dir: str, read: Observation | None = None, kept: Observation | None = None
) -> DataFrame:
    """Raw enrolments, first row per ``matricula_id`` in file order, all columns as text.

    The rows read and the rows kept are counted in the same pass, as ``n_rows`` of the two
    observations; their difference is the number of rows removed."""
    n_rows = F.count(F.lit(1)).alias("n_rows")
    raw = read_raw_table(spark, source_dir, "matriculas").observe(read or "enrolments_read", n_rows)
    first = keep_first_per_key(raw, ["matricula_id"], ORDER_COL).drop(ORDER_COL)
    return first.observe(kept or "enrolments_kept", n_rows)


def removed_by_dedup(spark: SparkSession, source_dir: str, source: str = "matriculas") -> DataFrame:
    """One row: input rows minus rows kept by first-per-key deduplication of ``source``."""
    ds = SchoolDataset(spark, source_dir)
    _, key, _ = TABLES[source]
    raw = ds.raw(source, with_order=False)
    return raw.agg(_repeats(key).alias("n_removed"))


def _repeats(key: str) -> Column:
    """Rows beyond the first of their key. A missing key is a key like any other."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(key))


def nullify_outliers(spark: SparkSession, source_dir: str, observation: Observation | None = None) -> DataFrame:
    """Mock-exam scores parsed, with values outside [0, 100] nulled; ``observation`` gets their
    number."""
    return _scores_cleaned(spark, source_dir, observation).select("resultado_id", "nota")


def outlier_count(raw: DataFrame, column: str) -> DataFrame:
    """One row: rows whose parsed score lies outside [0, 100]."""
    return raw.agg(
        F.count_if(is_outlier(column, *SCORE_RANGE)).alias("n_outliers")
    )


# --------------------------------------------------------------------------------------------
# Reconciliation and consistency
# --------------------------------------------------------------------------------------------


def name_mismatch_count(fact: DataFrame, teachers: DataFrame) -> DataFrame:
    """One row: fact rows whose title-cased typed teacher name differs from the teacher's
    cleaned name. Unknown teacher ids never count (inner join). Facts are first reduced to one
    row per (teacher, typed name) with its row count, so a teacher owning most rows joins once."""
    typed = fact.groupBy("professor_id", title_case(TEACHER_NAME_COLUMN).alias("_typed")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    names = teachers.select("professor_id", F.col("nome_professor").alias("_teacher_name"))
    mismatched = typed.join(names, "professor_id", "inner").where(
        F.col("_typed") != F.col("_teacher_name")
    )
    return mismatched.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_mismatches"))


def teacher_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offering and exam rows whose typed teacher name disagrees with the teacher table."""
    ds = SchoolDataset(spark, source_dir)
    teachers = ds.deduplicated("professores")
    parts = []
    for name in RECONCILED:
        fact = ds.deduplicated(name).select("professor_id", TEACHER_NAME_COLUMN)
        n = name_mismatch_count(fact, teachers)
        parts.append(n.select(F.lit(name).alias("table"), "n_mismatches"))
    return reduce(DataFrame.unionByName, parts)


def inconsistent_result_rows(results: DataFrame, exams: DataFrame) -> DataFrame:
    """Results (not deduplicated) against deduplicated exams: more correct answers than
    questions, or more minutes than the limit. A comparison with a null side is false."""
    limits = exams.select("simulado_id", "total_questoes", "tempo_limite_min")
    joined = results.select(
        "resultado_id", "simulado_id", "acertos", "tempo_finalizacao_min"
    ).join(limits, "simulado_id", "inner")
    over_q = F.coalesce(F.col("acertos") > F.col("total_questoes"), F.lit(False))
    over_t = F.coalesce(F.col("tempo_finalizacao_min") > F.col("tempo_limite_min"), F.lit(False))
    return joined.select(
        "resultado_id",
        "simulado_id",
        "acertos",
        "total_questoes",
        "tempo_finalizacao_min",
        "tempo_limite_min",
        over_q.alias("over_questions"),
        over_t.alias("over_time"),
    ).where(F.col("over_questions") | F.col("over_time"))


def inconsistent_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mock-exam results inconsistent with their exam (answers or time over its limits)."""
    ds = SchoolDataset(spark, source_dir)
    return inconsistent_result_rows(
        ds.cleaned("resultados_simulados"), ds.deduplicated("simulados")
    )


# --------------------------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------------------------


def _audit_row(table: str, step: str, column: str, n: DataFrame) -> DataFrame:
    return n.select(
        F.lit(table).alias("table"),
        F.lit(step).alias("step"),
        F.lit(column).alias("column"),
        F.col(n.columns[0]).cast("long").alias("n_rows"),
    )


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every correction made while curating, one row per (table, step, column), zeros kept:
    flagged duplicates, repeated keys, nulled outliers, teacher-name mismatches and results
    inconsistent with their exam."""
    ds = SchoolDataset(spark, source_dir)
    rows = []
    approvals_raw = ds.raw("aprovacoes_vestibular", with_order=False)
    rows.append(
        _audit_row(
            "aprovacoes",
            "flagged_duplicate",
            "chamada",
            approvals_raw.agg(F.count_if(is_flagged_duplicate(approvals_raw)).alias("n")),
        )
    )
    for source in SOURCES:
        curated, key, spec = TABLES[source]
        cleaned = spec(ds.raw(source, with_order=False)).select(key)
        n = cleaned.agg(_repeats(key))
        rows.append(_audit_row(curated, "duplicate_key", key, n))
    for source, curated, column in [
        ("resultados_simulados", "resultados_sim", "nota"),
        ("matriculas", "matriculas", "nota_diagnostico"),
    ]:
        rows.append(
            _audit_row(curated, "outlier_nulled", column, outlier_count(ds.raw(source, False), column))
        )
    teachers = ds.deduplicated("professores")
    for name in RECONCILED:
        fact = ds.deduplicated(name).select("professor_id", TEACHER_NAME_COLUMN)
        n = name_mismatch_count(fact, teachers)
        rows.append(_audit_row(name, "name_mismatch", TEACHER_NAME_COLUMN, n))
    bad = inconsistent_result_rows(ds.cleaned("resultados_simulados"), ds.deduplicated("simulados"))
    counts = bad.agg(
        F.count_if("over_questions").alias("q"), F.count_if("over_time").alias("t")
    )
    rows.append(_audit_row("resultados_sim", "over_question_count", "acertos", counts.select("q")))
    rows.append(
        _audit_row(
            "resultados_sim", "over_time_limit", "tempo_finalizacao_min", counts.select("t")
        )
    )
    return reduce(DataFrame.unionByName, rows)


# SQL (DuckDB, raw tables as views in file order) stating what ``dedup_keep_first`` returns.
FIRST_ENROLMENT_PER_ID_SQL = f"SELECT * FROM {R.first_per_key('matriculas', 'matricula_id')}"

# Results (cleaned, repeats kept) over deduplicated exams' limits.
INCONSISTENT_RESULTS_SQL = f"""
WITH r AS (SELECT resultado_id, simulado_id, {R.integer('acertos')} AS acertos,
                  {R.number('tempo_finalizacao_min')} AS tempo_finalizacao_min FROM resultados_simulados),
     e AS (SELECT simulado_id, {R.integer('total_questoes')} AS total_questoes,
                  {R.integer('tempo_limite_min')} AS tempo_limite_min FROM {R.first_per_key('simulados', 'simulado_id')})
SELECT resultado_id, simulado_id, acertos, total_questoes, tempo_finalizacao_min, tempo_limite_min,
       coalesce(acertos > total_questoes, false) AS over_questions,
       coalesce(tempo_finalizacao_min > tempo_limite_min, false) AS over_time
FROM r JOIN e USING (simulado_id)
WHERE coalesce(acertos > total_questoes, false) OR coalesce(tempo_finalizacao_min > tempo_limite_min, false)
"""
