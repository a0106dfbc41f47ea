"""Profiles of the raw and curated school tables: sizes, formats, spellings, blanks, numeric
summaries, duplicates, category reduction, cross-table overlap and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.functions import coerce_numbers
from veredas.functions.text import collapse_whitespace, name_sql, trim_whitespace
from veredas.operators.ordered import exact_quantiles
from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.cleaning import ROW_FILTERS, SOURCES, SPECS, keep, subject
from veredas.plans.curation import SchoolDataset
from veredas.sources import read_raw_table


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, source_dir, name, with_order=False)


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of every raw table."""
    parts = []
    for name in SOURCES:
        df = _raw(spark, source_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table"),
                F.col("n_rows").cast("long"),
                F.lit(len(df.columns)).cast("long").alias("n_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Written shapes of a date, first match wins: (label, full-value pattern).
DATE_SHAPES = [
    ("yyyy-mm-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy/mm/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("dd/mm/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("dd-mm-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
    ("with_time", r"[0-9]{2}:[0-9]{2}"),
]


def date_shape(column: str) -> F.Column:
    """Shape label of a raw date after trimming white space at both ends."""
    v = trim_whitespace(f"coalesce({name_sql(column)}, '')")
    expr = F.when(v == "", F.lit("blank"))
    for label, pattern in DATE_SHAPES:
        expr = expr.when(v.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit("other"))


def profile_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw birth dates counted by written shape."""
    students = _raw(spark, source_dir, "estudantes")
    return (
        students.groupBy(date_shape("data_nascimento").alias("format"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), "format")
    )


def profile_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw spelling of the offering subject, exactly as written, with its row count."""
    offerings = _raw(spark, source_dir, "ofertas_curso")
    return (
        offerings.groupBy(F.coalesce(F.col("materia"), F.lit("")).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), "value")
    )


def profile_blanks(spark: SparkSession, source_dir: str, top: int = 8) -> DataFrame:
    """The ``top`` enrolment columns with the most exactly-empty raw values (null counts as
    empty, spaces do not); ties by column name."""
    enrolments = _raw(spark, source_dir, "matriculas")
    counts = enrolments.agg(
        *[F.count_if(F.coalesce(F.col(c), F.lit("")) == "").alias(c) for c in enrolments.columns]
    )
    stacked = counts.unpivot([], enrolments.columns, "column", "n_blank")
    return stacked.select("column", F.col("n_blank").cast("long")).orderBy(
        F.col("n_blank").desc(), "column"
    ).limit(top)


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw mock-exam scores before cleaning (decimal commas not repaired, infinities left out):
    count, mean, sample deviation, extremes, exact quartiles and values above 100."""
    results = _raw(spark, source_dir, "resultados_simulados")
    v = coerce_numbers("nota", decimal_comma=False)
    values = results.select(v.alias("v")).where(
        F.col("v").isNotNull() & ~F.col("v").isin(float("inf"), float("-inf"))
    )
    summary = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.count_if(F.col("v") > 100).alias("n_above_100"),
    ).withColumn("_k", F.lit(0))
    quart = exact_quantiles(values, [], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}).withColumn(
        "_k", F.lit(0)
    )
    return summary.join(F.broadcast(quart), "_k", "left").select(
        F.col("n").cast("long"),
        "mean",
        "stddev",
        "min",
        "q25",
        "median",
        "q75",
        "max",
        F.col("n_above_100").cast("long"),
    )


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rows beyond the distinct business keys (student, university, course, year),
    rows explicitly flagged as duplicates, and students with two or more rows."""
    approvals = _raw(spark, source_dir, "aprovacoes_vestibular")
    key = [
        F.coalesce(F.col(c), F.lit("")).alias(c)
        for c in ("aluno_id", "universidade", "curso_aprovado", "ano_vestibular")
    ]
    per_key = approvals.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    surplus = per_key.agg(F.sum(F.col("_n") - 1).alias("n_key_surplus"))
    flagged = approvals.agg(
        F.count_if(F.col("chamada") == D.DUPLICATE_FLAG_RAW).alias("n_flagged")
    )
    per_student = approvals.groupBy(F.coalesce(F.col("aluno_id"), F.lit(""))).agg(
        F.count(F.lit(1)).alias("_n")
    )
    multi = per_student.agg(F.count_if(F.col("_n") >= 2).alias("n_students_multi"))
    keyed = [f.withColumn("_k", F.lit(0)) for f in (surplus, flagged, multi)]
    out = reduce(lambda a, b: a.join(F.broadcast(b), "_k"), keyed)
    return out.select(
        F.coalesce(F.col("n_key_surplus"), F.lit(0)).cast("long").alias("n_key_surplus"),
        F.col("n_flagged").cast("long"),
        F.col("n_students_multi").cast("long"),
    )


def profile_category_reduction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw subject spellings against distinct cleaned labels, with the sorted labels.
    The label list is gathered with ``collect_set`` (bounded by the number of categories)."""
    offerings = _raw(spark, source_dir, "ofertas_curso")
    return offerings.agg(
        F.count_distinct(F.coalesce(F.col("materia"), F.lit(""))).cast("long").alias("n_before"),
        F.count_distinct(subject("materia")).cast("long").alias("n_after"),
        F.sort_array(F.collect_set(subject("materia"))).alias("labels"),
    )


def profile_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students by the combination of fact tables (enrolments, attendance, results, approvals)
    they appear in. Each table is reduced to distinct ids before the union."""
    ds = SchoolDataset(spark, source_dir)
    tags = ["in_enrolments", "in_attendance", "in_results", "in_approvals"]
    tables = ["matriculas", "presencas_aulas", "resultados_sim", "aprovacoes"]
    parts = []
    for i, name in enumerate(tables):
        ids = ds.curated(name).select("aluno_id").distinct()
        parts.append(ids.select("aluno_id", *[F.lit(j == i).alias(t) for j, t in enumerate(tags)]))
    stacked = reduce(DataFrame.unionByName, parts)
    per_student = stacked.groupBy("aluno_id").agg(*[F.max(t).alias(t) for t in tags])
    return (
        per_student.groupBy(*tags)
        .agg(F.count(F.lit(1)).cast("long").alias("n_students"))
        .orderBy(F.col("n_students").desc())
    )


# Foreign keys of the curated tables: (table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("ofertas_curso", "professor_id", "professores", "professor_id"),
    ("simulados", "professor_id", "professores", "professor_id"),
    ("aulas", "professor_id", "professores", "professor_id"),
    ("matriculas", "aluno_id", "estudantes", "aluno_id"),
    ("aprovacoes", "aluno_id", "estudantes", "aluno_id"),
    ("resultados_sim", "aluno_id", "estudantes", "aluno_id"),
    ("presencas_aulas", "aluno_id", "estudantes", "aluno_id"),
    ("matriculas", "oferta_id", "ofertas_curso", "oferta_id"),
    ("aulas", "oferta_id", "ofertas_curso", "oferta_id"),
    ("resultados_sim", "simulado_id", "simulados", "simulado_id"),
    ("presencas_aulas", "aula_id", "aulas", "aula_id"),
]


def profile_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each foreign key of the curated tables that resolves to a parent row. The child
    is reduced to (key, rows) before the join, so a key used by millions of rows (the walk-in
    placeholder) joins once."""
    ds = SchoolDataset(spark, source_dir)
    parts = []
    for table, column, parent, parent_key in FOREIGN_KEYS:
        per_key = ds.curated(table).groupBy(F.col(column).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        parents = ds.curated(parent).select(F.col(parent_key).alias("_key"), F.lit(1).alias("_hit"))
        joined = per_key.join(parents, "_key", "left")
        resolved = F.col("_hit").isNotNull() & F.col("_key").isNotNull() & (F.col("_key") != "")
        counts = joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(~resolved, F.col("_n"))), F.lit(0)).alias("n_orphans"),
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.lit(parent).alias("parent"),
                F.col("n_rows").cast("long"),
                F.col("n_orphans").cast("long"),
                F.when(
                    F.col("n_rows") > 0,
                    100.0 * (F.col("n_rows") - F.col("n_orphans")) / F.col("n_rows"),
                ).alias("resolved_pct"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def source_capture_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank and unusable values of every raw column that cleaning changes, to show where data
    capture needs a standard. A value is unusable when it is not blank but cleans to nothing or to
    'Não informado'. Flagged re-registrations of approvals count nowhere."""
    parts = []
    for source in SOURCES:
        raw = ROW_FILTERS.get(source, lambda df: df)(_raw(spark, source_dir, source))
        counts = []
        for column, rule in SPECS[source].items():
            if rule is keep:
                continue
            blank = collapse_whitespace(column) == ""
            clean = F.expr(rule(name_sql(column))).cast("string")
            lost = clean.isNull() | (clean == D.NOT_INFORMED)
            counts.append(
                F.struct(
                    F.lit(column).alias("column"),
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(blank).alias("n_blank"),
                    F.count_if(~blank & lost).alias("n_unusable"),
                )
            )
        parts.append(raw.agg(F.array(*counts).alias("c")).select(F.lit(source).alias("table"), F.inline("c")))
    return reduce(DataFrame.unionByName, parts)


# SQL (DuckDB, raw tables as views) stating what the raw-table profiles return.
RAW_TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns"
    for t in SOURCES
)

RAW_SUBJECT_SPELLINGS_SQL = """
SELECT coalesce(materia, '') AS value, count(*) AS n_rows FROM ofertas_curso GROUP BY 1
"""

ENROLMENT_BLANKS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE coalesce({c}, '') = '') AS n_blank FROM matriculas"
    for c in (
        "matricula_id", "aluno_id", "oferta_id", "ano", "materia_declarada", "data_matricula",
        "bolsa_percentual", "status_matricula", "nota_diagnostico", "origem_captacao",
    )
) + " ORDER BY n_blank DESC, \"column\" LIMIT 8"

APPROVAL_DUPLICATES_SQL = """
SELECT
  (SELECT count(*) FROM aprovacoes_vestibular)
    - (SELECT count(*) FROM (SELECT DISTINCT coalesce(aluno_id, ''), coalesce(universidade, ''),
                                     coalesce(curso_aprovado, ''), coalesce(ano_vestibular, '')
                              FROM aprovacoes_vestibular)) AS n_key_surplus,
  (SELECT count(*) FROM aprovacoes_vestibular WHERE chamada = 'Cadastro duplicado?') AS n_flagged,
  (SELECT count(*) FROM (SELECT coalesce(aluno_id, '') FROM aprovacoes_vestibular
                         GROUP BY 1 HAVING count(*) >= 2)) AS n_students_multi
"""

BIRTH_DATE_SHAPES_SQL = f"""
SELECT format, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN v = '' THEN 'blank'
    WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'yyyy-mm-dd'
    WHEN regexp_full_match(v, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'yyyy/mm/dd'
    WHEN regexp_full_match(v, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'dd/mm/yyyy'
    WHEN regexp_full_match(v, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'dd-mm-yyyy'
    WHEN regexp_matches(v, '[0-9]{{2}}:[0-9]{{2}}') THEN 'with_time'
    ELSE 'other' END AS format
  FROM (SELECT {R.trim_ws("coalesce(data_nascimento, '')")} AS v FROM estudantes)
) GROUP BY 1
"""


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated rows behind ``profile_orphans``: one row per (table, column, row) whose
    foreign key resolves to no parent row (null or empty keys included), with the row's own id
    and the unresolved value, so the integrity gaps can be fixed at the source."""
    ds = SchoolDataset(spark, source_dir)
    parts = []
    for table, column, parent, parent_key in FOREIGN_KEYS:
        child = ds.curated(table)
        own_key = child.columns[0]
        parents = ds.curated(parent).select(F.col(parent_key).alias("_key")).distinct()
        unresolved = child.select(
            F.col(own_key).alias("row_id"), F.col(column).alias("_key")
        ).join(parents, "_key", "left_anti")
        parts.append(
            unresolved.select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.lit(parent).alias("parent"),
                "row_id",
                F.col("_key").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)

# Summary of raw mock-exam scores (commas not repaired, infinities left out).
RAW_SCORE_SUMMARY_SQL = f"""
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, count(*) FILTER (WHERE v > 100) AS n_above_100
FROM (SELECT {R.number('nota', decimal_comma=False)} AS v FROM resultados_simulados)
WHERE v IS NOT NULL AND isfinite(v)
"""

# Distinct subject spellings before and after canonicalisation, with the sorted labels.
SUBJECT_REDUCTION_SQL = f"""
SELECT count(DISTINCT coalesce(materia, '')) AS n_before, count(DISTINCT label) AS n_after,
       list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels
FROM (SELECT materia, {R.canonical('materia', D.SUBJECTS, None, D.SUBJECT_ALIASES)} AS label FROM ofertas_curso)
"""

# Students by the combination of curated fact tables they appear in.
STUDENT_OVERLAP_SQL = f"""
WITH e AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('matriculas', 'matricula_id')}),
     p AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('presencas_aulas', 'presenca_id')}),
     r AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('resultados_simulados', 'resultado_id')}),
     a AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('aprovacoes_vestibular', 'aprovacao_id', R.key('chamada') + " <> 'cadastro duplicado'")}),
     ids AS (SELECT aluno_id FROM e UNION SELECT aluno_id FROM p UNION SELECT aluno_id FROM r UNION SELECT aluno_id FROM a)
SELECT i.aluno_id IN (SELECT aluno_id FROM e) AS in_enrolments, i.aluno_id IN (SELECT aluno_id FROM p) AS in_attendance,
       i.aluno_id IN (SELECT aluno_id FROM r) AS in_results, i.aluno_id IN (SELECT aluno_id FROM a) AS in_approvals,
       count(*) AS n_students
FROM ids i GROUP BY 1, 2, 3, 4
"""

_CURATED_SOURCES = {
    "professores": ("professores", "professor_id", "true"),
    "estudantes": ("estudantes", "aluno_id", "true"),
    "ofertas_curso": ("ofertas_curso", "oferta_id", "true"),
    "matriculas": ("matriculas", "matricula_id", "true"),
    "aprovacoes": ("aprovacoes_vestibular", "aprovacao_id", R.key("chamada") + " <> 'cadastro duplicado'"),
    "simulados": ("simulados", "simulado_id", "true"),
    "resultados_sim": ("resultados_simulados", "resultado_id", "true"),
    "aulas": ("aulas", "aula_id", "true"),
    "presencas_aulas": ("presencas_aulas", "presenca_id", "true"),
}


def _curated_sql(name: str) -> str:
    source, key, where = _CURATED_SOURCES[name]
    return R.first_per_key(source, key, where)


# Share of each foreign key of the curated tables that resolves to a parent row.
REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", '{p}' AS parent, count(*) AS n_rows,
       count(*) FILTER (WHERE k.{pk} IS NULL OR x.{c} IS NULL OR x.{c} = '') AS n_orphans,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(*) FILTER (WHERE k.{pk} IS NULL OR x.{c} IS NULL OR x.{c} = '')) / count(*) END AS resolved_pct
FROM {_curated_sql(t)} x LEFT JOIN (SELECT DISTINCT {pk} FROM {_curated_sql(p)}) k ON x.{c} = k.{pk}"""
    for t, c, p, pk in FOREIGN_KEYS
)

# Curated rows whose foreign key resolves to no parent row.
ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", '{p}' AS parent, x.{_CURATED_SOURCES[t][1]} AS row_id, x.{c} AS value
FROM {_curated_sql(t)} x WHERE x.{c} IS NULL OR x.{c} NOT IN (SELECT {pk} FROM {_curated_sql(p)} WHERE {pk} IS NOT NULL)"""
    for t, c, p, pk in FOREIGN_KEYS
)
