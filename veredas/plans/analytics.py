"""Outcome analyses over the curated school tables: approval rates, attendance, subject
performance, insights on approvals and offerings, and the retention (persistence) study.

Conventions:

* A student is *approved* when its ``aluno_id`` appears in the curated approvals in any year.
* Per-student comparisons are means of per-student values, not pooled means.
* Per-student facts are aggregated first and joined afterwards, one row per student on each
  side, so a student with millions of rows (the walk-in placeholder account) is reduced by
  map-side partial aggregation before any shuffle and never fans out a join.
* Rounding: SQL-style results round half away from zero, the others half to even.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veredas.functions import round_half_away, round_half_even
from veredas.operators.ordered import exact_quantiles
from veredas.operators.stats import point_biserial_test
from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.curation import SchoolDataset, approved_students, with_outcome

OUTCOME_LABELS = {True: "Aprovado", False: "Não aprovado"}


def was_attended(status: Column) -> Column:
    return F.coalesce(status.isin(*D.ATTENDED), F.lit(False)).cast("int")


def _cancelled(status: Column) -> Column:
    return F.coalesce(status == D.CANCELLED, F.lit(False)).cast("int")


def outcome_label(flag: Column) -> Column:
    return F.when(flag, F.lit(OUTCOME_LABELS[True])).otherwise(F.lit(OUTCOME_LABELS[False]))


def _one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Side-by-side combination of one-row aggregates (each exactly one row)."""
    keyed = [f.withColumn("_row", F.lit(0)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "_row"), keyed).drop("_row")


# --------------------------------------------------------------------------------------------
# Approval rate by year
# --------------------------------------------------------------------------------------------


def _yearly_series(ds: SchoolDataset) -> tuple[DataFrame, DataFrame]:
    """Distinct students enrolled per year, and students approved per year with their mean final
    score. Approvals without a year are a row of their own."""
    enrolled = (
        ds.curated("matriculas")
        .where(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(F.count_distinct("aluno_id").alias("matriculados"))
    )
    approved = ds.curated("aprovacoes").groupBy(F.col("ano_vestibular").alias("ano")).agg(
        F.count_distinct("aluno_id").alias("aprovados"),
        F.avg("nota_final_vestibular").alias("_nota"),
    )
    return enrolled, approved


def approval_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entrance-exam year: distinct enrolled and approved students, approval rate (%) and
    mean final score over approval rows. Starts from approvals: a year without approvals is
    absent, the null year is its own row, and the rate may exceed 100."""
    enrolled, approved = _yearly_series(SchoolDataset(spark, source_dir))
    out = approved.join(enrolled, "ano", "left")
    return out.select(
        F.col("ano").cast("long").alias("ano"),
        F.col("matriculados").cast("long").alias("matriculados"),
        F.col("aprovados").cast("long").alias("aprovados"),
        round_half_away(F.try_divide(100.0 * F.col("aprovados"), F.col("matriculados")), 1).alias(
            "taxa_pct"
        ),
        round_half_away(F.col("_nota"), 1).alias("nota_media"),
    ).orderBy(F.col("ano").asc_nulls_last())


def align_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly enrolments and approvals side by side, with years that only one of them has.
    What a year lacks is null, not 0."""
    enrolled, approved = _yearly_series(SchoolDataset(spark, source_dir))
    rate = F.try_divide(100.0 * F.col("aprovados"), F.col("matriculados"))
    return (
        enrolled.join(approved.where(F.col("ano").isNotNull()), "ano", "full")
        .select(
            F.col("ano").cast("long").alias("ano"),
            "matriculados",
            "aprovados",
            round_half_even(rate, 1).alias("taxa_pct"),
            round_half_even(F.col("_nota"), 1).alias("nota_media"),
        )
        .orderBy("ano")
    )


def reenrolment_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, how many of the students who ended it without an approval enrolled again the next
    year. Every enrolment counts, whatever its status."""
    ds = SchoolDataset(spark, source_dir)
    enrolled = ds.curated("matriculas").where("ano IS NOT NULL").select("aluno_id", "ano").distinct()
    approved = ds.curated("aprovacoes").select("aluno_id", F.col("ano_vestibular").alias("ano"), F.lit(True).alias("passed"))
    returned = enrolled.select("aluno_id", (F.col("ano") - 1).alias("ano"), F.lit(True).alias("returned"))
    students = enrolled.join(approved.distinct(), ["aluno_id", "ano"], "left").join(returned, ["aluno_id", "ano"], "left")
    return (
        students.groupBy("ano")
        .agg(
            F.count(F.lit(1)).alias("n_students"),
            F.count_if(F.col("passed").isNull()).alias("n_not_approved"),
            F.count_if(F.col("passed").isNull() & F.col("returned")).alias("n_returned"),
        )
        .withColumn("return_pct", round_half_even(F.try_divide(100.0 * F.col("n_returned"), F.col("n_not_approved")), 1))
        .orderBy("ano")
    )


def attendance_decline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's attendance rate per month of the classes, with the fall since the latest
    earlier month that has any. Attendance of unknown or undated classes is left out."""
    ds = SchoolDataset(spark, source_dir)
    months = ds.curated("aulas").select("aula_id", F.trunc("data_aula", "month").alias("mes")).where("mes IS NOT NULL")
    attended = was_attended(F.col("status_presenca")).cast("double")
    monthly = (
        ds.curated("presencas_aulas")
        .join(months, "aula_id")
        .groupBy("aluno_id", "mes")
        .agg(F.count(F.lit(1)).alias("n_presencas"), F.avg(attended).alias("taxa_presenca"))
    )
    before = F.lag("taxa_presenca").over(Window.partitionBy("aluno_id").orderBy("mes"))
    return monthly.withColumn("taxa_anterior", before).withColumn(
        "queda", F.col("taxa_anterior") - F.col("taxa_presenca")
    )


def approval_rate_selected_years(
    spark: SparkSession, source_dir: str, years: Iterable[int] = ()
) -> DataFrame:
    """``approval_rate_by_year`` filtered to the chosen years after the rates are computed;
    no years keeps every row, the null year included."""
    chosen = sorted({int(y) for y in years})
    out = approval_rate_by_year(spark, source_dir)
    if chosen:
        out = out.where(F.col("ano").isin(chosen))
    return out.orderBy(F.col("ano").asc_nulls_last())


def approx_distinct_students_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct enrolled students per year estimated with HyperLogLog++ (1% relative standard
    deviation), for dashboards over very large enrolment tables."""
    enrolments = SchoolDataset(spark, source_dir).curated("matriculas")
    return (
        enrolments.where(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(F.approx_count_distinct("aluno_id", rsd=0.01).cast("long").alias("matriculados_approx"))
        .orderBy("ano")
    )


def cohort_approval_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate by entry cohort (first enrolment year) and entrance-exam year."""
    ds = SchoolDataset(spark, source_dir)
    cohorts = (
        ds.curated("matriculas")
        .where(F.col("ano").isNotNull())
        .groupBy("aluno_id")
        .agg(F.min("ano").alias("cohort"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    approvals = (
        ds.curated("aprovacoes")
        .where(F.col("ano_vestibular").isNotNull())
        .select("aluno_id", "ano_vestibular")
        .distinct()
    )
    approved = (
        approvals.join(cohorts, "aluno_id", "inner")
        .groupBy("cohort", "ano_vestibular")
        .agg(F.count(F.lit(1)).alias("aprovados"))
    )
    out = approved.join(sizes, "cohort", "inner")
    return out.select(
        F.col("cohort").cast("long").alias("cohort"),
        F.col("ano_vestibular").cast("long").alias("ano_vestibular"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("aprovados").cast("long").alias("aprovados"),
        round_half_even(100.0 * F.col("aprovados") / F.col("cohort_size"), 1).alias("taxa_pct"),
    ).orderBy("cohort", "ano_vestibular")


# --------------------------------------------------------------------------------------------
# Attendance
# --------------------------------------------------------------------------------------------


def attendance_rates(ds: SchoolDataset) -> DataFrame:
    """Per student: attendance records and the share marked present or late."""
    att = ds.curated("presencas_aulas")
    return att.groupBy("aluno_id").agg(
        F.count(F.lit(1)).alias("n_presencas"),
        (F.sum(was_attended(F.col("status_presenca"))) / F.count(F.lit(1))).alias("taxa_presenca"),
    )


def attendance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student, placeholder account and orphan ids included: attendance records and the
    share marked 'Presente' or 'Atrasado'; every other status counts as absent."""
    out = attendance_rates(SchoolDataset(spark, source_dir))
    return out.select(
        "aluno_id", F.col("n_presencas").cast("long"), F.col("taxa_presenca").cast("double")
    )


def attendance_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and count of per-student attendance rates of approved and not approved."""
    ds = SchoolDataset(spark, source_dir)
    per_student = with_outcome(attendance_rates(ds), approved_students(ds))
    stats = per_student.groupBy("aprovado").agg(
        F.avg("taxa_presenca").alias("_mean"), F.count(F.lit(1)).alias("n_students")
    )
    medians = exact_quantiles(per_student, ["aprovado"], "taxa_presenca", {"_median": 0.5})
    out = stats.join(medians, "aprovado", "left")
    return out.select(
        "aprovado",
        round_half_even(F.col("_mean"), 3).alias("mean_taxa"),
        round_half_even(F.col("_median"), 3).alias("median_taxa"),
        round_half_even(100.0 * F.col("_mean"), 1).alias("mean_pct"),
        F.col("n_students").cast("long"),
    ).orderBy("aprovado")


def point_biserial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of approval (1/0) with per-student attendance rate, with the two-sided
    p-value of its t statistic on n − 2 degrees of freedom."""
    ds = SchoolDataset(spark, source_dir)
    per_student = with_outcome(attendance_rates(ds), approved_students(ds))
    return point_biserial_test(per_student, "aprovado", "taxa_presenca")


def attendance_by_offering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance rate of each course offering over all its classes. Attendance is reduced to
    one row per class before the joins with classes and offerings."""
    ds = SchoolDataset(spark, source_dir)
    per_class = ds.curated("presencas_aulas").groupBy("aula_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(was_attended(F.col("status_presenca"))).alias("_att")
    )
    classes = ds.curated("aulas").select("aula_id", "oferta_id")
    per_offering = (
        per_class.join(classes, "aula_id", "inner")
        .groupBy("oferta_id")
        .agg(
            F.count(F.lit(1)).alias("n_aulas"),
            F.sum("_n").alias("n_presencas"),
            F.sum("_att").alias("_att"),
        )
    )
    offerings = ds.curated("ofertas_curso").select("oferta_id", "materia", "unidade", "ano")
    out = per_offering.join(offerings, "oferta_id", "inner")
    return out.select(
        "oferta_id",
        "materia",
        "unidade",
        F.col("ano").cast("long"),
        F.col("n_aulas").cast("long"),
        F.col("n_presencas").cast("long"),
        (F.col("_att") / F.col("n_presencas")).alias("taxa_presenca"),
    )


# --------------------------------------------------------------------------------------------
# Mock-exam performance
# --------------------------------------------------------------------------------------------


def _graded_by_exam(ds: SchoolDataset) -> DataFrame:
    """Graded results reduced to one row per exam: count and sum of scores."""
    return (
        ds.curated("resultados_sim")
        .where(F.col("nota").isNotNull())
        .groupBy("simulado_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("nota").alias("_sum"))
    )


def subject_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean mock-exam score (half away from zero, 1 decimal) and graded results per exam
    subject, best first; a null subject is its own row."""
    ds = SchoolDataset(spark, source_dir)
    exams = ds.curated("simulados").select("simulado_id", "materia")
    out = (
        _graded_by_exam(ds)
        .join(exams, "simulado_id", "inner")
        .groupBy("materia")
        .agg((F.sum("_sum") / F.sum("_n")).alias("_mean"), F.sum("_n").alias("provas"))
    )
    return out.select(
        "materia",
        round_half_away(F.col("_mean"), 1).alias("nota_media"),
        F.col("provas").cast("long"),
    ).orderBy(F.col("nota_media").desc())


def subject_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: mean, sample standard deviation and count of graded scores.

    Results are reduced to (count, mean, sum of squared deviations) per exam before the join
    with exams, and the per-exam moments are merged per subject with the exact parallel
    formula M2 = Σ M2_e + Σ n_e·(mean_e − mean)², so no exam's results travel row by row."""
    ds = SchoolDataset(spark, source_dir)
    per_exam = (
        ds.curated("resultados_sim")
        .where(F.col("nota").isNotNull())
        .groupBy("simulado_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("nota").alias("_m"),
            (F.var_pop("nota") * F.count(F.lit(1))).alias("_m2"),
        )
    )
    exams = ds.curated("simulados").where(F.col("materia").isNotNull()).select("simulado_id", "materia")
    moments = per_exam.join(exams, "simulado_id", "inner")
    means = moments.groupBy("materia").agg(
        F.sum("_n").alias("provas"), (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_mean")
    )
    merged = moments.join(means, "materia", "inner").groupBy("materia", "provas", "_mean").agg(
        (F.sum("_m2") + F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_mean"), 2))).alias("_M2")
    )
    sd = F.when(F.col("provas") > 1, F.sqrt(F.col("_M2") / (F.col("provas") - 1)))
    return merged.select(
        "materia",
        round_half_even(F.col("_mean"), 1).alias("media"),
        round_half_even(sd, 1).alias("desvio"),
        F.col("provas").cast("long"),
    ).orderBy(F.col("media").desc())


def approx_score_quantiles_by_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of graded scores per subject from a bounded-memory quantile sketch
    (rank error at most 1/10000), with the exact graded count."""
    ds = SchoolDataset(spark, source_dir)
    exams = ds.curated("simulados").where(F.col("materia").isNotNull())
    graded = (
        ds.curated("resultados_sim")
        .where(F.col("nota").isNotNull())
        .select("simulado_id", "nota")
        .join(exams.select("simulado_id", "materia"), "simulado_id", "inner")
    )
    out = graded.groupBy("materia").agg(
        F.count(F.lit(1)).alias("n_graded"),
        F.percentile_approx("nota", [0.25, 0.5, 0.75], 10000).alias("_q"),
    )
    return out.select(
        "materia",
        F.col("n_graded").cast("long"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def teacher_exam_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per teacher: mock exams set, graded results and their mean score."""
    ds = SchoolDataset(spark, source_dir)
    teachers = ds.curated("professores").select("professor_id", "nome_professor")
    exams = ds.curated("simulados").select("simulado_id", "professor_id")
    matched = exams.join(teachers, "professor_id", "inner").join(
        _graded_by_exam(ds), "simulado_id", "left"
    )
    out = matched.groupBy("professor_id", "nome_professor").agg(
        F.count(F.lit(1)).alias("n_simulados"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_graded"),
        F.sum("_sum").alias("_sum"),
    )
    return out.select(
        "professor_id",
        "nome_professor",
        F.col("n_simulados").cast("long"),
        F.col("n_graded").cast("long"),
        F.try_divide(F.col("_sum"), F.col("n_graded")).alias("nota_media"),
    )


# --------------------------------------------------------------------------------------------
# Factors by outcome
# --------------------------------------------------------------------------------------------


def enrolment_profiles(ds: SchoolDataset) -> DataFrame:
    """Per enrolled student: enrolment rows, distinct years (tenure), cancelled share,
    mean scholarship and mean diagnostic score."""
    enrolments = ds.curated("matriculas")
    return enrolments.groupBy("aluno_id").agg(
        F.count(F.lit(1)).alias("n_matriculas"),
        F.count_distinct("ano").alias("tenure"),
        F.avg(_cancelled(F.col("status_matricula"))).alias("cancel_share"),
        F.avg("bolsa_percentual").alias("bolsa_media"),
        F.avg("nota_diagnostico").alias("nota_diag"),
        F.min("ano").alias("first_year"),
    )


def factors_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """For enrolled students: means of per-student exam score, diagnostic score and enrolment
    count, approved against not approved (half to even, 2 decimals)."""
    ds = SchoolDataset(spark, source_dir)
    exam_means = (
        ds.curated("resultados_sim").groupBy("aluno_id").agg(F.avg("nota").alias("nota_sim"))
    )
    students = enrolment_profiles(ds).join(exam_means, "aluno_id", "left")
    per_student = with_outcome(students, approved_students(ds))
    out = per_student.groupBy("aprovado").agg(
        F.avg("nota_sim").alias("nota_sim"),
        F.avg("nota_diag").alias("nota_diag"),
        F.avg("n_matriculas").alias("n_matriculas"),
        F.count(F.lit(1)).alias("n_students"),
    )
    return out.select(
        "aprovado",
        round_half_even(F.col("nota_sim"), 2).alias("nota_sim"),
        round_half_even(F.col("nota_diag"), 2).alias("nota_diag"),
        round_half_even(F.col("n_matriculas"), 2).alias("n_matriculas"),
        F.col("n_students").cast("long"),
    ).orderBy("aprovado")


# --------------------------------------------------------------------------------------------
# Approval and offering insights
# --------------------------------------------------------------------------------------------


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rows by university, seat type and admission round; nulls left out."""
    approvals = SchoolDataset(spark, source_dir).curated("aprovacoes")
    dims = ["universidade", "modalidade_vaga", "chamada"]
    stacked = approvals.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
        ).alias("_d")
    ).select("_d.dimension", "_d.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .orderBy("dimension", F.col("n_rows").desc(), "value")
    )


def quota_vs_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approvals through quota seats (PPI, PCD, public-school quota) against open competition."""
    approvals = SchoolDataset(spark, source_dir).curated("aprovacoes")
    seat = F.col("modalidade_vaga")
    return approvals.agg(
        F.count_if(seat.isin(*D.QUOTA_SEATS)).cast("long").alias("n_quota"),
        F.count_if(seat == D.OPEN_SEAT).cast("long").alias("n_open"),
    )


def median_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median final entrance-exam score per seat type (exact, half to even, 1 decimal)."""
    approvals = SchoolDataset(spark, source_dir).curated("aprovacoes").where(
        F.col("modalidade_vaga").isNotNull()
    )
    seats = approvals.select("modalidade_vaga").distinct()
    medians = exact_quantiles(approvals, ["modalidade_vaga"], "nota_final_vestibular", {"_m": 0.5})
    return seats.join(medians, "modalidade_vaga", "left").select(
        "modalidade_vaga", round_half_even(F.col("_m"), 1).alias("mediana")
    ).orderBy("modalidade_vaga")


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics (exact quartiles, 1.5·IQR whiskers, outlier counts) of score by seat
    type, and of attendance and enrolments by outcome."""
    ds = SchoolDataset(spark, source_dir)
    approved = approved_students(ds)
    seats = ds.curated("aprovacoes").where(
        F.col("modalidade_vaga").isNotNull() & F.col("nota_final_vestibular").isNotNull()
    ).select(
        F.lit("score_by_seat").alias("series"),
        F.col("modalidade_vaga").alias("grp"),
        F.col("nota_final_vestibular").cast("double").alias("v"),
    )
    att = with_outcome(attendance_rates(ds), approved).select(
        F.lit("attendance_by_outcome").alias("series"),
        outcome_label(F.col("aprovado")).alias("grp"),
        (100.0 * F.col("taxa_presenca")).alias("v"),
    )
    enr = with_outcome(enrolment_profiles(ds), approved).select(
        F.lit("enrolments_by_outcome").alias("series"),
        outcome_label(F.col("aprovado")).alias("grp"),
        F.col("n_matriculas").cast("double").alias("v"),
    )
    values = seats.unionByName(att).unionByName(enr)
    quart = exact_quantiles(
        values, ["series", "grp"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_name="n"
    )
    fences = quart.select(
        "series",
        "grp",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whiskers = (
        values.join(fences, ["series", "grp"], "inner")
        .groupBy("series", "grp")
        .agg(
            F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
            F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        )
    )
    counted = (
        values.join(whiskers, ["series", "grp"], "inner")
        .groupBy("series", "grp", "whisker_low", "whisker_high")
        .agg(
            F.count_if(
                (F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))
            ).alias("n_outliers")
        )
    )
    return quart.join(counted, ["series", "grp"], "inner").select(
        "series",
        "grp",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("n_outliers").cast("long"),
    ).orderBy("series", "grp")


def mean_price_by_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean list price of offerings per subject, cheapest first."""
    offerings = SchoolDataset(spark, source_dir).curated("ofertas_curso")
    return (
        offerings.where(F.col("materia").isNotNull())
        .groupBy("materia")
        .agg(F.avg("preco_lista").alias("preco_medio"))
        .orderBy(F.col("preco_medio").asc_nulls_last(), "materia")
    )


def mode_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offerings per (year, teaching mode), zero-filled over every year and mode that occur.

    The set of modes is a category list: it is gathered into a one-row array and every year
    row is expanded over it, so the zero-filled grid is built without a join on all pairs."""
    offerings = SchoolDataset(spark, source_dir).curated("ofertas_curso").where(
        F.col("ano").isNotNull() & F.col("modalidade").isNotNull()
    )
    counts = offerings.groupBy("ano", "modalidade").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.agg(F.collect_set("modalidade").alias("_modes")).withColumn("_k", F.lit(0))
    years = counts.select("ano").distinct().withColumn("_k", F.lit(0))
    grid = years.join(F.broadcast(modes), "_k").select(
        "ano", F.explode("_modes").alias("modalidade")
    )
    return grid.join(counts, ["ano", "modalidade"], "left").select(
        F.col("ano").cast("long"),
        "modalidade",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_offerings"),
    ).orderBy("ano", "modalidade")


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: students, approval rows, enrolment rows and the approval years."""
    ds = SchoolDataset(spark, source_dir)
    students = ds.curated("estudantes").agg(F.count_distinct("aluno_id").alias("n_students"))
    approvals = ds.curated("aprovacoes").agg(
        F.count(F.lit(1)).alias("n_approvals"),
        F.min("ano_vestibular").alias("first_year"),
        F.max("ano_vestibular").alias("last_year"),
    )
    enrolments = ds.curated("matriculas").agg(F.count(F.lit(1)).alias("n_enrolments"))
    out = _one_row_join([students, approvals, enrolments])
    return out.select(
        F.col("n_students").cast("long"),
        F.col("n_approvals").cast("long"),
        F.col("n_enrolments").cast("long"),
        F.col("first_year").cast("long"),
        F.col("last_year").cast("long"),
    )


# --------------------------------------------------------------------------------------------
# Retention (persistence) study
# --------------------------------------------------------------------------------------------


def _students_with_outcome(ds: SchoolDataset) -> DataFrame:
    return with_outcome(enrolment_profiles(ds), approved_students(ds))


def tenure_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled students by number of distinct enrolment years."""
    students = enrolment_profiles(SchoolDataset(spark, source_dir))
    return (
        students.groupBy("tenure")
        .agg(F.count(F.lit(1)).cast("long").alias("n_students"))
        .select(F.col("tenure").cast("long"), "n_students")
        .orderBy("tenure")
    )


def _rates_by_tenure(students: DataFrame) -> DataFrame:
    return students.groupBy("tenure").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg(F.col("aprovado").cast("int")).alias("_rate"),
    )


def outcome_by_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate (%) of enrolled students by number of distinct enrolment years."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir))
    return _rates_by_tenure(students).select(
        F.col("tenure").cast("long"),
        F.col("n_students").cast("long"),
        round_half_even(100.0 * F.col("_rate"), 1).alias("taxa_pct"),
    ).orderBy("tenure")


def repeat_attempt_baseline(
    spark: SparkSession, source_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Observed approval by tenure k = 1..max_attempts against ``1 − (1 − p)^k``, p being the
    one-year rate; the excess subtracts the already rounded values."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir))
    rates = _rates_by_tenure(students)
    p = rates.where(F.col("tenure") == 1).select(F.col("_rate").alias("_p"))
    ks = spark.range(1, max_attempts + 1).select(F.col("id").alias("k"))
    observed = ks.join(rates, ks["k"] == rates["tenure"], "left").select("k", "_rate")
    with_p = observed.withColumn("_row", F.lit(0)).join(
        F.broadcast(p.withColumn("_row", F.lit(0))), "_row", "left"
    )
    obs = round_half_even(100.0 * F.col("_rate"), 1)
    base = round_half_even(100.0 * (1 - F.pow(1 - F.col("_p"), F.col("k"))), 1)
    return with_p.select(
        F.col("k").cast("long"),
        obs.alias("observed_pct"),
        base.alias("baseline_pct"),
        round_half_even(obs - base, 1).alias("excess_pp"),
    ).orderBy("k")


def stratified_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean enrolments per tenure, and by outcome among one-year students."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir))
    overall = students.groupBy("tenure").agg(
        F.lit("all").alias("grp"),
        F.count(F.lit(1)).alias("n_students"),
        round_half_even(F.avg("n_matriculas"), 1).alias("mean_matriculas"),
    )
    one_year = (
        students.where(F.col("tenure") == 1)
        .groupBy("tenure", outcome_label(F.col("aprovado")).alias("grp"))
        .agg(
            F.count(F.lit(1)).alias("n_students"),
            round_half_even(F.avg("n_matriculas"), 2).alias("mean_matriculas"),
        )
    )
    return overall.unionByName(one_year).select(
        F.col("tenure").cast("long"), "grp", F.col("n_students").cast("long"), "mean_matriculas"
    ).orderBy("tenure", "grp")


# Right-closed bands of enrolment count among one-year students: (upper edge, label).
ENROLMENT_BANDS = [(8, "≤8"), (10, "9–10"), (12, "11–12"), (99, "13+")]


def enrolment_band(n: Column, bands=ENROLMENT_BANDS, low: float = 0) -> Column:
    """Label of the right-closed band holding ``n``; outside all bands is null."""
    expr = None
    lower = low
    for upper, label in bands:
        cond = (n > lower) & (n <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def outcome_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Among one-year students: approval share by band of enrolment count."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir)).where(
        F.col("tenure") == 1
    )
    banded = students.withColumn("faixa", enrolment_band(F.col("n_matriculas"))).where(
        F.col("faixa").isNotNull()
    )
    order = F.min("n_matriculas")
    return (
        banded.groupBy("faixa")
        .agg(
            round_half_even(F.avg(F.col("aprovado").cast("int")), 3).alias("taxa"),
            F.count(F.lit(1)).cast("long").alias("alunos"),
            order.alias("_o"),
        )
        .orderBy("_o")
        .drop("_o")
    )


def status_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of enrolments in each status (half to even, 3 decimals)."""
    enrolments = SchoolDataset(spark, source_dir).curated("matriculas").where(
        F.col("status_matricula").isNotNull()
    )
    counts = enrolments.groupBy("status_matricula").agg(F.count(F.lit(1)).alias("_n"))
    total = enrolments.agg(F.count(F.lit(1)).alias("_total"))
    return _one_row_join_left(counts, total).select(
        "status_matricula", round_half_even(F.col("_n") / F.col("_total"), 3).alias("share")
    ).orderBy(F.col("share").desc(), "status_matricula")


def _one_row_join_left(df: DataFrame, one_row: DataFrame) -> DataFrame:
    return df.withColumn("_row", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_row", F.lit(0))), "_row"
    ).drop("_row")


def churn_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of each year's enrolment rows that were cancelled."""
    enrolments = SchoolDataset(spark, source_dir).curated("matriculas").where(
        F.col("ano").isNotNull()
    )
    return (
        enrolments.groupBy("ano")
        .agg(round_half_even(100.0 * F.avg(_cancelled(F.col("status_matricula"))), 1).alias(
            "pct_cancelada"
        ))
        .select(F.col("ano").cast("long"), "pct_cancelada")
        .orderBy("ano")
    )


def churn_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean per-student cancellation share (%) of approved against not approved."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir))
    return students.groupBy("aprovado").agg(
        round_half_even(100.0 * F.avg("cancel_share"), 1).alias("pct_cancelada"),
        F.count(F.lit(1)).cast("long").alias("n_students"),
    ).orderBy("aprovado")


def scholarship_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean per-student scholarship percentage of approved against not approved."""
    students = _students_with_outcome(SchoolDataset(spark, source_dir))
    return students.groupBy("aprovado").agg(
        round_half_even(F.avg("bolsa_media"), 1).alias("bolsa_media")
    ).orderBy("aprovado")


def first_last_changes(ds: SchoolDataset, min_results: int = 5) -> DataFrame:
    """Per student with at least ``min_results`` graded results: first and last score in
    start-time order (undated last, ties by result id) and their difference. ``min_by`` and
    ``max_by`` aggregate partially map-side, so a student with many results is never gathered
    whole into one task before reduction."""
    graded = ds.curated("resultados_sim").where(F.col("nota").isNotNull())
    order = F.struct(
        F.col("inicio_simulado").isNull().alias("undated"),
        F.col("inicio_simulado").alias("ts"),
        F.col("resultado_id").alias("id"),
    )
    per_student = graded.groupBy("aluno_id").agg(
        F.count(F.lit(1)).alias("n_graded"),
        F.min_by("nota", order).alias("primeira"),
        F.max_by("nota", order).alias("ultima"),
    )
    return per_student.where(F.col("n_graded") >= min_results).select(
        "aluno_id",
        F.col("n_graded").cast("long"),
        "primeira",
        "ultima",
        (F.col("ultima") - F.col("primeira")).alias("delta"),
    )


def first_last_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last minus first graded mock-exam score of students with at least five graded results."""
    return first_last_changes(SchoolDataset(spark, source_dir))


def change_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean first-to-last score change of approved against not approved students."""
    ds = SchoolDataset(spark, source_dir)
    per_student = with_outcome(first_last_changes(ds), approved_students(ds))
    return per_student.groupBy("aprovado").agg(
        round_half_even(F.avg("delta"), 2).alias("delta_medio"),
        F.count(F.lit(1)).cast("long").alias("alunos"),
    ).orderBy("aprovado")


def _as_metrics(df: DataFrame, analysis: str, group_cols: list[str], metrics: list[str]) -> DataFrame:
    grp = (
        F.concat_ws("|", *[F.coalesce(F.col(g).cast("string"), F.lit("null")) for g in group_cols])
        if group_cols
        else F.lit("")
    )
    return df.select(
        F.lit(analysis).alias("analysis"),
        grp.alias("grp"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("_m"),
    ).select("analysis", "grp", "_m.metric", "_m.value")


def persistence_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole retention study as one long table (analysis, grp, metric, value): tenure
    distribution, approval by tenure, repeat-attempt baseline, confounder check, enrolment
    bands, status shares, churn by year and outcome, scholarship and score change."""
    parts = [
        _as_metrics(tenure_distribution(spark, source_dir), "tenure_distribution", ["tenure"], ["n_students"]),
        _as_metrics(outcome_by_tenure(spark, source_dir), "outcome_by_tenure", ["tenure"], ["n_students", "taxa_pct"]),
        _as_metrics(repeat_attempt_baseline(spark, source_dir), "repeat_attempt_baseline", ["k"], ["observed_pct", "baseline_pct", "excess_pp"]),
        _as_metrics(stratified_comparison(spark, source_dir), "stratified_comparison", ["tenure", "grp"], ["n_students", "mean_matriculas"]),
        _as_metrics(outcome_by_band(spark, source_dir), "outcome_by_band", ["faixa"], ["taxa", "alunos"]),
        _as_metrics(status_shares(spark, source_dir), "status_shares", ["status_matricula"], ["share"]),
        _as_metrics(churn_by_year(spark, source_dir), "churn_by_year", ["ano"], ["pct_cancelada"]),
        _as_metrics(churn_by_outcome(spark, source_dir), "churn_by_outcome", ["aprovado"], ["pct_cancelada", "n_students"]),
        _as_metrics(scholarship_by_outcome(spark, source_dir), "scholarship_by_outcome", ["aprovado"], ["bolsa_media"]),
        _as_metrics(change_by_outcome(spark, source_dir), "change_by_outcome", ["aprovado"], ["delta_medio", "alunos"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def insights_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complete-table insights as one long table (analysis, grp, metric, value): approvals
    by university, seat type and round, quota against open seats, median score by seat type,
    mean price by subject and offerings by year and mode."""
    parts = [
        _as_metrics(category_counts(spark, source_dir), "category_counts", ["dimension", "value"], ["n_rows"]),
        _as_metrics(quota_vs_open(spark, source_dir), "quota_vs_open", [], ["n_quota", "n_open"]),
        _as_metrics(median_by_group(spark, source_dir), "median_by_group", ["modalidade_vaga"], ["mediana"]),
        _as_metrics(mean_price_by_subject(spark, source_dir), "mean_price_by_subject", ["materia"], ["preco_medio"]),
        _as_metrics(mode_by_year(spark, source_dir), "mode_by_year", ["ano", "modalidade"], ["n_offerings"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def active_students(ds: SchoolDataset) -> DataFrame:
    """Distinct students with an enrolment, an attendance record or a mock-exam result."""
    ids = [
        ds.curated(name).select("aluno_id")
        for name in ("matriculas", "presencas_aulas", "resultados_sim")
    ]
    return reduce(DataFrame.unionByName, ids).distinct()


def active_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students with any activity (orphan ids and the placeholder account included)."""
    return active_students(SchoolDataset(spark, source_dir))


# SQL (DuckDB, raw tables as views in file order) stating what approval_rate_by_year returns:
# curated approvals (flagged rows dropped, first row per id) and enrolments (first per id).
APPROVAL_RATE_BY_YEAR_SQL = f"""
WITH approvals AS (
  SELECT aluno_id, {R.integer('ano_vestibular')} AS ano, {R.number('nota_final_vestibular')} AS nota
  FROM {R.first_per_key('aprovacoes_vestibular', 'aprovacao_id', R.key('chamada') + " <> 'cadastro duplicado'")}
), enrolments AS (
  SELECT aluno_id, {R.integer('ano')} AS ano FROM {R.first_per_key('matriculas', 'matricula_id')}
), approved AS (
  SELECT ano, count(DISTINCT aluno_id) AS aprovados, avg(nota) AS nota FROM approvals GROUP BY ano
), enrolled AS (
  SELECT ano, count(DISTINCT aluno_id) AS matriculados FROM enrolments WHERE ano IS NOT NULL GROUP BY ano
)
SELECT a.ano, e.matriculados, a.aprovados,
       round(100.0 * a.aprovados / e.matriculados, 1) AS taxa_pct,
       round(a.nota, 1) AS nota_media
FROM approved a LEFT JOIN enrolled e ON a.ano = e.ano
ORDER BY a.ano NULLS LAST
"""

# Students by number of distinct enrolment years, over curated enrolments.
TENURE_DISTRIBUTION_SQL = f"""
SELECT tenure, count(*) AS n_students FROM (
  SELECT aluno_id, count(DISTINCT {R.integer('ano')}) AS tenure
  FROM {R.first_per_key('matriculas', 'matricula_id')} GROUP BY aluno_id
) GROUP BY tenure
"""


def approval_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate of enrolled students by acquisition channel (from the student table;
    students without a registration row form the null channel): students, approved students
    and the rate in percent (half to even, 1 decimal). Tells which channels bring students who
    go on to pass."""
    ds = SchoolDataset(spark, source_dir)
    enrolled = ds.curated("matriculas").select("aluno_id").distinct()
    channels = ds.curated("estudantes").select("aluno_id", "canal_captacao")
    students = with_outcome(enrolled.join(channels, "aluno_id", "left"), approved_students(ds))
    out = students.groupBy("canal_captacao").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.sum(F.col("aprovado").cast("int")).alias("n_approved"),
    )
    return out.select(
        "canal_captacao",
        F.col("n_students").cast("long"),
        F.col("n_approved").cast("long"),
        round_half_even(100.0 * F.col("n_approved") / F.col("n_students"), 1).alias("taxa_pct"),
    ).orderBy(F.col("taxa_pct").desc(), "canal_captacao")

_STATUS = R.canonical("status_matricula", D.ENROLMENT_STATUS, D.NOT_INFORMED)
_ENROLMENTS = f"SELECT aluno_id, {R.integer('ano')} AS ano, {_STATUS} AS status FROM {R.first_per_key('matriculas', 'matricula_id')}"
_APPROVALS = R.first_per_key("aprovacoes_vestibular", "aprovacao_id", R.key("chamada") + " <> 'cadastro duplicado'")

# Share of each year's curated enrolments that were cancelled.
CHURN_BY_YEAR_SQL = f"""
SELECT ano, round_even(100.0 * avg(CASE WHEN status = 'Cancelada' THEN 1 ELSE 0 END), 1) AS pct_cancelada
FROM ({_ENROLMENTS}) WHERE ano IS NOT NULL GROUP BY ano
"""

# Share of curated enrolments in each status.
STATUS_SHARES_SQL = f"""
SELECT status AS status_matricula, round_even(count(*) / sum(count(*)) OVER (), 3) AS share
FROM ({_ENROLMENTS}) WHERE status IS NOT NULL GROUP BY status
"""

# Curated approvals through quota seats against open competition.
QUOTA_VS_OPEN_SQL = f"""
SELECT count(*) FILTER (WHERE seat IN ('PPI', 'PCD', 'Cota escola pública')) AS n_quota,
       count(*) FILTER (WHERE seat = 'Ampla concorrência') AS n_open
FROM (SELECT {R.canonical('modalidade_vaga', D.SEAT_TYPES, D.NOT_INFORMED)} AS seat FROM {_APPROVALS})
"""

# Per-student attendance over curated attendance.
ATTENDANCE_RATE_SQL = f"""
SELECT aluno_id, count(*) AS n_presencas,
       avg(CASE WHEN status IN ('Presente', 'Atrasado') THEN 1.0 ELSE 0.0 END) AS taxa_presenca
FROM (SELECT aluno_id, {R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} AS status
      FROM {R.first_per_key('presencas_aulas', 'presenca_id')})
GROUP BY aluno_id
"""

# Dashboard headline over curated students, approvals and enrolments.
HEADLINE_KPIS_SQL = f"""
SELECT (SELECT count(DISTINCT aluno_id) FROM estudantes) AS n_students,
       (SELECT count(*) FROM {_APPROVALS}) AS n_approvals,
       (SELECT count(*) FROM {R.first_per_key('matriculas', 'matricula_id')}) AS n_enrolments,
       (SELECT min({R.integer('ano_vestibular')}) FROM {_APPROVALS}) AS first_year,
       (SELECT max({R.integer('ano_vestibular')}) FROM {_APPROVALS}) AS last_year
"""



def _subject_sql(col: str) -> str:
    return R.canonical(col, D.SUBJECTS, None, D.SUBJECT_ALIASES)


_OFFERINGS = R.first_per_key("ofertas_curso", "oferta_id")
_SEAT = R.canonical("modalidade_vaga", D.SEAT_TYPES, D.NOT_INFORMED)
_ROUND = R.canonical("chamada", D.ADMISSION_ROUNDS, None)
_UNIVERSITY = f"nullif(upper({R.key('universidade')}), '')"

# Curated approval rows by university, seat type and admission round.
CATEGORY_COUNTS_SQL = f"""
SELECT dimension, value, count(*) AS n_rows FROM (
  SELECT 'universidade' AS dimension, {_UNIVERSITY} AS value FROM {_APPROVALS}
  UNION ALL SELECT 'modalidade_vaga', {_SEAT} FROM {_APPROVALS}
  UNION ALL SELECT 'chamada', {_ROUND} FROM {_APPROVALS}
) WHERE value IS NOT NULL GROUP BY dimension, value
"""

# Median final score per seat type over curated approvals.
MEDIAN_BY_GROUP_SQL = f"""
SELECT seat AS modalidade_vaga, round_even(median(nota), 1) AS mediana
FROM (SELECT {_SEAT} AS seat, {R.number('nota_final_vestibular')} AS nota FROM {_APPROVALS})
WHERE seat IS NOT NULL GROUP BY seat
"""

# Mean list price per subject over curated offerings.
MEAN_PRICE_BY_SUBJECT_SQL = f"""
SELECT materia, avg(preco) AS preco_medio
FROM (SELECT {_subject_sql('materia')} AS materia, {R.integer('preco_lista')} AS preco FROM {_OFFERINGS})
WHERE materia IS NOT NULL GROUP BY materia
"""

# Offerings per (year, mode), zero-filled over the years and modes that occur.
MODE_BY_YEAR_SQL = f"""
WITH o AS (
  SELECT {R.integer('ano')} AS ano, {R.canonical('modalidade', D.MODES, None)} AS modalidade FROM {_OFFERINGS}
), kept AS (SELECT * FROM o WHERE ano IS NOT NULL AND modalidade IS NOT NULL)
SELECT y.ano, m.modalidade, count(k.ano) AS n_offerings
FROM (SELECT DISTINCT ano FROM kept) y CROSS JOIN (SELECT DISTINCT modalidade FROM kept) m
LEFT JOIN kept k ON k.ano = y.ano AND k.modalidade = m.modalidade
GROUP BY y.ano, m.modalidade
"""

# Mean graded score and graded results per exam subject (null subject its own row).
SUBJECT_PERFORMANCE_SQL = f"""
WITH r AS (SELECT simulado_id, {R.score('nota')} AS nota FROM {R.first_per_key('resultados_simulados', 'resultado_id')}),
     e AS (SELECT simulado_id, {_subject_sql('materia')} AS materia FROM {R.first_per_key('simulados', 'simulado_id')})
SELECT e.materia, round(avg(r.nota), 1) AS nota_media, count(*) AS provas
FROM r JOIN e USING (simulado_id) WHERE r.nota IS NOT NULL GROUP BY e.materia
"""

# Approval rate of enrolled students by number of distinct enrolment years.
OUTCOME_BY_TENURE_SQL = f"""
WITH s AS (SELECT aluno_id, count(DISTINCT ano) AS tenure FROM ({_ENROLMENTS}) GROUP BY aluno_id),
     a AS (SELECT DISTINCT aluno_id FROM {_APPROVALS})
SELECT tenure, count(*) AS n_students,
       round_even(100.0 * avg(CASE WHEN a.aluno_id IS NOT NULL THEN 1 ELSE 0 END), 1) AS taxa_pct
FROM s LEFT JOIN a USING (aluno_id) GROUP BY tenure
"""

_PER_STUDENT = f"""
SELECT aluno_id, min(ano) AS cohort, avg(CASE WHEN status = 'Cancelada' THEN 1.0 ELSE 0.0 END) AS cancel_share,
       avg(bolsa) AS bolsa
FROM (SELECT aluno_id, {R.integer('ano')} AS ano, {_STATUS} AS status, {R.number('bolsa_percentual')} AS bolsa
      FROM {R.first_per_key('matriculas', 'matricula_id')})
GROUP BY aluno_id
"""

# Approval rate by entry cohort and entrance-exam year.
COHORT_APPROVAL_RATE_SQL = f"""
WITH s AS (SELECT aluno_id, cohort FROM ({_PER_STUDENT}) WHERE cohort IS NOT NULL),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM s GROUP BY cohort),
     a AS (SELECT DISTINCT aluno_id, {R.integer('ano_vestibular')} AS ano_vestibular FROM {_APPROVALS})
SELECT s.cohort, a.ano_vestibular, z.cohort_size, count(*) AS aprovados,
       round_even(100.0 * count(*) / z.cohort_size, 1) AS taxa_pct
FROM a JOIN s USING (aluno_id) JOIN sizes z USING (cohort)
WHERE a.ano_vestibular IS NOT NULL
GROUP BY s.cohort, a.ano_vestibular, z.cohort_size
"""

# Mean per-student cancellation share by outcome.
CHURN_BY_OUTCOME_SQL = f"""
SELECT a.aluno_id IS NOT NULL AS aprovado, round_even(100.0 * avg(cancel_share), 1) AS pct_cancelada,
       count(*) AS n_students
FROM ({_PER_STUDENT}) s LEFT JOIN (SELECT DISTINCT aluno_id FROM {_APPROVALS}) a USING (aluno_id)
GROUP BY 1
"""

# Mean per-student scholarship by outcome.
SCHOLARSHIP_BY_OUTCOME_SQL = f"""
SELECT a.aluno_id IS NOT NULL AS aprovado, round_even(avg(bolsa), 1) AS bolsa_media
FROM ({_PER_STUDENT}) s LEFT JOIN (SELECT DISTINCT aluno_id FROM {_APPROVALS}) a USING (aluno_id)
GROUP BY 1
"""

# Attendance of each offering over its classes.
ATTENDANCE_BY_OFFERING_SQL = f"""
WITH p AS (SELECT aula_id, {R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} AS status
           FROM {R.first_per_key('presencas_aulas', 'presenca_id')}),
     c AS (SELECT aula_id, oferta_id FROM {R.first_per_key('aulas', 'aula_id')}),
     o AS (SELECT oferta_id, {_subject_sql('materia')} AS materia, {R.canonical('unidade', D.UNITS, None)} AS unidade,
                  {R.integer('ano')} AS ano FROM {_OFFERINGS})
SELECT o.oferta_id, o.materia, o.unidade, o.ano, count(DISTINCT p.aula_id) AS n_aulas, count(*) AS n_presencas,
       avg(CASE WHEN p.status IN ('Presente', 'Atrasado') THEN 1.0 ELSE 0.0 END) AS taxa_presenca
FROM p JOIN c USING (aula_id) JOIN o USING (oferta_id)
GROUP BY o.oferta_id, o.materia, o.unidade, o.ano
"""

_APPROVED_IDS = f"(SELECT DISTINCT aluno_id FROM {_APPROVALS})"
_RESULTS = f"SELECT resultado_id, aluno_id, {R.score('nota')} AS nota, {R.timestamp('inicio_simulado')} AS inicio FROM {R.first_per_key('resultados_simulados', 'resultado_id')}"
_ATT_RATES = f"""
SELECT aluno_id, avg(CASE WHEN status IN ('Presente', 'Atrasado') THEN 1.0 ELSE 0.0 END) AS taxa
FROM (SELECT aluno_id, {R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} AS status
      FROM {R.first_per_key('presencas_aulas', 'presenca_id')}) GROUP BY aluno_id
"""
_TENURE = f"SELECT aluno_id, count(DISTINCT ano) AS tenure, count(*) AS n FROM ({_ENROLMENTS}) GROUP BY aluno_id"

# Per-student attendance rates by outcome: mean, median and count.
ATTENDANCE_BY_OUTCOME_SQL = f"""
SELECT a.aluno_id IS NOT NULL AS aprovado, round_even(avg(taxa), 3) AS mean_taxa,
       round_even(median(taxa), 3) AS median_taxa, round_even(100.0 * avg(taxa), 1) AS mean_pct,
       count(*) AS n_students
FROM ({_ATT_RATES}) s LEFT JOIN {_APPROVED_IDS} a USING (aluno_id) GROUP BY 1
"""

# Enrolled students' exam score, diagnostic score and enrolment count by outcome.
FACTORS_BY_OUTCOME_SQL = f"""
WITH e AS (SELECT aluno_id, avg({R.score('nota_diagnostico')}) AS nota_diag, count(*) AS n
           FROM {R.first_per_key('matriculas', 'matricula_id')} GROUP BY aluno_id),
     r AS (SELECT aluno_id, avg(nota) AS nota_sim FROM ({_RESULTS}) GROUP BY aluno_id)
SELECT a.aluno_id IS NOT NULL AS aprovado, round_even(avg(r.nota_sim), 2) AS nota_sim,
       round_even(avg(e.nota_diag), 2) AS nota_diag, round_even(avg(e.n), 2) AS n_matriculas,
       count(*) AS n_students
FROM e LEFT JOIN r USING (aluno_id) LEFT JOIN {_APPROVED_IDS} a USING (aluno_id) GROUP BY 1
"""

# Mean enrolments per tenure, and by outcome among one-year students.
STRATIFIED_COMPARISON_SQL = f"""
WITH s AS (SELECT t.*, a.aluno_id IS NOT NULL AS ap FROM ({_TENURE}) t LEFT JOIN {_APPROVED_IDS} a USING (aluno_id))
SELECT tenure, 'all' AS grp, count(*) AS n_students, round_even(avg(n), 1) AS mean_matriculas FROM s GROUP BY tenure
UNION ALL
SELECT tenure, CASE WHEN ap THEN 'Aprovado' ELSE 'Não aprovado' END, count(*), round_even(avg(n), 2)
FROM s WHERE tenure = 1 GROUP BY tenure, ap
"""

# Among one-year students, approval share by right-closed band of enrolment count.
OUTCOME_BY_BAND_SQL = f"""
WITH s AS (SELECT t.*, a.aluno_id IS NOT NULL AS ap FROM ({_TENURE}) t LEFT JOIN {_APPROVED_IDS} a USING (aluno_id)
           WHERE tenure = 1),
     b AS (SELECT *, CASE WHEN n > 0 AND n <= 8 THEN '≤8' WHEN n > 8 AND n <= 10 THEN '9–10'
                          WHEN n > 10 AND n <= 12 THEN '11–12' WHEN n > 12 AND n <= 99 THEN '13+' END AS faixa FROM s)
SELECT faixa, round_even(avg(CASE WHEN ap THEN 1.0 ELSE 0.0 END), 3) AS taxa, count(*) AS alunos
FROM b WHERE faixa IS NOT NULL GROUP BY faixa
"""

# First and last graded score in start-time order (undated last, ties by id), five or more.
FIRST_LAST_CHANGE_SQL = f"""
WITH g AS (SELECT aluno_id, nota, row_number() OVER (PARTITION BY aluno_id ORDER BY inicio NULLS LAST, resultado_id) AS k,
                  count(*) OVER (PARTITION BY aluno_id) AS n
           FROM ({_RESULTS}) WHERE nota IS NOT NULL)
SELECT aluno_id, n AS n_graded, max(nota) FILTER (WHERE k = 1) AS primeira, max(nota) FILTER (WHERE k = n) AS ultima,
       max(nota) FILTER (WHERE k = n) - max(nota) FILTER (WHERE k = 1) AS delta
FROM g WHERE n >= 5 GROUP BY aluno_id, n
"""

# Mean first-to-last change by outcome.
CHANGE_BY_OUTCOME_SQL = f"""
SELECT a.aluno_id IS NOT NULL AS aprovado, round_even(avg(delta), 2) AS delta_medio, count(*) AS alunos
FROM ({FIRST_LAST_CHANGE_SQL}) c LEFT JOIN {_APPROVED_IDS} a USING (aluno_id) GROUP BY 1
"""

# Students with an enrolment, attendance record or result.
ACTIVE_POPULATION_SQL = f"""
SELECT aluno_id FROM {R.first_per_key('matriculas', 'matricula_id')}
UNION SELECT aluno_id FROM {R.first_per_key('presencas_aulas', 'presenca_id')}
UNION SELECT aluno_id FROM {R.first_per_key('resultados_simulados', 'resultado_id')}
"""

# Approval rate of enrolled students by acquisition channel.
APPROVAL_RATE_BY_CHANNEL_SQL = f"""
WITH e AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('matriculas', 'matricula_id')}),
     s AS (SELECT aluno_id, {R.canonical('canal_captacao', D.CHANNELS, D.NOT_INFORMED)} AS canal_captacao
           FROM {R.first_per_key('estudantes', 'aluno_id')})
SELECT s.canal_captacao, count(*) AS n_students, count(a.aluno_id) AS n_approved,
       round_even(100.0 * count(a.aluno_id) / count(*), 1) AS taxa_pct
FROM e LEFT JOIN s USING (aluno_id) LEFT JOIN {_APPROVED_IDS} a USING (aluno_id)
GROUP BY s.canal_captacao
"""

# Observed approval by tenure 1..3 against 1 − (1 − p)^k.
REPEAT_ATTEMPT_BASELINE_SQL = f"""
WITH s AS (SELECT t.tenure, a.aluno_id IS NOT NULL AS ap FROM ({_TENURE}) t LEFT JOIN {_APPROVED_IDS} a USING (aluno_id)),
     r AS (SELECT tenure, avg(CASE WHEN ap THEN 1.0 ELSE 0.0 END) AS rate FROM s GROUP BY tenure),
     k AS (SELECT range AS k FROM range(1, 4)),
     p AS (SELECT rate AS p FROM r WHERE tenure = 1),
     x AS (SELECT k.k, round_even(100.0 * r.rate, 1) AS observed_pct,
                  (SELECT round_even(100.0 * (1 - pow(1 - p, k.k)), 1) FROM p) AS baseline_pct
           FROM k LEFT JOIN r ON r.tenure = k.k)
SELECT k, observed_pct, baseline_pct, round_even(observed_pct - baseline_pct, 1) AS excess_pp FROM x
"""

# ROC AUC of the enrolment count as a score, by counting positive–negative pairs.
ENROLMENT_COUNT_AUC_SQL = f"""
WITH s AS (SELECT t.n, CASE WHEN a.aluno_id IS NOT NULL THEN 1 ELSE 0 END AS y
           FROM ({_TENURE}) t LEFT JOIN {_APPROVED_IDS} a USING (aluno_id)),
     pos AS (SELECT n FROM s WHERE y = 1), neg AS (SELECT n FROM s WHERE y = 0)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       (SELECT sum(CASE WHEN pos.n > neg.n THEN 1.0 WHEN pos.n = neg.n THEN 0.5 ELSE 0.0 END) FROM pos, neg)
         / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS auc
"""
