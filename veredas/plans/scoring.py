"""The propensity model as a saved table that other jobs score students with.

The table holds one row per prepared column, with all that its preparation learned from the
training students (median, mean, scale, level) and its weight, and one row for the intercept. To
score is one projection over the feature table: nothing is fitted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.functions import round_half_even
from veredas.operators.preparation import INDICATOR_PREFIX, Preparation
from veredas.plans.curation import SchoolDataset
from veredas.plans.propensity import (
    CATEGORICAL,
    LABEL,
    NUMERIC,
    FittedModel,
    build_features,
    checkpointed,
    cross_validation,
    fit_logistic_model,
    full_preparation,
    score_band,
    score_logistic,
    with_folds,
)
from veredas.session import job_folder
from veredas.sources.releases import new_release, release, released

MODEL_COLUMNS = "place int, kind string, feature string, level string, median double, mean double, scale double, weight double"


def save_model(spark: SparkSession, model: FittedModel, model_dir: str) -> None:
    """Saves a fitted logistic model with its preparation. Readers see the earlier model until
    this one is complete."""
    prep = model.prep
    columns = [("value", f, None, prep.medians[f], prep.means[f], prep.scales[f]) for f in prep.numeric]
    for f in prep.with_indicator:
        columns.append(("missing", f, None, None, prep.means[INDICATOR_PREFIX + f], prep.scales[INDICATOR_PREFIX + f]))
    columns += [("level", f, level, None, None, None) for f in prep.categorical for level in prep.levels.get(f, [])]
    rows = [(i, *column, float(weight)) for i, (column, weight) in enumerate(zip(columns, model.coefficients))]
    rows.append((len(rows), "intercept", None, None, None, None, None, float(model.intercept)))
    folder = new_release(model_dir)
    spark.createDataFrame(rows, MODEL_COLUMNS).coalesce(1).write.parquet(f"{folder}/model")
    release(spark, model_dir, folder)


def load_model(spark: SparkSession, model_dir: str) -> FittedModel:
    """The model last saved to ``model_dir``."""
    rows = spark.read.parquet(f"{released(spark, model_dir)}/model").orderBy("place").collect()
    prep = Preparation([r.feature for r in rows if r.kind == "value"], [])
    for r in rows:
        if r.kind == "value":
            prep.medians[r.feature] = r.median
        elif r.kind == "missing":
            prep.with_indicator.append(r.feature)
        elif r.kind == "level":
            prep.levels.setdefault(r.feature, []).append(r.level)
        if r.scale is not None:
            column = INDICATOR_PREFIX + r.feature if r.kind == "missing" else r.feature
            prep.means[column], prep.scales[column] = r.mean, r.scale
    prep.categorical = [*prep.levels]
    return FittedModel(prep, [r.weight for r in rows if r.kind != "intercept"], rows[-1].weight)


def score_with_saved_model(spark: SparkSession, students: DataFrame, model_dir: str) -> DataFrame:
    """``aluno_id``, approval probability ``p`` and its band ``faixa`` for rows of the feature table.
    The label is not read."""
    scored = score_logistic(students.select("aluno_id", *NUMERIC, *CATEGORICAL), load_model(spark, model_dir))
    return scored.select("aluno_id", "p", score_band(F.col("p")).alias("faixa"))


def score_new_students(spark: SparkSession, source_dir: str, year: int = 2025, model_dir: str | None = None) -> DataFrame:
    """Approval probability and band of the students who first enrolled in ``year`` or later, from
    a model fitted on all others and saved under ``model_dir``. Students who never enrolled, or in
    unknown years only, are training students. What becomes of the new students plays no part."""
    ds = SchoolDataset(spark, source_dir)
    first_years = ds.curated("matriculas").groupBy("aluno_id").agg(F.min("ano").alias("first_year"))
    is_new = F.coalesce(F.col("first_year") >= year, F.lit(False)).alias("is_new")
    students = build_features(ds).join(first_years, "aluno_id", "left")
    students = checkpointed(students.select("aluno_id", *NUMERIC, *CATEGORICAL, LABEL, is_new))
    earlier = students.where("NOT is_new")
    folder = model_dir or job_folder(spark, "propensity_model", source_dir)
    save_model(spark, fit_logistic_model(earlier, full_preparation(earlier)), folder)
    return score_with_saved_model(spark, students.where("is_new"), folder)


def retention_contact_list(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """The students enrolled in ``year`` who got no approval that year and did not enrol for the next,
    with contact data and out-of-fold approval score, lowest first. ``tenure`` counts the years of all
    their enrolments. Students who are missing in the student table are listed without contact data."""
    ds = SchoolDataset(spark, source_dir)
    enrolled = ds.curated("matriculas").groupBy("aluno_id").agg(
        F.count_distinct("ano").alias("tenure"), F.count_if(F.col("ano") == year).alias("now"), F.count_if(F.col("ano") == year + 1).alias("next")
    )
    approved = ds.curated("aprovacoes").where(F.col("ano_vestibular") == year).select("aluno_id").distinct()
    left = enrolled.where("now > 0 AND next = 0").join(approved, "aluno_id", "left_anti")
    contacts = ds.curated("estudantes").select("aluno_id", "nome_aluno", "email_aluno", "telefone")
    _, _, scores = cross_validation(checkpointed(with_folds(build_features(ds))), with_forest=False)
    return (
        left.join(contacts, "aluno_id", "left")
        .join(scores.select("aluno_id", "p"), "aluno_id")
        .orderBy("p")
        .select("aluno_id", *contacts.columns[1:], "tenure", round_half_even(F.col("p"), 3).alias("score"), score_band(F.col("p")).alias("faixa"))
    )
