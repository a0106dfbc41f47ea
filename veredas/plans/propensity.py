"""Per-student features and the approval propensity model.

Features are built for every active student from results, attendance, enrolments and
registration, with the ever-approved label. The model is a class-balanced, L2-regularised
logistic regression (and a class-balanced random forest for comparison) on median-imputed,
standardised numeric features with missing-value indicators and one-hot categories. Scores are
descriptive: features span all years and the label is "ever approved".

Scale notes: preparation statistics of every training set are fitted in one grouped job;
folds are assigned by seeded hash ranks computed without gathering a class into one task; AUCs
are computed with the distributed rank operator; permutation importance rescored all
(feature, repeat) pairs in one grouped job. The feature table is checkpointed to the shared
checkpoint folder before the model loops so that each fit does not recompute it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veredas.functions import round_half_even
from veredas.operators.forest import forest_scores
from veredas.operators.logistic import TrainingSet, fit_regressions
from veredas.operators.ordered import exact_quantiles, positions, roc_auc
from veredas.operators.preparation import (
    INDICATOR_PREFIX,
    Preparation,
    balanced_weight,
    finite,
    fit_preparations,
)
from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.analytics import attendance_rates
from veredas.plans.curation import SchoolDataset, approved_students
from veredas.session import job_folder, shared_root

NUMERIC = [
    "nota_sim_media",
    "n_simulados",
    "taxa_finalizacao",
    "taxa_presenca",
    "n_presencas",
    "n_matriculas",
    "nota_diag_media",
    "bolsa_media",
]
CATEGORICAL = ["escola_origem", "canal_captacao"]
LABEL = "aprovado"
SEED = 42
N_FOLDS = 5
FULL = -1  # train_set id of the fit on all rows

# Score bands of the out-of-fold probability: (upper edge, label), right-closed.
SCORE_BANDS = [(0.33, "Baixa"), (0.66, "Média"), (float("inf"), "Alta")]


# --------------------------------------------------------------------------------------------
# Features
# --------------------------------------------------------------------------------------------


def build_features(ds: SchoolDataset) -> DataFrame:
    """One row per active student (an enrolment, attendance record or result); a feature is null
    when the student has no row in its source table. Every source is reduced to one row per
    student before the joins."""
    results = ds.curated("resultados_sim").groupBy("aluno_id").agg(
        F.avg("nota").alias("nota_sim_media"),
        F.count(F.lit(1)).alias("n_simulados"),
        F.avg(F.coalesce(F.col("status_realizacao") == D.FINISHED, F.lit(False)).cast("int")).alias(
            "taxa_finalizacao"
        ),
    )
    attendance = attendance_rates(ds)
    enrolments = ds.curated("matriculas").groupBy("aluno_id").agg(
        F.count(F.lit(1)).alias("n_matriculas"),
        F.avg("nota_diagnostico").alias("nota_diag_media"),
        F.avg("bolsa_percentual").alias("bolsa_media"),
    )
    students = ds.curated("estudantes").select("aluno_id", *CATEGORICAL)
    approved = approved_students(ds).select("aluno_id", F.lit(1).alias("_approved"))
    # The active population is exactly the students present in any of the three per-student
    # aggregates, so full outer joins of those aggregates give it without a second pass.
    out = (
        results.join(attendance, "aluno_id", "full")
        .join(enrolments, "aluno_id", "full")
        .join(students, "aluno_id", "left")
        .join(approved, "aluno_id", "left")
    )
    return out.select(
        "aluno_id",
        F.col("nota_sim_media").cast("double"),
        F.col("n_simulados").cast("long"),
        F.col("taxa_finalizacao").cast("double"),
        F.col("taxa_presenca").cast("double"),
        F.col("n_presencas").cast("long"),
        F.col("n_matriculas").cast("long"),
        F.col("nota_diag_media").cast("double"),
        F.col("bolsa_media").cast("double"),
        "escola_origem",
        "canal_captacao",
        F.coalesce(F.col("_approved"), F.lit(0)).cast("int").alias(LABEL),
    )


def student_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One feature row per active student with the ever-approved label."""
    return build_features(SchoolDataset(spark, source_dir))


def profile_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null count of each model feature, plus positive and negative students."""
    feats = student_features(spark, source_dir)
    cols = NUMERIC + CATEGORICAL
    counts = feats.agg(
        *[F.count(c).alias(c) for c in cols],
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    stacked = counts.unpivot([], cols + ["positives", "negatives"], "feature", "n_non_null")
    return stacked.select("feature", F.col("n_non_null").cast("long"))


def with_folds(features: DataFrame, seed: int = SEED, k: int = N_FOLDS) -> DataFrame:
    """Adds ``fold``: within each label, students ranked by a seeded hash of their id (ties by
    id) are dealt round-robin into ``k`` folds, so fold sizes per label differ by at most one and
    the assignment depends on neither input order nor partitioning."""
    keyed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col("aluno_id")))
    ranked = positions(keyed, [LABEL], "_h", ["aluno_id"], name="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five shuffled folds (seed 42) that keep the approved/not-approved balance."""
    return with_folds(student_features(spark, source_dir)).select("aluno_id", LABEL, "fold")


def roc_auc_of_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of the enrolment count as a score of approval (ties count half)."""
    feats = student_features(spark, source_dir)
    return roc_auc(feats, "n_matriculas", LABEL)


# --------------------------------------------------------------------------------------------
# Preparation outputs over all rows
# --------------------------------------------------------------------------------------------


def full_preparation(feats: DataFrame) -> Preparation:
    return fit_preparations(feats.withColumn("train_set", F.lit(FULL)), NUMERIC, CATEGORICAL, LABEL)[FULL]


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student and numeric feature: the value or the training median, whether it was
    imputed, and whether the feature gets a missing-value indicator."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            prep.imputed(f).alias("value"),
            finite(f).isNull().alias("imputed"),
            F.lit(f in prep.with_indicator).alias("has_indicator"),
        )
        for f in NUMERIC
    ]
    return feats.select("aluno_id", F.explode(F.array(*rows)).alias("_r")).select("aluno_id", "_r.*")


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student and scaled column (imputed numerics and indicators): the z-score by training
    mean and population deviation (scale 1 for constant columns)."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    rows = [
        F.struct(F.lit(c).alias("feature"), prep.standardized(c).alias("z"))
        for c in prep.scaled_columns()
    ]
    return feats.select("aluno_id", F.explode(F.array(*rows)).alias("_r")).select("aluno_id", "_r.*")


def one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student, categorical feature and training level: 1 when the filled value equals the
    level, else 0. Missing values are the level 'Não informado'."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(level).alias("level"),
            prep.one_hot(f, level).cast("int").alias("indicator"),
        )
        for f in CATEGORICAL
        for level in prep.levels.get(f, [])
    ]
    return feats.select("aluno_id", F.explode(F.array(*rows)).alias("_r")).select("aluno_id", "_r.*")


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student: its label and the class-balancing weight n / (2·n_c)."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    return feats.select("aluno_id", LABEL, balanced_weight(prep, LABEL).alias("weight"))


# --------------------------------------------------------------------------------------------
# Model fitting
# --------------------------------------------------------------------------------------------


#: The deepest trees that are grown.
MAX_DEPTH = 30


@dataclass
class FittedModel:
    prep: Preparation
    coefficients: list[float]
    intercept: float


def score_forest(
    feats: DataFrame, prep: Preparation, trains: F.Column, asked: F.Column, num_trees: int, max_depth: int
) -> DataFrame:
    """Adds ``p`` to the students ``asked``: the class-balanced forest's probability, learnt from those
    that ``trains`` marks."""
    return forest_scores(
        feats, prep.expressions(), LABEL, "aluno_id", trains, asked, prep.class_weights, num_trees, max_depth, SEED
    )


def fit_logistic_models(feats: DataFrame, preps: dict[int, Preparation]) -> dict[int, FittedModel]:
    """One L2-regularised (C = 1), class-balanced logistic model per training set: a fold's number
    stands for all students outside that fold, ``FULL`` for everyone. Where all students of a set have
    the same label, that label is certain."""
    fitted, sets = {}, {}
    for s, prep in preps.items():
        if len(prep.class_weights) < 2:
            sure = float("inf") if 1 in prep.class_weights else float("-inf")
            fitted[s] = FittedModel(prep, [0.0] * len(prep.columns()), sure)
            continue
        weight = balanced_weight(prep, LABEL)
        weight = weight if s == FULL else F.when(F.col("fold") != s, weight)
        sets[s] = TrainingSet(prep.vector(), weight, len(prep.columns()))
    for s, found in fit_regressions(feats, LABEL, sets).items():
        fitted[s] = FittedModel(preps[s], found[:-1].tolist(), float(found[-1]))
    return fitted


def fit_logistic_model(train: DataFrame, prep: Preparation) -> FittedModel:
    return fit_logistic_models(train, {FULL: prep})[FULL]


def linear_margin(fitted: FittedModel) -> F.Column:
    """Intercept plus the weighted prepared columns, as built-in expressions."""
    margin = F.lit(fitted.intercept)
    for w, expr in zip(fitted.coefficients, fitted.prep.expressions()):
        margin = margin + F.lit(float(w)) * expr
    return margin


def score_logistic(df: DataFrame, fitted: FittedModel) -> DataFrame:
    """Adds ``p`` = sigmoid of the linear margin."""
    return df.withColumn("p", 1.0 / (1.0 + F.exp(-linear_margin(fitted))))


def checkpointed(df: DataFrame) -> DataFrame:
    """Spreads one-row-per-student data over the cluster's default parallelism (model fits
    iterate over it many times) and cuts lineage by writing it to the shared checkpoint folder
    (never executor-local)."""
    spark = df.sparkSession
    shared_root(spark)
    parts = spark.sparkContext.defaultParallelism
    return df.repartition(parts, "aluno_id").checkpoint(eager=True)


def _model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkpointed(with_folds(student_features(spark, source_dir)))


def _training_sets(feats: DataFrame, with_full: bool) -> DataFrame:
    """Rows replicated into every training set they belong to: each fold's complement and,
    ``with_full``, the set of all rows."""
    sets = [*range(N_FOLDS), *([FULL] if with_full else [])]
    return feats.withColumn("train_set", F.explode(F.array(*map(F.lit, sets)))).where(
        F.col("train_set") != F.col("fold")
    )


def fit_all(feats: DataFrame, with_full: bool = False) -> dict[int, FittedModel]:
    """Preparation for all training sets in one grouped job, then their logistic fits together."""
    preps = fit_preparations(_training_sets(feats, with_full), NUMERIC, CATEGORICAL, LABEL)
    return fit_logistic_models(feats, preps)


def _out_of_fold(score: Callable[[int], DataFrame]) -> DataFrame:
    """The scores of every fold's students, by the model that ``score`` applies to that fold."""
    with ThreadPoolExecutor(max_workers=N_FOLDS) as pool:
        parts = pool.map(score, range(N_FOLDS))
        return reduce(DataFrame.unionByName, [p.select("aluno_id", "fold", LABEL, "p") for p in parts])


def fit_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-sample approval probability of every student from the logistic model fitted on all
    students."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    fitted = fit_logistic_model(feats, prep)
    return score_logistic(feats, fitted).select("aluno_id", LABEL, "p")


def fit_random_forest(
    spark: SparkSession, source_dir: str, num_trees: int = 300, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """In-sample approval probability from the class-balanced random forest (seed 42) fitted on
    all students with the same preparation as the logistic model."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    everyone = F.lit(True)
    return score_forest(feats, prep, everyone, everyone, num_trees, max_depth).select("aluno_id", LABEL, "p")


def rank_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the logistic model fitted on all students, largest magnitude first."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    fitted = fit_logistic_model(feats, prep)
    rows = list(zip(prep.columns(), [float(w) for w in fitted.coefficients]))
    # The coefficient list is a fitted statistic (one value per prepared column).
    return spark.createDataFrame(rows, "feature string, coefficient double").orderBy(
        F.abs("coefficient").desc()
    )


def cross_validation(
    feats: DataFrame,
    with_forest: bool = True,
    num_trees: int = 300,
    max_depth: int = MAX_DEPTH,
    with_full: bool = False,
):
    """Fits everything once: returns (fitted models, per-fold AUC rows, logistic out-of-fold
    scores)."""
    fitted = fit_all(feats, with_full)
    fold = F.col("fold")
    oof = checkpointed(_out_of_fold(lambda f: score_logistic(feats.where(fold == f), fitted[f])))
    per_model = [("logistic", oof)]
    if with_forest:
        by_forest = _out_of_fold(lambda f: score_forest(feats, fitted[f].prep, fold != f, fold == f, num_trees, max_depth))
        per_model.append(("random_forest", checkpointed(by_forest)))
    parts = []
    for name, scores in per_model:
        auc = roc_auc(scores, "p", LABEL, ["fold"])
        parts.append(
            auc.select(
                F.lit(name).alias("model"),
                F.col("fold").cast("int"),
                (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_rows"),
                F.col("n_pos").cast("long"),
                "auc",
            )
        )
    return fitted, reduce(DataFrame.unionByName, parts), oof


def cross_validate(
    spark: SparkSession, source_dir: str, num_trees: int = 300, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Five-fold stratified cross-validated AUC of the logistic and random-forest models, with
    all preparation refitted on each fold's training students."""
    _, auc, _ = cross_validation(_model_inputs(spark, source_dir), True, num_trees, max_depth)
    return auc.orderBy("model", "fold")


def out_of_fold_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's logistic probability from the fold model that did not train on it."""
    _, _, oof = cross_validation(_model_inputs(spark, source_dir), with_forest=False)
    return oof.select(
        "aluno_id", "fold", LABEL, round_half_even(F.col("p"), 3).alias("score")
    )


def score_band(p: F.Column) -> F.Column:
    expr = None
    for upper, label in SCORE_BANDS:
        cond = p <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def segments_of(oof: DataFrame) -> DataFrame:
    banded = oof.withColumn("faixa", score_band(F.col("p")))
    order = F.min("p")
    return (
        banded.groupBy("faixa")
        .agg(
            F.count(F.lit(1)).cast("long").alias("alunos"),
            round_half_even(F.avg(F.col(LABEL).cast("double")), 2).alias("taxa_aprovacao_real"),
            order.alias("_o"),
        )
        .orderBy("_o")
        .drop("_o")
    )


def score_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students and real approval rate per out-of-fold score band (Baixa ≤ 0.33 < Média ≤ 0.66
    < Alta)."""
    _, _, oof = cross_validation(_model_inputs(spark, source_dir), with_forest=False)
    return segments_of(oof)


def histogram_of(scores: DataFrame, value: str, group: str, bins: int = 12) -> DataFrame:
    """Equal-width histogram per group over the group's own range; the last bin includes the
    maximum, and a constant group spans [v − 0.5, v + 0.5]. Every bin is listed."""
    ranges = scores.groupBy(group).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    ranges = ranges.select(
        group,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(b):
        return F.col("_lo") + b * F.col("_step")

    placed = scores.join(ranges, group, "inner")
    b0 = F.least(F.floor((F.col(value) - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1))
    placed = placed.withColumn("_b", b0.cast("int"))
    placed = placed.withColumn(
        "_b", F.when(F.col(value) < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b"))
    ).withColumn(
        "_b",
        F.when(
            (F.col(value) >= edge(F.col("_b") + 1)) & (F.col("_b") != bins - 1), F.col("_b") + 1
        ).otherwise(F.col("_b")),
    )
    counts = placed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, (grid[group] == counts[group]) & (grid["bin"] == counts["_b"]), "left")
    return out.select(
        grid[group].alias(group),
        F.col("bin").cast("int"),
        edge(F.col("bin")).alias("bin_lo"),
        edge(F.col("bin") + 1).alias("bin_hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    ).orderBy(group, "bin")


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve equal-width bins of the rounded out-of-fold score per outcome."""
    _, _, oof = cross_validation(_model_inputs(spark, source_dir), with_forest=False)
    scores = oof.select(LABEL, round_half_even(F.col("p"), 3).alias("score"))
    return histogram_of(scores, "score", LABEL)


def evaluate_propensity_model(
    spark: SparkSession, source_dir: str, num_trees: int = 300, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """The propensity job end to end; one summary row of population and fold AUCs. The per-fold
    AUCs, out-of-fold scores with bands, ranked coefficients and segments are written under the
    shared folder of the run."""
    feats = _model_inputs(spark, source_dir)
    fitted, auc, oof = cross_validation(feats, True, num_trees, max_depth, with_full=True)
    out = job_folder(spark, "propensity", source_dir)
    auc.write.mode("overwrite").parquet(f"{out}/fold_auc")
    oof.withColumn("faixa", score_band(F.col("p"))).write.mode("overwrite").parquet(f"{out}/scores")
    full = fitted[FULL]
    spark.createDataFrame(
        list(zip(full.prep.columns(), [float(w) for w in full.coefficients])),
        "feature string, coefficient double",
    ).write.mode("overwrite").parquet(f"{out}/coefficients")
    segments_of(oof).write.mode("overwrite").parquet(f"{out}/segments")
    aucs = spark.read.parquet(f"{out}/fold_auc")
    per_model = aucs.groupBy().agg(
        F.avg(F.when(F.col("model") == "logistic", F.col("auc"))).alias("auc_logit_mean"),
        F.stddev_pop(F.when(F.col("model") == "logistic", F.col("auc"))).alias("auc_logit_std"),
        F.avg(F.when(F.col("model") == "random_forest", F.col("auc"))).alias("auc_rf_mean"),
        F.stddev_pop(F.when(F.col("model") == "random_forest", F.col("auc"))).alias("auc_rf_std"),
    ).withColumn("_k", F.lit(0))
    population = feats.agg(
        F.count(F.lit(1)).cast("long").alias("n_students"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("n_positive"),
    ).withColumn("_k", F.lit(0))
    return population.join(F.broadcast(per_model), "_k").drop("_k")


# --------------------------------------------------------------------------------------------
# Permutation importance
# --------------------------------------------------------------------------------------------


def _contribution(fitted: FittedModel, feature: str, source: str) -> F.Column:
    """This feature's share of the linear margin, computed from the raw value in column
    ``source``."""
    prep = fitted.prep
    weights = dict(zip(prep.columns(), fitted.coefficients))
    v = F.col(source)
    total = F.lit(0.0)
    if feature in prep.numeric:
        median = prep.medians.get(feature)
        x = v.cast("double")
        x = F.when(~x.isin(float("inf"), float("-inf")), x)
        imputed = x if median is None else F.coalesce(x, F.lit(float(median)))
        total = total + F.lit(weights[feature]) * (imputed - prep.means[feature]) / prep.scales[feature]
        ind = INDICATOR_PREFIX + feature
        if ind in weights:
            total = total + F.lit(weights[ind]) * (x.isNull().cast("double") - prep.means[ind]) / prep.scales[ind]
    else:
        filled = F.coalesce(v.cast("string"), F.lit("Não informado"))
        for level in prep.levels.get(feature, []):
            total = total + F.lit(weights[f"{feature}_{level}"]) * (filled == level).cast("double")
    return total


def permutation_drops(feats: DataFrame, fitted: FittedModel, repeats: int = 30, seed: int = SEED) -> DataFrame:
    """AUC drop of every (feature, repeat): the feature's raw values are permuted uniformly at
    random across students and the margin is rescored by swapping that feature's contribution.
    All pairs are scored in one grouped job."""
    features = NUMERIC + CATEGORICAL
    scored = score_logistic(feats, fitted).withColumn("_margin", linear_margin(fitted))
    base_auc = roc_auc(scored, "p", LABEL).select("auc").first()["auc"]
    cuts = scored.agg(F.percentile_approx("p", [i / 64 for i in range(1, 64)])).first()[0]
    own = F.array(*[_contribution(fitted, f, f) for f in features])
    rows = scored.select(F.monotonically_increasing_id().alias("_row"), "aluno_id", LABEL, "_margin", own.alias("own"))
    # Each repeat lines the students up in a new random order; the one at the same place of a
    # fixed order donates the values of all features. Only ids are lined up for every repeat.
    donors = positions(
        rows.select("own", "_row", F.lit(-1).alias("repeat"), F.xxhash64(F.lit(seed), "aluno_id").alias("_h")),
        ["repeat"],
        "_h",
        ["_row"],
        name="pos",
    ).select("pos", F.col("own").alias("donated"))
    receivers = positions(
        rows.select("_row", "aluno_id", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")).select(
            "_row", "repeat", F.xxhash64(F.lit(seed), "repeat", "aluno_id").alias("_h")
        ),
        ["repeat"],
        "_h",
        ["_row"],
        name="pos",
    ).select("_row", "repeat", "pos")
    swapped = (
        receivers.join(donors, "pos")
        .join(rows.drop("aluno_id"), "_row")
        .select(LABEL, "repeat", "_margin", F.posexplode(F.arrays_zip("own", "donated")).alias("_i", "_f"))
        .select(
            LABEL,
            "repeat",
            "_i",
            (1.0 / (1.0 + F.exp(-(F.col("_margin") - F.col("_f.own") + F.col("_f.donated"))))).alias("_p"),
        )
    )
    auc = roc_auc(swapped, "_p", LABEL, ["_i", "repeat"], cuts=cuts)
    feature = F.get(F.lit(features), F.col("_i")).alias("feature")
    return auc.select(feature, "repeat", (F.lit(base_auc) - F.col("auc")).alias("drop"))


def permutation_importance(spark: SparkSession, source_dir: str, repeats: int = 30) -> DataFrame:
    """Mean and population deviation of the AUC lost when each original feature is shuffled,
    30 times, for the logistic model fitted on all students (scored in sample)."""
    feats = checkpointed(student_features(spark, source_dir))
    prep = full_preparation(feats)
    fitted = fit_logistic_model(feats, prep)
    drops = permutation_drops(feats, fitted, repeats)
    return (
        drops.groupBy(F.col("feature").alias("variavel"))
        .agg(
            round_half_even(F.avg("drop"), 4).alias("queda_auc"),
            round_half_even(F.stddev_pop("drop"), 4).alias("desvio"),
        )
        .orderBy(F.col("queda_auc").desc(), "variavel")
    )


# SQL (DuckDB, raw tables as views in file order) stating the feature table and what derives
# from it.
_FEATURES_SQL = f"""
WITH r AS (SELECT aluno_id, avg(nota) AS nota_sim_media, count(*) AS n_simulados,
                  avg(CASE WHEN status = 'Finalizado' THEN 1.0 ELSE 0.0 END) AS taxa_finalizacao
           FROM (SELECT aluno_id, {R.score('nota')} AS nota,
                        {R.canonical('status_realizacao', D.RESULT_STATUS, D.NOT_INFORMED)} AS status
                 FROM {R.first_per_key('resultados_simulados', 'resultado_id')}) GROUP BY aluno_id),
     p AS (SELECT aluno_id, avg(CASE WHEN status IN ('Presente', 'Atrasado') THEN 1.0 ELSE 0.0 END) AS taxa_presenca,
                  count(*) AS n_presencas
           FROM (SELECT aluno_id, {R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} AS status
                 FROM {R.first_per_key('presencas_aulas', 'presenca_id')}) GROUP BY aluno_id),
     e AS (SELECT aluno_id, count(*) AS n_matriculas, avg({R.score('nota_diagnostico')}) AS nota_diag_media,
                  avg({R.number('bolsa_percentual')}) AS bolsa_media
           FROM {R.first_per_key('matriculas', 'matricula_id')} GROUP BY aluno_id),
     s AS (SELECT aluno_id, {R.canonical('escola_origem', D.SCHOOL_TYPES, D.NOT_INFORMED)} AS escola_origem,
                  {R.canonical('canal_captacao', D.CHANNELS, D.NOT_INFORMED)} AS canal_captacao
           FROM {R.first_per_key('estudantes', 'aluno_id')}),
     a AS (SELECT DISTINCT aluno_id FROM {R.first_per_key('aprovacoes_vestibular', 'aprovacao_id', R.key('chamada') + " <> 'cadastro duplicado'")}),
     ids AS (SELECT aluno_id FROM r UNION SELECT aluno_id FROM p UNION SELECT aluno_id FROM e)
SELECT ids.aluno_id, nota_sim_media, n_simulados, taxa_finalizacao, taxa_presenca, n_presencas, n_matriculas,
       nota_diag_media, bolsa_media, escola_origem, canal_captacao,
       CASE WHEN a.aluno_id IS NOT NULL THEN 1 ELSE 0 END AS aprovado
FROM ids LEFT JOIN r USING (aluno_id) LEFT JOIN p USING (aluno_id) LEFT JOIN e USING (aluno_id)
     LEFT JOIN s USING (aluno_id) LEFT JOIN a USING (aluno_id)
"""

STUDENT_FEATURES_SQL = _FEATURES_SQL

FEATURE_COVERAGE_SQL = f"""
WITH f AS ({_FEATURES_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n_non_null FROM f" for c in NUMERIC + CATEGORICAL
) + """
UNION ALL SELECT 'positives', count(*) FILTER (WHERE aprovado = 1) FROM f
UNION ALL SELECT 'negatives', count(*) FILTER (WHERE aprovado = 0) FROM f
"""

BALANCED_WEIGHTS_SQL = f"""
WITH f AS ({_FEATURES_SQL})
SELECT aluno_id, aprovado, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY aprovado)) AS weight FROM f
"""
