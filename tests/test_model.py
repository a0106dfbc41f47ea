"""Propensity model: numeric check of the logistic fit against a Newton solution, and
invariants of folds, out-of-fold scores, segments and histograms."""

import numpy as np
from pyspark.sql import functions as F

from veredas.plans import propensity as P


def test_logistic_fit_matches_newton_optimum(spark, sf01):
    feats = P.checkpointed(P.student_features(spark, sf01))
    prep = P.full_preparation(feats)
    fitted = P.fit_logistic_model(feats, prep)
    design = feats.select(
        P.LABEL, P.balanced_weight(prep, P.LABEL).alias("w"), *prep.expressions()
    ).toPandas()
    y = design[P.LABEL].to_numpy(float)
    s = design["w"].to_numpy(float)
    x = design[prep.columns()].to_numpy(float)
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    penalty = np.ones(xa.shape[1])
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = penalty * beta + xa.T @ (s * (p - y))
        hess = np.diag(penalty) + xa.T @ (xa * (s * p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    p_exact = 1 / (1 + np.exp(-xa @ beta))
    got = P.score_logistic(feats, fitted).select("p").toPandas()["p"].to_numpy()
    assert np.abs(got - p_exact).max() < 1e-4
    assert np.allclose(fitted.coefficients, beta[:-1], rtol=1e-3, atol=1e-4)


def test_folds_are_stratified_and_stable(spark, sf01):
    feats = P.student_features(spark, sf01)
    a = P.with_folds(feats).select("aluno_id", "fold")
    b = P.with_folds(feats.repartition(5)).select("aluno_id", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = P.with_folds(feats).groupBy(P.LABEL, "fold").count().toPandas()
    for _, grp in sizes.groupby(P.LABEL):
        assert grp["count"].max() - grp["count"].min() <= 1 and len(grp) == 5


def test_out_of_fold_scores_cover_everyone_once(spark, sf001):
    feats = P._model_inputs(spark, sf001)
    fitted, auc, oof = P.cross_validation(feats, with_forest=True, num_trees=10)
    n = feats.count()
    assert oof.count() == n and oof.select("aluno_id").distinct().count() == n
    rows = auc.collect()
    assert len(rows) == 10
    for model in ("logistic", "random_forest"):
        per = [r for r in rows if r.model == model]
        assert sum(r.n_rows for r in per) == n
        assert all(r.auc is None or 0 <= r.auc <= 1 for r in per)
    segments = P.segments_of(oof).collect()
    assert sum(r.alunos for r in segments) == n
    hist = P.histogram_of(oof.select(P.LABEL, F.round("p", 3).alias("score")), "score", P.LABEL).collect()
    per_label = oof.groupBy(P.LABEL).count().collect()
    for r in per_label:
        bins = [h for h in hist if h[P.LABEL] == r[P.LABEL]]
        assert len(bins) == 12 and sum(h.n for h in bins) == r["count"]


def test_permutation_drops_are_grouped_per_feature_and_repeat(spark, sf001):
    feats = P._model_inputs(spark, sf001)
    prep = P.full_preparation(feats)
    fitted = P.fit_logistic_model(feats, prep)
    drops = P.permutation_drops(feats, fitted, repeats=3).collect()
    assert len(drops) == 10 * 3
    assert {r.feature for r in drops} == set(P.NUMERIC + P.CATEGORICAL)


def test_both_models_are_validated_on_every_fold(spark, sf001):
    n = P.student_features(spark, sf001).count()
    rows = P.cross_validate(spark, sf001).collect()
    assert [(r.model, r.fold) for r in rows] == [(m, f) for m in ("logistic", "random_forest") for f in range(5)]
    assert sum(r.n_rows for r in rows) == 2 * n


def test_evaluation_sums_up_students_and_both_models(spark, sf001):
    feats = P.student_features(spark, sf001)
    (row,) = P.evaluate_propensity_model(spark, sf001).collect()
    assert (row.n_students, row.n_positive) == (feats.count(), feats.where(f"{P.LABEL} = 1").count())
    assert 0 <= row.auc_logit_mean <= 1 and 0 <= row.auc_rf_mean <= 1
