"""Regressions of several training sets are fitted together, in few passes."""

import numpy as np
from veredas.plans import propensity as P


def test_students_with_one_outcome_get_it_for_certain(spark):
    names = ", ".join(["aluno_id string", *[f"{c} double" for c in P.NUMERIC], *[f"{c} string" for c in P.CATEGORICAL], "aprovado int"])
    students = spark.createDataFrame([(f"s{i}", *[float(i + f) for f in range(8)], "x", "y", 0) for i in range(6)], names)
    model = P.fit_logistic_model(students, P.full_preparation(students))
    assert {r.p for r in P.score_logistic(students, model).collect()} == {0.0}


def test_fold_models_and_the_full_model_share_their_passes(spark, monkeypatch):
    names = ", ".join(["aluno_id string", *[f"{c} double" for c in P.NUMERIC], *[f"{c} string" for c in P.CATEGORICAL], "aprovado int", "fold int"])
    # Made-up students.
    rows = [(f"s{i}", *[float(i * (f + 3) % 11) for f in range(8)], "x", "yz"[i % 2], i // 5 % 2, i % 5) for i in range(60)]
    students = spark.createDataFrame(rows, names).coalesce(2).checkpoint()
    preps = {s: P.full_preparation(students) for s in (0, P.FULL)}
    calls = []
    fit = P.fit_regressions
    monkeypatch.setattr(P, "fit_regressions", lambda *args: calls.append(args) or fit(*args))
    together = P.fit_logistic_models(students, preps)
    assert len(calls) == 1
    alone = {0: P.fit_logistic_model(students.where("fold <> 0"), preps[0]), P.FULL: P.fit_logistic_model(students, preps[P.FULL])}
    for s, model in alone.items():
        assert np.allclose(together[s].coefficients + [together[s].intercept], model.coefficients + [model.intercept], atol=1e-6)
