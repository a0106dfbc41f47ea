"""Correlation tests expressed as aggregates.

Pearson's r comes from ``covar_samp`` and ``stddev_samp`` with ``try_divide`` (ANSI mode makes
``corr`` fail on a constant column). The two-sided p-value of Student's t needs the regularised
incomplete beta function, which Spark lacks; it is evaluated by a vectorised pandas UDF on the
one-row summary, never on the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(t) or dof <= 0:
        return float("nan")
    return regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised two-sided p-value of Student's t; null in, null out."""
    out = [
        None if (pd.isna(tv) or pd.isna(dv)) else student_t_two_sided(float(tv), float(dv))
        for tv, dv in zip(t, dof)
    ]
    return pd.Series(out, dtype="float64")


def point_biserial_test(df: DataFrame, flag_col: str, value_col: str) -> DataFrame:
    """One row: n, Pearson r of ``flag_col`` (as 1/0) with ``value_col``, its t statistic on
    n − 2 degrees of freedom, and the two-sided p-value. r, t and p are null when n < 3 or a
    variable is constant; t and p are null when |r| = 1."""
    y = F.col(flag_col).cast("double")
    x = F.col(value_col).cast("double")
    rows = df.where(F.col(flag_col).isNotNull() & F.col(value_col).isNotNull())
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(y, x).alias("_cov"),
        F.stddev_samp(y).alias("_sy"),
        F.stddev_samp(x).alias("_sx"),
    )
    r_raw = F.try_divide(F.col("_cov"), F.col("_sy") * F.col("_sx"))
    r = F.when((F.col("n") >= 3) & (F.col("_sy") > 0) & (F.col("_sx") > 0), F.least(F.greatest(r_raw, F.lit(-1.0)), F.lit(1.0)))
    with_r = summary.select(F.col("n").cast("long"), r.alias("r"))
    t = F.when(
        F.abs(F.col("r")) < 1,
        F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))),
    )
    with_t = with_r.withColumn("t", t)
    return with_t.withColumn(
        "p_value", t_test_p_value(F.col("t"), (F.col("n") - 2).cast("double"))
    )
