"""Order statistics computed without gathering a group into one task.

Exact medians, quartiles, ranks and ROC AUC all need running sums in value order. A plain
window ``partitionBy(group).orderBy(value)`` sends a whole group to one task, so a hot group
(one outcome class, one placeholder account) would hold most of the data in one place. Instead:

1. per group, approximate quantiles of the ordering value split it into ``buckets`` ranges of
   similar size (a bounded sketch per group);
2. a window partitioned by (group, bucket) gives running sums inside each range;
3. per-bucket totals (at most ``buckets`` rows per group) give each range its offset.

The result is exact: the sketch only decides where ranges are cut, never a value. Inputs are
reused by several branches of one plan; Spark reuses their exchange, so the source is scanned
once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _group_join(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner equi-join on the group columns (null keys match each other) and ``extra_keys``.

    ``right`` holds per-group summaries. Without group columns it is a single row, a proven
    size bound, and is broadcast; with groups the join strategy is left to AQE."""
    if not group_cols:
        keys = list(extra_keys) or ["_one_group"]
        if not extra_keys:
            left, right = left.withColumn("_one_group", F.lit(0)), right.withColumn(
                "_one_group", F.lit(0)
            )
        return left.join(F.broadcast(right), keys, "inner").drop("_one_group")
    renamed = right.select(
        *[F.col(g).alias(f"_r_{g}") for g in group_cols],
        *[c for c in right.columns if c not in group_cols],
    )
    conds = [left[g].eqNullSafe(renamed[f"_r_{g}"]) for g in group_cols]
    conds += [left[k] == renamed[k] for k in extra_keys]
    joined = left.join(renamed, reduce(lambda a, b: a & b, conds), "inner")
    for k in extra_keys:
        joined = joined.drop(renamed[k])
    return joined.drop(*[f"_r_{g}" for g in group_cols])


def _bucket_by_search(df: DataFrame, bounds: str, value: str, buckets: int) -> DataFrame:
    """Adds ``_bucket``: how many of the sorted ``bounds`` (``buckets − 1`` values) lie strictly
    below ``value``, by binary search. Each step is its own projection of code-generated
    expressions, so the work per row is logarithmic and the plan stays small."""
    steps = []
    step = 1
    while step < buckets:
        steps.append(step)
        step *= 2
    out = df.withColumn("_bucket", F.lit(0))
    for step in reversed(steps):
        probe = F.col("_bucket") + step - 1
        below = (probe < F.size(F.col(bounds))) & (F.get(F.col(bounds), probe) < F.col(value))
        out = out.withColumn("_bucket", F.when(below, F.col("_bucket") + step).otherwise(F.col("_bucket")))
    return out.drop(bounds)


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``_before_<c>`` for each ``c`` in ``sum_cols``: the sum of ``c`` over the rows of the
    same group that come strictly before this row in (``order_col``, ``tiebreak_cols``) order.
    ``order_col`` must be numeric and not null."""
    g = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*g).agg(
        F.percentile_approx(F.col(order_col), probs, 10 * buckets).alias("_bounds")
    )
    bucketed = _bucket_by_search(_group_join(df, bounds, g), "_bounds", order_col, buckets)
    inner = Window.partitionBy(*g, "_bucket").orderBy(
        F.col(order_col), *[F.col(t) for t in tiebreak_cols]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        bucketed = bucketed.withColumn(f"_in_{c}", F.sum(F.col(c)).over(inner) - F.col(c))
    totals = bucketed.groupBy(*g, "_bucket").agg(
        *[F.sum(F.col(c)).alias(f"_tot_{c}") for c in sum_cols]
    )
    outer = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.select(
        *g,
        "_bucket",
        *[
            (F.sum(F.col(f"_tot_{c}")).over(outer) - F.col(f"_tot_{c}")).alias(f"_off_{c}")
            for c in sum_cols
        ],
    )
    out = _group_join(bucketed, offsets, g, ["_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"_before_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_bucket", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_cols: Sequence[str] = (),
    name: str = "position",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its group in
    (``order_col``, ``tiebreak_cols``) order. Rows must be unique in that order."""
    out = prefix_sums(
        df.withColumn("_one", F.lit(1).cast("long")),
        group_cols,
        order_col,
        ["_one"],
        tiebreak_cols,
        buckets,
    )
    return out.withColumnRenamed("_before__one", name).drop("_one")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    buckets: int = DEFAULT_BUCKETS,
    count_name: str | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (position
    ``p·(n−1)``) of the non-null ``value_col`` per group. Returns the group columns, one column
    per entry of ``probs`` and, with ``count_name``, the number of values."""
    g = list(group_cols)
    values = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranked = prefix_sums(values, g, value_col, ["_w"], buckets=buckets)
    n_per_group = values.groupBy(*g).agg(F.sum("_w").alias("_n"))
    ranked = _group_join(ranked, n_per_group, g)

    def at_rank(k: Column) -> Column:
        hit = (F.col("_before__w") <= k) & (k < F.col("_before__w") + F.col("_w"))
        return F.max(F.when(hit, F.col(value_col)))

    aggs = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        aggs.append(at_rank(F.floor(pos)).alias(f"_lo_{name}"))
        aggs.append(at_rank(F.ceil(pos)).alias(f"_hi_{name}"))
    aggs.append(F.first("_n").alias("_n"))
    picked = ranked.groupBy(*g).agg(*aggs)
    cols = [F.col(c) for c in g]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return picked.select(*cols)


def roc_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Area under the ROC curve per group, ties counting half: the share of (positive,
    negative) pairs in which the positive scores higher. Rows with a null score are left out.
    Returns the group columns, ``n_pos``, ``n_neg`` and ``auc`` (null without both classes).

    For many groups of scores that hardly repeat, give sorted ``cuts`` that split them about evenly.
    Every score then crosses the network once. The result is the same for any cuts."""
    g = list(group_cols)
    label = F.col(label_col).cast("int")
    scores = df.where(F.col(score_col).isNotNull())
    near = []
    if cuts is not None:
        near = ["_range"]
        placed = scores.withColumn("_bounds", F.lit(list(cuts)).cast("array<double>"))
        placed = _bucket_by_search(placed, "_bounds", score_col, len(cuts) + 1).withColumnRenamed("_bucket", "_range")
        scores = placed.select(*g, "_range", score_col, label_col).repartition(*g, "_range")
    per_score = scores.groupBy(*g, *near, score_col).agg(
        F.sum(F.when(label == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(label == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    if cuts is None:
        ranked = prefix_sums(per_score, g, score_col, ["_neg"], buckets=buckets)
    else:
        inside = Window.partitionBy(*g, "_range").orderBy(score_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = per_score.withColumn("_before__neg", F.sum("_neg").over(inside) - F.col("_neg"))
    wins = F.col("_pos").cast("double") * F.col("_before__neg") + 0.5 * F.col("_pos") * F.col(
        "_neg"
    )
    out = ranked.groupBy(*g, *near).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    if cuts is not None:
        # Positives also win against the negatives of all lower ranges.
        lower = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("n_neg").over(lower), F.lit(0))
        out = out.withColumn("_wins", F.col("_wins") + F.col("n_pos").cast("double") * below)
        out = out.groupBy(*g).agg(*[F.sum(c).alias(c) for c in ("n_pos", "n_neg", "_wins")])
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return out.select(
        *g,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
    )
