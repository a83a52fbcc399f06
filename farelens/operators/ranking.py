"""Exact ranks within groups without funnelling a group through one task.

A window ordered over a whole group would run in a single task per group,
and one fleet or vintage can hold a third of all rows. Instead the distinct
values of each group are cut into buckets at approximate quantiles (a
mergeable sketch), each bucket is ranked by its own window, and bucket
offsets come from a small window over bucket totals. The result is exact;
only the balance of the buckets is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values ranked by one window task; groups with more get more buckets.
VALUES_PER_BUCKET = 1_000_000
# Bucket bounds (groups x buckets doubles) up to this many values are broadcast.
MAX_BROADCAST_BOUNDS = 4_000_000


def _key_struct(group_cols: list[str]):
    return F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)


def bucket_count(values: DataFrame, group_cols: list[str], max_values: int | None = None) -> int:
    """Buckets needed so no window ranks more than VALUES_PER_BUCKET values.

    ``max_values`` is a known bound on a group's distinct values (such as its
    row count); without one the distinct values are counted, one extra job.
    """
    if max_values is None:
        max_values = (values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_d"))
                      .agg(F.max("_d")).collect()[0][0]) or 0
    return max(1, -(-int(max_values) // VALUES_PER_BUCKET))


def prefix_sums(values: DataFrame, group_cols: list[str], order_col: str, weight_cols: list[str],
                buckets: int | None = None, max_values: int | None = None) -> DataFrame:
    """For one row per distinct (group, value), add ``<w>_below`` for each
    weight: the sum of that weight over rows of the group with a smaller value.

    ``values`` must hold each (group, value) once and no NaN values.
    ``buckets`` defaults to enough that each window ranks at most about
    VALUES_PER_BUCKET values, judged from ``max_values`` when given.
    """
    if buckets is None:
        buckets = bucket_count(values, group_cols, max_values)
    keyed = values.withColumn("_gk", _key_struct(group_cols))
    if buckets > 1:
        # The bucket bounds are computed once and held as data: a sketch
        # recomputed in each branch of the plan could merge its partial
        # results in another order and place a value in another bucket.
        probs = [i / buckets for i in range(1, buckets)]
        sketch = (keyed.groupBy("_gk")
                  .agg(F.percentile_approx(F.col(order_col), probs, 10000).alias("_bounds")))
        sketched = sketch.collect()
        bounds = values.sparkSession.createDataFrame(sketched, sketch.schema)
        if len(sketched) * buckets <= MAX_BROADCAST_BOUNDS:
            bounds = F.broadcast(bounds)
        below = F.size(F.filter("_bounds", lambda b: b < F.col(order_col)))
        placed = (keyed.join(bounds, "_gk")
                  .withColumn("_bucket", F.coalesce(below, F.lit(0)))
                  .drop("_bounds"))
    else:
        placed = keyed.withColumn("_bucket", F.lit(0))
    totals = placed.groupBy("_gk", "_bucket").agg(*[F.sum(w).alias(f"_{w}_tot") for w in weight_cols])
    before = Window.partitionBy("_gk").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_gk", "_bucket",
        *[F.coalesce(F.sum(f"_{w}_tot").over(before), F.lit(0)).alias(f"_{w}_off") for w in weight_cols])
    inside = (Window.partitionBy("_gk", "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = placed.select(
        "*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"_{w}_in") for w in weight_cols])
    out = ranked.join(offsets, ["_gk", "_bucket"])
    for w in weight_cols:
        out = out.withColumn(f"{w}_below", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    drop = ["_gk", "_bucket"] + [f"_{w}_{s}" for w in weight_cols for s in ("off", "in")]
    return out.drop(*drop)


def exact_quantiles(long_values: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], buckets: int | None = None,
                    max_values: int | None = None) -> DataFrame:
    """Exact quantiles per group, interpolated at position 1 + (n - 1)p.

    ``long_values`` holds one row per observation (nulls and NaN already
    removed). Returns one row per group with a column per entry of
    ``probs`` (name -> p) and ``n``.
    """
    if not group_cols:
        long_values = long_values.withColumn("_all", F.lit(0))
        result = exact_quantiles(long_values, ["_all"], value_col, probs, buckets, max_values)
        return result.drop("_all")
    distinct = long_values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(distinct, group_cols, value_col, ["cnt"], buckets, max_values)
    sizes = (distinct.groupBy(*group_cols).agg(F.sum("cnt").alias("_n"))
             .withColumn("_gk", _key_struct(group_cols)).drop(*group_cols))
    ranked = ranked.withColumn("_gk", _key_struct(group_cols)).join(sizes, "_gk").drop("_gk")
    lo_rank = F.col("cnt_below") + F.lit(1)
    hi_rank = F.col("cnt_below") + F.col("cnt")
    aggs = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("_n") - F.lit(1)).cast("double") * F.lit(p)
        k = F.floor(h)
        for suffix, rank in (("lo", k), ("hi", k + F.lit(1))):
            rank = F.least(rank, F.col("_n"))
            aggs.append(F.max(F.when((lo_rank <= rank) & (rank <= hi_rank), F.col(value_col)))
                        .alias(f"_{name}_{suffix}"))
        aggs.append(F.first(h - k).alias(f"_{name}_frac"))
    picked = ranked.groupBy(*group_cols).agg(F.first("_n").alias("n"), *aggs)
    out = [*[F.col(c) for c in group_cols], F.col("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return picked.select(*out)


def exact_auc(scored: DataFrame, group_cols: list[str], score_col: str, label_col: str,
              buckets: int | None = None, max_values: int | None = None,
              weight_col: str | None = None) -> DataFrame:
    """Area under the ROC curve per group, exactly, ties counting one half.

    ``label_col`` is 1 for positives and 0 for negatives; rows with a null
    score or label are ignored. A row stands for ``weight_col`` equal ones
    where that column is named. Returns group columns, ``n_neg``, ``n_pos``
    and ``auc`` (null when a class is empty).
    """
    data = scored.filter(F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col))
                         & F.col(label_col).isin(0, 1))
    weight = F.col(weight_col) if weight_col else F.lit(1)
    per_score = data.groupBy(*group_cols, score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, weight).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, weight).otherwise(0)).cast("bigint").alias("neg"))
    ranked = prefix_sums(per_score, group_cols, score_col, ["neg"], buckets, max_values)
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    agg = ranked.groupBy(*group_cols).agg(F.sum("neg").alias("n_neg"), F.sum("pos").alias("n_pos"),
                                          F.sum(wins).alias("_wins"))
    denom = F.col("n_neg").cast("double") * F.col("n_pos").cast("double")
    return agg.select(*group_cols, "n_neg", "n_pos",
                      F.when(denom > 0, F.col("_wins") / denom).alias("auc"))
