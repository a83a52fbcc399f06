"""Straight lines that a few absurd rows barely move, by Huber's loss.

Small residuals count by their square and large ones by their size. What counts as
large follows from the median distance to the median, so no bounds are set by hand.
Rows are folded into one per distinct pair of values; each step towards the minimum
is one aggregation of the folded rows of all groups together.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.grouping import key_of, per_group_sql, sql_literal
from farelens.operators.logistic import ConvergenceError
from farelens.operators.ranking import exact_quantiles

#: Makes the median deviation of normally distributed values equal their standard deviation.
NORMAL_SCALE = 1.4826
#: Residuals beyond this many scales count as large.
LARGE_FROM = 1.345


def median_scales(rows: DataFrame, groups: list[str], y: str) -> dict[tuple, tuple[float, float]]:
    """Per group, the median of ``y`` and the scaled median distance to it."""
    half = {"half": 0.5}
    medians = {key_of(r, groups): r["half"] for r in exact_quantiles(rows, groups, y, half).collect()}
    center = F.expr(per_group_sql(groups, {key: sql_literal(m) for key, m in medians.items()}))
    apart = rows.select(*groups, F.abs(F.col(y) - center).alias("apart"))
    spread = {key_of(r, groups): NORMAL_SCALE * r["half"] for r in exact_quantiles(apart, groups, "apart", half).collect()}
    return {key: (m, spread[key]) for key, m in medians.items()}


def _sums(x: str) -> list:
    """Loss, pull and curvature at each row's line: over rows with small residuals, and with all rows weighted by size."""
    n, r, k = F.col("n").cast("double"), F.col("_r"), F.col("_k")
    small = F.abs(r) <= k
    pull = F.when(small, r).otherwise(k * F.signum(r))
    weight = F.when(small, 1.0).otherwise(k / F.abs(r))
    sums = [F.sum(n * F.when(small, r * r / 2).otherwise(k * F.abs(r) - k * k / 2)).alias("loss")]
    for i in range(2):
        sums.append(F.sum(n * pull * F.col(x) ** i).alias(f"pull{i}"))
    for i in range(3):
        sums.append(F.sum(F.when(small, n * F.col(x) ** i).otherwise(0.0)).alias(f"small{i}"))
        sums.append(F.sum(n * weight * F.col(x) ** i).alias(f"all{i}"))
    return sums


def _step(row, kind: str) -> np.ndarray | None:
    a, b, c = (row[f"{kind}{i}"] for i in range(3))
    if a * c - b * b <= 1e-12 * a * c:
        return None
    return np.linalg.solve(np.array([[a, b], [b, c]]), np.array([row["pull0"], row["pull1"]]))


def fit_robust(rows: DataFrame, groups: list[str], x: str, y: str, max_steps: int = 200, tol: float = 1e-11) -> dict[tuple, tuple]:
    """Per group: rows, scale, intercept and slope of the line that minimises Huber's loss.

    Values must be neither null nor NaN. Intercept and slope are None where the
    scale is 0 or several lines do equally well. Full Newton steps are taken while
    they lower the loss, and reweighted steps, which always do, where they don't.
    """
    scales = median_scales(rows, groups, y)
    folded = rows.groupBy(*groups, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)).agg(F.count(F.lit(1)).alias("n"))
    folded = folded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {key_of(r, groups): (r["n"], scales[key_of(r, groups)][1], None, None)
                 for r in folded.groupBy(*groups).agg(F.sum("n").alias("n")).collect()}
        lines = {key: np.array([middle, 0.0]) for key, (middle, scale) in scales.items() if scale > 0}
        best: dict[tuple, tuple] = {}
        for _ in range(max_steps):
            if not lines:
                return found
            line = per_group_sql(groups, {key: f"{sql_literal(float(a))} + {sql_literal(float(b))} * `{x}`" for key, (a, b) in lines.items()})
            large = per_group_sql(groups, {key: sql_literal(LARGE_FROM * scales[key][1]) for key in lines})
            scored = folded.withColumn("_r", F.col(y) - F.expr(line)).withColumn("_k", F.expr(large)).where("_k IS NOT NULL")
            for row in scored.groupBy(*groups).agg(*_sums(x)).collect():
                key = key_of(row, groups)
                line, careful = lines[key], False
                if key in best and row["loss"] > best[key][1]["loss"] * (1 + 1e-13):
                    line, row, careful = *best[key], True  # the full step overshot
                best[key] = line, row
                full = _step(row, "small")
                step = _step(row, "all") if careful or full is None else full
                if step is None or np.abs(step).max() <= tol * (1 + np.abs(line).max()):
                    if step is not None and full is not None:
                        found[key] = (*found[key][:2], *map(float, line + step))
                    lines.pop(key)
                else:
                    lines[key] = line + step
        raise ConvergenceError(f"no robust fit of {sorted(map(str, lines))} within {max_steps} steps")
    finally:
        folded.unpersist()
