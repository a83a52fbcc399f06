"""Ordinary least squares per group, from one pass of Spark aggregates.

For each group the fit needs only the means and the sample covariance matrix
of the features and the target. Spark computes those with its numerically
stable central-moment aggregates, partially on every executor and merged per
group, so a fit costs one scan and a shuffle of a few numbers per group no
matter how many rows a group holds. The driver then solves a tiny system per
group and derives the classical standard errors, t values and p-values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.operators.grouping import key_of, linear_sql, per_group_sql, sql_quote
from farelens.operators.tdist import t_two_sided_p

_SINGULAR = 1e-12


@dataclass
class LinearFit:
    """One group's fit. Lists run over ``['intercept', *features]``."""

    n: int
    estimate: list
    std_error: list
    t_value: list
    p_value: list
    unique: bool

    def coefficients(self) -> list | None:
        return self.estimate if self.unique else None


@dataclass
class LinearModels:
    """Least-squares fits of ``target ~ features``, one per group."""

    group_cols: list[str]
    target: str
    features: list[str]
    fits: dict[tuple, LinearFit] = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.features]

    def prediction(self) -> Column:
        """``b0 + sum(b_i * x_i)`` under each row's group; null when a feature is
        null or NaN, or when the group has no unique fit."""
        values = {key: linear_sql(fit.coefficients(), self.features)
                  for key, fit in self.fits.items() if fit.coefficients() is not None}
        present = " AND ".join(f"({sql_quote(f)} IS NOT NULL AND NOT isnan(CAST({sql_quote(f)} AS DOUBLE)))"
                               for f in self.features)
        return F.expr(f"CAST(CASE WHEN {present} THEN {per_group_sql(self.group_cols, values)} END AS DOUBLE)")

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for key, fit in self.fits.items():
            for i, term in enumerate(self.terms):
                rows.append((*key, term, fit.estimate[i], fit.std_error[i], fit.t_value[i],
                             fit.p_value[i], fit.n))
        return rows

    def coefficients(self, spark: SparkSession, group_types: dict[str, str]) -> DataFrame:
        """One row per (group, term): estimate, std_error, t_value, p_value, n."""
        ddl = ", ".join([f"{c} {group_types[c]}" for c in self.group_cols]
                        + ["term string", "estimate double", "std_error double",
                           "t_value double", "p_value double", "n bigint"])
        return spark.createDataFrame(self.coefficient_rows(), ddl)


def moment_aggregates(target: str, features: list[str], prefix: str = "",
                      where: Column | None = None) -> list[Column]:
    """Aggregates a least-squares fit needs: count, means and covariances.

    ``where`` restricts the aggregates to matching rows, so several fits on
    different subsets of one scan share a single aggregation.
    """
    names = [*features, target]

    def val(name):
        col = F.col(name).cast("double")
        return col if where is None else F.when(where, col)

    aggs = [F.count(F.lit(1) if where is None else F.when(where, F.lit(1))).alias(f"{prefix}n")]
    aggs += [F.avg(val(c)).alias(f"{prefix}mean_{c}") for c in names]
    for a, b in combinations_with_replacement(names, 2):
        aggs.append(F.covar_samp(val(a), val(b)).alias(f"{prefix}cov_{a}__{b}"))
    return aggs


def solve_from_moments(row, target: str, features: list[str], prefix: str = "") -> LinearFit:
    """Solve the normal equations of one group from its aggregated moments."""
    k = len(features)
    n = int(row[f"{prefix}n"] or 0)
    none = [None] * (k + 1)

    def cov(a, b):
        key = f"{prefix}cov_{a}__{b}"
        if key not in row.asDict():
            key = f"{prefix}cov_{b}__{a}"
        return row[key]

    if n < k + 1:
        return LinearFit(n, none, none, none, none, False)
    cxx = np.array([[cov(a, b) for b in features] for a in features], dtype=float)
    cxy = np.array([cov(a, target) for a in features], dtype=float)
    syy = cov(target, target)
    if np.isnan(cxx).any() or np.isnan(cxy).any() or syy is None:
        return LinearFit(n, none, none, none, none, False)
    scale = np.sqrt(np.diag(cxx))
    if (scale <= 0).any():
        return LinearFit(n, none, none, none, none, False)
    corr = cxx / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < _SINGULAR:
        return LinearFit(n, none, none, none, none, False)
    xbar = np.array([row[f"{prefix}mean_{c}"] for c in features], dtype=float)
    ybar = float(row[f"{prefix}mean_{target}"])
    beta = np.linalg.solve(cxx, cxy)
    b0 = ybar - float(beta @ xbar)
    estimate = [b0, *[float(b) for b in beta]]
    dof = n - k - 1
    if dof <= 0:
        return LinearFit(n, estimate, none, none, none, True)
    rss = max((n - 1) * (float(syy) - float(beta @ cxy)), 0.0)
    sigma2 = rss / dof
    inv = np.linalg.inv(cxx) / (n - 1)
    var_b = sigma2 * np.diag(inv)
    var_b0 = sigma2 * (1.0 / n + float(xbar @ inv @ xbar))
    std_error = [float(np.sqrt(var_b0)), *[float(np.sqrt(v)) for v in var_b]]
    t_value = [e / s if s > 0 else None for e, s in zip(estimate, std_error)]
    p_value = [t_two_sided_p(t, dof) for t in t_value]
    return LinearFit(n, estimate, std_error, t_value, p_value, True)


def fit_linear(df: DataFrame, group_cols: list[str], target: str, features: list[str]) -> LinearModels:
    """Fit ``target ~ features`` with an intercept per group by least squares.

    Rows with the target or a feature null or NaN are left out. One Spark job.
    """
    data = df.filter(all_present([target, *features]))
    rows = data.groupBy(*group_cols).agg(*moment_aggregates(target, features)).collect()
    models = LinearModels(list(group_cols), target, list(features))
    for row in rows:
        models.fits[key_of(row, group_cols)] = solve_from_moments(row, target, features)
    return models
