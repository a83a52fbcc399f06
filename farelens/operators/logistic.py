"""Unregularised logistic regression per group, by Newton's method on Spark.

The training rows are first folded into one weighted row per distinct
(group, features, label): a map-side-combined aggregation that shrinks trip
data by orders of magnitude, because fares, distances and passenger counts
repeat. Each Newton step is then one aggregation over that folded table,
giving every group's log-likelihood, gradient and Hessian at once; the driver
solves a 2x2 or 3x3 system per group. Newton converges quadratically, so a
fit takes about ten small jobs instead of a hundred L-BFGS passes per group,
and all groups share the same jobs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.operators.grouping import key_of, linear_sql, per_group_sql, sql_literal, sql_quote

WEIGHT = "_w"
# Folded rows per partition during the Newton steps: enough work per task to
# outweigh task overheads, few enough that a large folded table stays spread.
ROWS_PER_PARTITION = 500_000
# Mean log-likelihood per row above which the fit is taken as separated.
SEPARATED_LOGLIK = 1e-9


@dataclass
class LogisticFit:
    """One group's fit; ``estimate`` runs over ``['intercept', *features]``."""

    n_negative: int
    n_positive: int
    estimate: list | None
    iterations: int = 0
    distinct_rows: int = 0
    steps: list = field(default_factory=list)
    std_error: list | None = None

    def wald(self) -> tuple[list, list, list]:
        """Standard errors, z values and two-sided normal p-values per term."""
        if self.estimate is None or self.std_error is None:
            none = [None] * (len(self.estimate) if self.estimate else 0)
            return none, none, none
        z = [e / s if s > 0 else None for e, s in zip(self.estimate, self.std_error)]
        p = [math.erfc(abs(v) / math.sqrt(2.0)) if v is not None else None for v in z]
        return self.std_error, z, p

    @property
    def n(self) -> int:
        return self.n_negative + self.n_positive


@dataclass
class LogisticModels:
    """Logistic fits of P(label = 1) on ``features``, one per group."""

    group_cols: list[str]
    label: str
    features: list[str]
    fits: dict[tuple, LogisticFit] = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.features]

    def linear_predictor(self) -> Column:
        """Log-odds under each row's group; null without a fit or a feature."""
        values = {key: linear_sql(fit.estimate, self.features)
                  for key, fit in self.fits.items() if fit.estimate is not None}
        present = " AND ".join(f"({sql_quote(f)} IS NOT NULL AND NOT isnan(CAST({sql_quote(f)} AS DOUBLE)))"
                               for f in self.features)
        return F.expr(f"CASE WHEN {present} THEN {per_group_sql(self.group_cols, values)} END")

    def probability(self) -> Column:
        """P(label = 1) under each row's group."""
        return sigmoid(self.linear_predictor()).cast("double")

    def coefficient_rows(self, with_errors: bool = False) -> list[tuple]:
        rows = []
        for key, fit in self.fits.items():
            se, z, p = fit.wald()
            for i, term in enumerate(self.terms):
                est = None if fit.estimate is None else fit.estimate[i]
                if with_errors:
                    extra = (None, None, None) if fit.estimate is None else (se[i], z[i], p[i])
                    rows.append((*key, term, est, *extra, fit.n))
                else:
                    rows.append((*key, term, est, fit.n))
        return rows

    def coefficients(self, spark: SparkSession, group_types: dict[str, str],
                     with_errors: bool = False) -> DataFrame:
        """One row per (group, term): log-odds estimate and rows used; with
        ``with_errors`` also the Wald standard error, z value and p-value from
        the inverse Fisher information at the maximum."""
        errors = ["std_error double", "z_value double", "p_value double"] if with_errors else []
        ddl = ", ".join([f"{c} {group_types[c]}" for c in self.group_cols]
                        + ["term string", "estimate double", *errors, "n bigint"])
        return spark.createDataFrame(self.coefficient_rows(with_errors), ddl)


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _softplus(eta: Column) -> Column:
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def fold_rows(df: DataFrame, group_cols: list[str], features: list[str], label: str) -> DataFrame:
    """One weighted row per distinct (group, features, label) among complete rows."""
    data = df.filter(all_present(features) & F.col(label).isNotNull())
    return (data.groupBy(*group_cols, *[F.col(f).cast("double").alias(f) for f in features],
                         F.col(label).cast("int").alias(label))
            .agg(F.count(F.lit(1)).alias(WEIGHT)))


@contextmanager
def kept_folded(df: DataFrame, group_cols: list[str], features: list[str], label: str) -> Iterator[DataFrame]:
    """The folded rows of ``df``, cached while the block runs.

    A fit and its in-sample measures can share them, so that the rows
    themselves are read once. Actions on them must end inside the block.
    """
    folded = fold_rows(df, group_cols, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield folded
    finally:
        folded.unpersist()


def _step_aggregates(features: list[str], label: str) -> list[Column]:
    """Class counts, log-likelihood, gradient and Hessian sums at the
    coefficients held in each row's ``_coef`` array."""
    eta = F.col("_coef")[0]
    for i, f in enumerate(features, start=1):
        eta = eta + F.col("_coef")[i] * F.col(f)
    p = sigmoid(eta)
    w = F.col(WEIGHT).cast("double")
    y = F.col(label).cast("double")
    xs = [F.lit(1.0), *[F.col(f) for f in features]]
    aggs = [F.sum(F.when(y == 0, F.col(WEIGHT)).otherwise(0)).alias("neg"),
            F.sum(F.when(y == 1, F.col(WEIGHT)).otherwise(0)).alias("pos"),
            F.count(F.lit(1)).alias("folded"),
            F.sum(w * (y * eta - _softplus(eta))).alias("ll")]
    aggs += [F.sum(w * (y - p) * x).alias(f"g{i}") for i, x in enumerate(xs)]
    for i, j in combinations_with_replacement(range(len(xs)), 2):
        aggs.append(F.sum(w * p * (F.lit(1.0) - p) * xs[i] * xs[j]).alias(f"h{i}_{j}"))
    return aggs


def _coefficient_lookup(state: dict[tuple, dict], group_cols: list[tuple[str, str]]) -> Column:
    """Each row's current coefficients, from a map of group key to array.

    The map is a constant that the optimizer folds into one literal; Spark
    hands such literals to generated code as shared objects, so the compiled
    code of a Newton step is reused by the next one. It is written as one
    SQL expression, a single call to the JVM per step.
    """
    entries = []
    for key, st in state.items():
        fields = ", ".join(f"'{c}', CAST({sql_literal(v)} AS {t})" for v, (c, t) in zip(key, group_cols))
        coefs = ", ".join(sql_literal(float(b)) for b in st["beta"])
        entries.append(f"named_struct({fields}), array({coefs})")
    return F.expr(f"element_at(map({', '.join(entries)}), _gk)")


class ConvergenceError(RuntimeError):
    """The iterations neither reached a maximum nor showed that there is none."""


def fit_logistic(df: DataFrame, group_cols: list[str], label: str, features: list[str],
                 max_iter: int = 100, tol: float = 1e-7) -> LogisticModels:
    """Maximum-likelihood logistic fits of a 0/1 ``label`` per group.

    Rows with a null label or a null or NaN feature are left out. A group's
    estimate is None when the maximum does not exist: a class is empty, the
    features are collinear, or the classes are separated so the iterations
    diverge. A fit still moving after ``max_iter`` steps raises ConvergenceError.
    """
    with kept_folded(df, group_cols, features, label) as folded:
        return fit_folded(folded, group_cols, label, features, max_iter, tol)


def fit_folded(folded: DataFrame, group_cols: list[str], label: str, features: list[str],
               max_iter: int = 100, tol: float = 1e-7) -> LogisticModels:
    """The fits of ``fit_logistic`` from rows that ``kept_folded`` holds."""
    group_cols = list(group_cols)
    k = len(features) + 1
    typed = list(zip(group_cols, [t for _, t in folded.select(*group_cols).dtypes]))
    group_key = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.struct(F.lit(0).alias("_"))
    folded = folded.withColumn("_gk", group_key)
    if not group_cols:
        typed = [("_", "int")]
    models = LogisticModels(group_cols, label, list(features))
    aggs = _step_aggregates(features, label)
    state: dict[tuple, dict] = {}
    for it in range(1, max_iter + 1):
        if it == 1:
            coef = F.array(*[F.lit(0.0) for _ in range(k)])
        elif not state:
            break
        else:
            keyed = {(key if group_cols else (0,)): st for key, st in state.items()}
            coef = _coefficient_lookup(keyed, typed)
        rows = folded.withColumn("_coef", coef).groupBy(*group_cols).agg(*aggs).collect()
        if it == 1:
            # size the cached folded rows' partitions to their count; no shuffle
            total = sum(int(row["folded"]) for row in rows)
            folded = folded.coalesce(max(1, -(-total // ROWS_PER_PARTITION)))
        done = []
        for row in rows:
            key = key_of(row, group_cols)
            if it == 1:
                fit = LogisticFit(int(row["neg"]), int(row["pos"]), None,
                                  distinct_rows=int(row["folded"]))
                models.fits[key] = fit
                if fit.n_negative == 0 or fit.n_positive == 0:
                    continue
                state[key] = {"beta": np.zeros(k), "best": None, "best_ll": -np.inf}
            if key not in state:
                continue
            st = state[key]
            ll = row["ll"]
            if ll is None or not np.isfinite(ll):
                done.append((key, None, it))
                continue
            if ll > -SEPARATED_LOGLIK * models.fits[key].n:
                # every row is fitted with near certainty: the classes are
                # separated and the likelihood has no maximum
                done.append((key, None, it))
                continue
            if ll < st["best_ll"] - 1e-12 * abs(st["best_ll"]):
                # the full step overshot: retreat halfway towards the last good point
                st["beta"] = (st["beta"] + st["best"]) / 2.0
                if np.max(np.abs(st["beta"] - st["best"])) < tol * (1 + np.max(np.abs(st["best"]))):
                    done.append((key, st["best"], it))
                continue
            st["best"], st["best_ll"] = st["beta"].copy(), ll
            grad = np.array([row[f"g{i}"] for i in range(k)], dtype=float)
            hess = np.zeros((k, k))
            for i, j in combinations_with_replacement(range(k), 2):
                hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
            try:
                size = np.sqrt(np.diag(hess))  # features may differ widely in scale
                if not (size > 0).all() or np.linalg.cond(hess / np.outer(size, size)) > 1e14:
                    raise np.linalg.LinAlgError("singular")
                delta = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                done.append((key, None, it))
                continue
            st["beta"] = st["beta"] + delta
            st["hess"] = hess
            st.setdefault("steps", []).append(float(np.max(np.abs(delta))))
            # Newton converges quadratically: once a step is this small, the
            # error left after taking it is of the order of its square.
            if np.max(np.abs(delta)) < tol * (1 + np.max(np.abs(st["beta"]))):
                done.append((key, st["beta"], it))
        for key, beta, it_done in done:
            fit = models.fits[key]
            fit.estimate = None if beta is None else [float(b) for b in beta]
            if beta is not None and "hess" in state[key]:
                # Fisher information at the last Newton point, a step of
                # under tol from the maximum
                fit.std_error = [float(v) for v in np.sqrt(np.diag(np.linalg.inv(state[key]["hess"])))]
            fit.iterations = it_done
            fit.steps = state[key].get("steps", [])
            state.pop(key)
    if state:
        raise ConvergenceError(f"no logistic fit of {sorted(map(str, state))} within {max_iter} steps")
    return models
