"""What a table adds to a least-squares fit, stored apart from its rows.

A fit over many files needs only each file's count, means and covariances. They
are kept as one small table with a part for each file. Parts are merged when the
fit is wanted, so that a new file costs one pass over that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.operators.linear import LinearFit, moment_aggregates, solve_from_moments


def store_moments(rows: DataFrame, target: str, features: list[str], path: str, part: str) -> None:
    """Store what ``rows`` add to a fit of ``target`` on ``features`` as one part of the table under ``path``.

    A part that is stored again is replaced; other parts aren't touched. Incomplete rows don't count.
    """
    moments = rows.where(all_present([target, *features])).agg(*moment_aggregates(target, features)).withColumn("part", F.lit(part))
    moments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def merge_moments(first: dict, second: dict, names: list[str]) -> dict:
    """Moments of two tables together, from the moments of each."""
    if not first["n"] or not second["n"]:
        return first if first["n"] else second
    n = first["n"] + second["n"]
    shift = {c: second[f"mean_{c}"] - first[f"mean_{c}"] for c in names}
    merged = {"n": n} | {f"mean_{c}": first[f"mean_{c}"] + shift[c] * second["n"] / n for c in names}
    for key in (k for k in first if k.startswith("cov_")):
        a, b = key.removeprefix("cov_").split("__")
        within = sum((m[key] or 0.0) * (m["n"] - 1) for m in (first, second))
        merged[key] = (within + shift[a] * shift[b] * first["n"] * second["n"] / n) / (n - 1)
    return merged


def fit_parts(spark: SparkSession, target: str, features: list[str], path: str, parts: list[str]) -> list[tuple[LinearFit, float | None]]:
    """After each of ``parts``, the fit over it and all before it, and its root mean squared error on their rows."""
    stored = {row["part"]: row.asDict() for row in spark.read.parquet(path).withColumn("part", F.col("part").cast("string")).collect()}
    total, found = {"n": 0}, []
    for part in parts:
        total = merge_moments(total, stored[part], [*features, target])
        fit = solve_from_moments(Row(**total), target, features)
        error = None
        if fit.coefficients():
            known = lambda a, b: total.get(f"cov_{a}__{b}", total.get(f"cov_{b}__{a}"))
            explained = sum(slope * known(f, target) for f, slope in zip(features, fit.estimate[1:]))
            error = (max(known(target, target) - explained, 0.0) * (total["n"] - 1) / total["n"]) ** 0.5
        found.append((fit, error))
    return found
