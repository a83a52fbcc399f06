"""Fitted models kept beside a stream, so that a restart goes on with the same coefficients.

A stream's models are one small table of coefficients with a version. The first
start fits and stores version 1. Later starts read the newest version and fit
nothing, whatever has become of the training trips. Asking for a new fit stores the
next version, which scores the rows that arrive from then on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.linear import LinearFit, LinearModels
from farelens.operators.logistic import LogisticFit, LogisticModels

Models = LinearModels | LogisticModels


def stored_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The coefficient table under ``path``: version, vintage and estimates; None before anything is stored."""
    try:
        return spark.read.schema("vintage int, estimates array<double>, version int").parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _with_estimates(empty: Models, estimates: dict[tuple, list | None]) -> Models:
    for key, values in estimates.items():
        if isinstance(empty, LinearModels):
            empty.fits[key] = LinearFit(0, values, [], [], [], values is not None)
        else:
            empty.fits[key] = LogisticFit(0, 0, values)
    return empty


def keep_models(spark: SparkSession, path: str, fit: Callable[[], Models], empty: Models, refit: bool = False) -> Models:
    """The newest models stored under ``path``, fitted and stored first if there are none or ``refit`` asks for it.

    ``empty`` is a model of the same kind without fits. Models are per vintage.
    """
    stored = stored_versions(spark, path)
    newest = stored.agg(F.max("version")).first()[0] if stored is not None else None
    if newest is None or refit:
        newest = (newest or 0) + 1
        rows = [(key[0], each.coefficients() if isinstance(each, LinearFit) else each.estimate) for key, each in fit().fits.items()]
        if not rows:
            return empty  # nothing to learn from yet; the next start tries again
        table = spark.createDataFrame(rows, "vintage int, estimates array<double>")
        table.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={newest}")
        stored = stored_versions(spark, path)
    return _with_estimates(empty, {(r["vintage"],): r["estimates"] for r in stored.where(F.col("version") == newest).collect()})
