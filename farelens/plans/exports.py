"""Writing stacked per-vintage predictions and checking them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.csv import read_csv, write_csv


class ExportCheckError(RuntimeError):
    """The exported rows per vintage differ from the rows that were scored."""


def export_predictions(spark: SparkSession, predictions: DataFrame, scoring: DataFrame,
                       path: str, ddl: str, single_file: bool = False) -> DataFrame:
    """Write headed CSV under ``path`` (replacing it), check rows per vintage
    against the scoring input, and return the exported rows typed by ``ddl``.

    Every task writes headed part files of its own. ``single_file`` asks for one
    file instead, which a single task then writes.
    """
    expected = {r["vintage"]: r["n"] for r in
                scoring.groupBy("vintage").agg(F.count(F.lit(1)).alias("n")).collect()}
    write_csv(predictions, path, single_file=single_file)
    exported = read_csv(spark, path, schema=ddl)
    written = {r["vintage"]: r["n"] for r in
               exported.groupBy("vintage").agg(F.count(F.lit(1)).alias("n")).collect()}
    if written != expected:
        raise ExportCheckError(f"rows per vintage written {written}, scoring input has {expected}")
    return exported
