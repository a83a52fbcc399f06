"""Column selection and row filters used before profiling and fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.predicates import OutlierPreset, all_present, open_range, payment_classes

#: Tasks that the rows of one file split are dealt out to where whole rows are compared.
TASKS_PER_SPLIT = 8


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*columns)


def drop_incomplete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN; other columns don't count.

    Written as plain predicates so the null checks reach the parquet scan.
    """
    return df.filter(all_present(columns))


def filter_open_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep ``low < column < high``."""
    return df.filter(open_range(column, low, high))


def filter_preset(df: DataFrame, preset: OutlierPreset) -> DataFrame:
    """Keep the rows inside one of the study's outlier presets."""
    return df.filter(preset.predicate())


def filter_card_payments(df: DataFrame, column: str, card_code) -> DataFrame:
    """Keep rows whose payment value equals ``card_code`` exactly, in its own type."""
    return df.filter(F.col(column) == F.lit(card_code))


def filter_payment_classes(df: DataFrame, column: str = "payment_type") -> DataFrame:
    """Keep card (1) and cash (2) trips."""
    return df.filter(payment_classes(column))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows of a stored table, in partitions that stay small however large the table is.

    Plain ``distinct`` first gathers all rows of a file split in the memory of one
    task. Here rows are dealt out first, to several tasks for each split.
    """
    # 0.0 equals -0.0 but may be dealt to another task.
    dealt_by = [F.col(f"`{name}`") for name, kind in rows.dtypes if kind not in ("float", "double")]
    return rows.repartition(TASKS_PER_SPLIT * max(1, rows.rdd.getNumPartitions()), *dealt_by).distinct()
