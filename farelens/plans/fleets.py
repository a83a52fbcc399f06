"""The study's view of the trip tables: one row per trip of each fleet."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.sources.layouts import COMMON_TYPES, FLEET_TABLES, STUDY_COLUMNS
from farelens.sources.tables import read_table

FLEET_TYPES = {**COMMON_TYPES, "payment_type": "int"}


def every_fleet(result: DataFrame, others: dict[str, list[str]] | None = None, zero: tuple[str, ...] = (),
                fixed: dict[str, object] | None = None) -> DataFrame:
    """``result`` with a row for each fleet and combination of the values in ``others``.

    A fleet without usable trips leaves no group to aggregate; its rows hold 0
    in the ``zero`` columns, the given values in ``fixed`` ones and nulls elsewhere.
    """
    keys = ["fleet", *(others or {})]
    rows = list(product(FLEET_TABLES, *(others or {}).values()))
    wanted = result.sparkSession.createDataFrame(rows, ", ".join(f"{k} string" for k in keys))
    filled = {c: F.lit(0) for c in zero} | {c: F.lit(v) for c, v in (fixed or {}).items()}
    kinds = dict(result.dtypes)
    return wanted.join(result, keys, "left").select(
        *[F.coalesce(c, filled[c].cast(kinds[c])).alias(c) if c in filled else F.col(c) for c in result.columns])


def fleet_trips(spark: SparkSession, root: str, columns: list[str] | None = None,
                complete: bool = False, extra: list[str] | None = None) -> DataFrame:
    """``fleet`` plus the study columns of both fleets' current trip tables.

    With ``complete`` only trips whose six study columns are all neither
    null nor NaN are kept, as the study's cleaning step does; the null checks
    are pushed into the parquet scan.
    """
    columns = STUDY_COLUMNS if columns is None else columns
    parts = []
    for fleet, table in FLEET_TABLES.items():
        df = read_table(spark, root, table)
        if complete:
            df = df.filter(all_present(STUDY_COLUMNS))
        cols = [F.lit(fleet).alias("fleet")]
        cols += [F.col(c).cast(FLEET_TYPES[c]).alias(c) if c in FLEET_TYPES else F.col(c)
                 for c in [*(extra or []), *columns]]
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)
