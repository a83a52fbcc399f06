"""Describes of the raw sources and readiness checks of the scoring sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.operators.profiling import describe_columns
from farelens.sources.layouts import FOR_HIRE, TRIP_LAYOUTS
from farelens.sources.tables import read_table

SCORING_TABLES = {"yellow": "yellow_scoring", "green": "green_scoring"}
SCORING_FEATURES = ["trip_distance", "passenger_count"]
_NUMERIC = ("int", "bigint", "double", "float", "smallint", "tinyint")


def describe_source(df: DataFrame, source: str, vintage) -> DataFrame:
    """Describe every int or double column of one source per vintage."""
    columns = [c for c, t in df.dtypes if t in _NUMERIC and c != "vintage"]
    vintage_col = F.col("vintage").cast("int") if vintage is None else F.lit(vintage).cast("int")
    described = describe_columns(df.withColumn("_vintage", vintage_col), ["_vintage"], columns)
    return described.select(F.lit(source).alias("source"), F.col("_vintage").alias("vintage"),
                            "column_name", "n", "mean", "stddev", "min", "max")


def describe_trip_sources(spark: SparkSession, root: str) -> DataFrame:
    """Typed describe of every numeric column of the six trip sources."""
    parts = [describe_source(read_table(spark, root, layout.table), layout.table, layout.vintage)
             for layout in [*TRIP_LAYOUTS, FOR_HIRE]]
    return reduce(lambda a, b: a.unionByName(b), parts)


def describe_scoring_sets(spark: SparkSession, root: str) -> DataFrame:
    """Typed describe of ID, distance and passengers per scoring table and vintage."""
    parts = []
    for table in SCORING_TABLES.values():
        df = read_table(spark, root, table)
        described = describe_columns(df, ["vintage"], ["ID", *SCORING_FEATURES])
        parts.append(described.select(F.lit(table).alias("source"), F.col("vintage").cast("int"),
                                      "column_name", "n", "mean", "stddev", "min", "max"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def scoring_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows that will get a null prediction, and repeated IDs per vintage.

    IDs are counted first; vintages are looked up only for those that repeat.
    """
    parts = []
    for fleet, table in SCORING_TABLES.items():
        df = read_table(spark, root, table)
        volume = df.groupBy("vintage").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~all_present(SCORING_FEATURES)).alias("incomplete"))
        twice = df.groupBy("ID").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
        repeated = (df.select("ID", "vintage").join(twice, "ID", "left_semi").distinct()
                    .groupBy("vintage").agg(F.count(F.lit(1)).alias("repeated_ids")))
        joined = volume.join(repeated, volume["vintage"].eqNullSafe(repeated["vintage"]), "left")
        parts.append(joined.select(F.lit(fleet).alias("fleet"), volume["vintage"].cast("int").alias("vintage"),
                                   "rows", "incomplete",
                                   F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids")))
    return reduce(lambda a, b: a.unionByName(b), parts)
