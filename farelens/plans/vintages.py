"""Jobs across the yearly layouts: harmonising, code audits and drift profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import payment_classes, valid_value
from farelens.operators.profiling import level_counts
from farelens.session import job_path
from farelens.sources.layouts import (GREEN_2015, GREEN_CURRENT, GREEN_LAYOUTS, TRIP_LAYOUTS,
                                      YELLOW_2009, YELLOW_2011, YELLOW_CURRENT, YELLOW_LAYOUTS,
                                      harmonize, month_start_column, read_layout)

MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
TIP_MODEL_COLUMNS = ["tip_amount", "trip_distance", "passenger_count"]


def _write_by_vintage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write one table partitioned by vintage and read it back in ``df``'s column order."""
    df.write.mode("overwrite").partitionBy("vintage").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def yellow_rows(spark: SparkSession, root: str) -> DataFrame:
    """All yellow vintages on one schema with the raw payment text and card flag."""
    return harmonize(spark, root, YELLOW_LAYOUTS, columns=MEASURES, with_payment_code=True,
                     with_card_flag=True)


def green_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """All green vintages on one schema; payment types are integers in every layout."""
    return harmonize(spark, root, GREEN_LAYOUTS, columns=columns or [*MEASURES, "payment_type"])


def harmonize_yellow_vintages(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The four yellow vintages as one table partitioned by vintage."""
    path = output or job_path(spark, "harmonize_yellow_vintages", root)
    return _write_by_vintage(spark, yellow_rows(spark, root), path)


def harmonize_green_vintages(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The 2015 and later green layouts as one table partitioned by vintage."""
    path = output or job_path(spark, "harmonize_green_vintages", root)
    return _write_by_vintage(spark, green_rows(spark, root), path)


def yellow_card_trips(spark: SparkSession, root: str) -> DataFrame:
    """Card trips of every yellow vintage: the tip model's training rows, nulls kept."""
    df = harmonize(spark, root, YELLOW_LAYOUTS, columns=TIP_MODEL_COLUMNS, with_card_flag=True)
    return df.filter(F.col("is_card")).drop("is_card")


def green_payment_class_rows(spark: SparkSession, root: str) -> DataFrame:
    """Card and cash trips of every green vintage, labelled 0 (card) or 1 (cash)."""
    df = green_rows(spark, root, ["trip_distance", "passenger_count", "payment_type"])
    return (df.filter(payment_classes())
            .withColumn("label", (F.col("payment_type") == 2).cast("int")))


def raw_payment_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw payment spelling in the 2009 and 2011 yellow files."""
    df = harmonize(spark, root, [YELLOW_2009, YELLOW_2011], columns=[], with_payment_code=True,
                   with_card_flag=True)
    return (df.groupBy("vintage", "payment_code")
            .agg(F.count(F.lit(1)).alias("n"), F.first("is_card").alias("is_card")))


def vintage_drift_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, missing passengers, mean distance and tip, card share and late
    rows per fleet and vintage across every yearly layout."""
    parts = []
    for layout in TRIP_LAYOUTS:
        df = read_layout(spark, root, layout, columns=["passenger_count", "trip_distance", "tip_amount"],
                         with_card_flag=True, with_pickup=True, with_fleet=True)
        df = df.withColumn("_month_start", month_start_column(layout))
        parts.append(df.groupBy("fleet", "vintage").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
            F.avg(valid_value("trip_distance")).alias("mean_distance"),
            F.avg(valid_value("tip_amount")).alias("mean_tip"),
            (F.count_if(F.col("is_card")) / F.count(F.lit(1))).alias("card_share"),
            F.count_if(F.col("pickup") < F.col("_month_start")).alias("late_rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def payment_type_rows(spark: SparkSession, root: str) -> DataFrame:
    """(fleet, vintage, payment_type) of every green and current yellow trip."""
    layouts = [GREEN_2015, GREEN_CURRENT, YELLOW_CURRENT]
    parts = [read_layout(spark, root, layout, columns=["payment_type"], with_fleet=True)
             for layout in layouts]
    return reduce(lambda a, b: a.unionByName(b), parts)


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per payment type (null its own level) and share per fleet and vintage."""
    return level_counts(payment_type_rows(spark, root), ["fleet", "vintage"], "payment_type").select(
        "fleet", "vintage", "payment_type", "n", "share")


def card_tip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips, tipped trips, mean tip and mean tip-to-fare ratio per fleet,
    vintage and payment class ('card', 'other', 'missing'), over every yearly
    layout with each vintage's own card code.

    Tips are recorded for card trips and are mostly zero otherwise, which is
    why the tip model trains on card trips only; this profile shows it.
    """
    df = harmonize(spark, root, TRIP_LAYOUTS, columns=["fare_amount", "tip_amount"],
                   with_card_flag=True, with_fleet=True)
    payment_class = (F.when(F.col("is_card"), "card").when(~F.col("is_card"), "other")
                     .otherwise("missing"))
    tip = valid_value("tip_amount")
    fare = valid_value("fare_amount")
    rate = F.when(fare > 0, tip / fare)
    return (df.groupBy("fleet", "vintage", payment_class.alias("payment_class"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(tip > 0).alias("tipped"),
                 F.avg(tip).alias("mean_tip"), F.avg(rate).alias("mean_tip_rate")))
