"""Where and when rides are wanted: forecasts, travel times, cars needed at once and rides worth sharing.

Every job works on whole tables in UTC, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.recode import provider_name
from farelens.operators.cleaning import distinct_rows
from farelens.operators.ranking import exact_quantiles
from farelens.plans.for_hire import FOR_HIRE_TABLE
from farelens.sources.layouts import GREEN_CURRENT, TRIP_LAYOUTS, YELLOW_CURRENT
from farelens.sources.tables import read_table

HOUR, WEEK_HOURS = 3600, 168
HOUR_MICROS, DAY_MICROS = 3_600_000_000, 86_400_000_000
#: Zones that stand for an unknown place.
UNKNOWN_ZONES = [264, 265]
FORECAST_WEEK = dt.date(2019, 6, 24)
HISTORY_WEEKS = 3


def zone_demand_forecast(spark: SparkSession, root: str, week: dt.date = FORECAST_WEEK) -> DataFrame:
    """Rides forecast for every pickup zone and hour of a week, beside the rides that came.

    The forecast is the mean of the same hour in the three weeks before. Every zone
    with a ride in the four weeks has a row for each hour of the week.
    """
    start = int(dt.datetime(week.year, week.month, week.day, tzinfo=dt.timezone.utc).timestamp())
    first, end = (F.timestamp_seconds(F.lit(start + weeks * WEEK_HOURS * HOUR)) for weeks in (-HISTORY_WEEKS, 1))
    rides = read_table(spark, root, FOR_HIRE_TABLE).where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < end))
    hours = F.floor((F.unix_micros("pickup_datetime") - start * 1_000_000) / (HOUR * 1_000_000))
    counts = rides.groupBy("PULocationID", F.pmod(hours, F.lit(WEEK_HOURS)).alias("slot")).agg(
        (F.count_if(hours < 0) / HISTORY_WEEKS).alias("forecast"), F.count_if(hours >= 0).alias("rides"))
    every_hour = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WEEK_HOURS - 1).cast("bigint")))
    grid = counts.select("PULocationID").distinct().select("PULocationID", every_hour.alias("slot"))
    filled = grid.join(counts, ["PULocationID", "slot"], "left")
    return filled.select("PULocationID", F.timestamp_seconds(F.lit(start) + F.col("slot") * HOUR).alias("hour"),
                         F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("rides", F.lit(0)).alias("rides"))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90% quantile of ride minutes between each pair of zones, over all taxi and for-hire rides."""
    tables = [(FOR_HIRE_TABLE, "pickup_datetime", "dropoff_datetime")]
    tables += [(layout.table, layout.source("pickup_datetime"), layout.source("dropoff_datetime")) for layout in (YELLOW_CURRENT, GREEN_CURRENT)]
    zones = ["PULocationID", "DOLocationID"]
    parts = [read_table(spark, root, table).select(*zones, (F.unix_micros(dropoff) - F.unix_micros(pickup)).alias("micros"))
             for table, pickup, dropoff in tables]
    rides = reduce(DataFrame.unionByName, parts).where("micros > 0")
    found = exact_quantiles(rides, zones, "micros", {"median": 0.5, "p90": 0.9})
    return found.select(*zones, "n", *[(F.col(c) / 60_000_000).alias(f"{c}_minutes") for c in ("median", "p90")])


def _spans(spark: SparkSession, root: str) -> DataFrame:
    """Fleet, pickup and dropoff in microseconds of every trip that takes time; repeated rows are one trip."""
    tables = [(layout.table, layout.fleet, layout.source("pickup_datetime"), layout.source("dropoff_datetime")) for layout in TRIP_LAYOUTS]
    tables.append((FOR_HIRE_TABLE, "for_hire", "pickup_datetime", "dropoff_datetime"))
    parts = []
    for table, fleet, pickup, dropoff in tables:
        trips = distinct_rows(read_table(spark, root, table).where(F.col(dropoff) > F.col(pickup)))
        parts.append(trips.select(F.lit(fleet).alias("fleet"), F.unix_micros(pickup).alias("begin"), F.unix_micros(dropoff).alias("end")))
    return reduce(DataFrame.unionByName, parts)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet and UTC day, the most trips under way at one moment and the first such moment.

    The number under way changes by one where a trip begins or ends. Changes are
    added up per moment first and then summed over time within each hour, onto what
    the hours before left, so that no fleet or day passes through one task.
    """
    trips = _spans(spark, root)
    day = lambda at: F.floor(at / DAY_MICROS)
    # A trip that runs on past midnight is under way at the beginning of each further day.
    nights = trips.select("fleet", day(F.col("begin")).alias("first"), F.floor((F.col("end") - 1) / DAY_MICROS).alias("last")).where("last > first").distinct()
    nights = nights.select("fleet", F.explode(F.transform(F.sequence(F.col("first") + 1, F.col("last")), lambda d: d * DAY_MICROS)).alias("at"), F.lit(0).cast("long").alias("change"))
    turns = F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(by).cast("long").alias("change")) for c, by in (("begin", 1), ("end", -1))]))
    changes = trips.select("fleet", turns).unionByName(nights).groupBy("fleet", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    under_way = F.sum("change").over(Window.partitionBy("fleet", "hour").orderBy("at"))
    hours = changes.withColumn("more", under_way).groupBy("fleet", "hour").agg(
        F.sum("change").alias("change"), F.max(F.struct("more", (-F.col("at")).alias("before"))).alias("top"))
    earlier = Window.partitionBy("fleet").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("fleet", "top.before", (F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("top.more")).alias("peak")).where("peak > 0")
    peaks = hours.groupBy("fleet", day(-F.col("before")).alias("day")).agg(F.max(F.struct("peak", "before")).alias("top"))
    return peaks.select("fleet", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "top.peak", F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


def shared_ride_potential(spark: SparkSession, root: str, minutes: float = 5) -> DataFrame:
    """Per for-hire provider and pickup zone, the most rides that pairing could have saved.

    Two rides can pair if they go from the same zone to the same zone with the same
    provider and begin at most ``minutes`` apart. In an unbroken run of such rides
    every second one is saved, so only the runs' lengths matter. Runs are found day by
    day and joined where they go on past midnight, so that no busy route needs one task.
    """
    rides = distinct_rows(read_table(spark, root, FOR_HIRE_TABLE)).select(
        provider_name().alias("provider"), "PULocationID", "DOLocationID", F.unix_micros("pickup_datetime").alias("at"), "SR_Flag")
    totals = rides.groupBy("provider", "PULocationID").agg(F.count(F.lit(1)).alias("rides"), F.count_if(F.col("SR_Flag") == 1).alias("requested"))

    route, most = ["provider", "PULocationID", "DOLocationID"], round(minutes * 60_000_000)
    runs = rides.where(~F.col("PULocationID").isin(UNKNOWN_ZONES) & ~F.col("DOLocationID").isin(UNKNOWN_ZONES))
    runs = runs.select(*route, F.col("at").alias("begin"), F.col("at").alias("end"), F.lit(1).cast("long").alias("length"))
    for bucket in ([F.floor(F.col("begin") / DAY_MICROS)], []):
        along = Window.partitionBy(*route, *bucket).orderBy("begin", "end")
        apart = F.coalesce(F.col("begin") - F.lag("end").over(along) > most, F.lit(True))
        numbered = runs.withColumn("new", apart.cast("int")).withColumn("run", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        runs = numbered.groupBy(*route, *[b.alias("bucket") for b in bucket], "run").agg(
            F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("length").alias("length"))
    pairs = runs.groupBy("provider", "PULocationID").agg(F.sum(F.floor(F.col("length") / 2)).alias("pairs"))
    same = totals["provider"].eqNullSafe(pairs["provider"]) & (totals["PULocationID"] == pairs["PULocationID"])
    found = totals.join(pairs, same, "left").select(totals["provider"], totals["PULocationID"], "rides", "requested", F.coalesce("pairs", F.lit(0)).alias("pairs"))
    return found.withColumn("saved_share", F.col("pairs") / F.col("rides"))
