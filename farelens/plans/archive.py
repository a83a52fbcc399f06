"""The yearly trip files as a whole: exact CSV exports of every layout, and one archive of all trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.comparing import TablesDiffer, require_same_rows
from farelens.session import job_path
from farelens.sources.csv import read_csv, write_csv
from farelens.sources.layouts import TRIP_LAYOUTS, TRIP_TYPES, Layout, month_end_column
from farelens.sources.tables import read_table

ARCHIVE_COLUMNS = ["pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
                   "total_amount", "payment_code"]
ENDS_TOO_EARLY = "dropoff before pickup"
STARTS_TOO_LATE = "pickup after the file's month"


def csv_layout_roundtrip(spark: SparkSession, root: str, output: str | None = None, partitions: int | None = None) -> DataFrame:
    """Export every trip table as headed CSV and return all trips as read back from there, on common names.

    Each table keeps its own header and is read with its own types. Its export is
    compared with it in every column and every row; any difference raises
    TablesDiffer. ``partitions`` spreads each read over that many partitions. A
    rerun replaces the exports under ``output``.
    """
    path = output or job_path(spark, "csv_layout_roundtrip", root)
    parts = []
    for layout in TRIP_LAYOUTS:
        table = read_table(spark, root, layout.table)
        write_csv(table, f"{path}/{layout.table}", escaped=True)
        back = read_csv(spark, f"{path}/{layout.table}", table.schema, partitions, escaped=True)
        require_same_rows(back, table, layout.table)
        parts.append(back.select(F.lit(layout.table).alias("source"), layout.vintage_column().alias("vintage"), *map(layout.common, TRIP_TYPES)))
    return reduce(DataFrame.unionByName, parts)


def merged_trips(table: DataFrame, layout: Layout) -> DataFrame:
    """One row per distinct trip of a table with its ``copies``, and why it is impossible, if it is (``reason``).

    Rows are one trip only if they agree in every column of the table, shown or not.
    """
    trips = table.groupBy(*[f"`{c}`" for c in table.columns]).agg(F.count(F.lit(1)).alias("copies"))
    pickup, dropoff = F.col(layout.source("pickup_datetime")), F.col(layout.source("dropoff_datetime"))
    reason = F.when(dropoff < pickup, ENDS_TOO_EARLY).when(pickup >= month_end_column(layout), STARTS_TOO_LATE)
    return trips.select(F.lit(layout.fleet).alias("fleet"), layout.vintage_column().alias("vintage"), *map(layout.common, ARCHIVE_COLUMNS),
                        "copies", reason.alias("reason"))


def load_trip_archive(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load every yearly trip file into one archive and return it.

    Repeated deliveries of a trip become one row with its number of ``copies``.
    Trips that end before they begin, or begin after their file's month, go to the
    quarantine with a reason (``quarantined_trips``). Both lie under ``output``,
    written by one job, so that a rerun replaces both. Raises TablesDiffer when
    their copies don't add up to the rows that were read.
    """
    path = output or job_path(spark, "load_trip_archive", root)
    tables = [read_table(spark, root, layout.table) for layout in TRIP_LAYOUTS]
    trips = reduce(DataFrame.unionByName, map(merged_trips, tables, TRIP_LAYOUTS))
    trips = trips.withColumn("possible", F.col("reason").isNull())
    trips.write.mode("overwrite").partitionBy("possible", "fleet", "vintage").parquet(path)

    written = spark.read.schema(trips.schema).parquet(path)
    copies, rows = written.agg(F.sum("copies")).first()[0] or 0, sum(table.count() for table in tables)
    if copies != rows:
        raise TablesDiffer(f"archive and quarantine hold {copies} rows, the trip files {rows}")
    return written.where("possible").select("fleet", "vintage", *ARCHIVE_COLUMNS, "copies")


def quarantined_trips(spark: SparkSession, path: str) -> DataFrame:
    """The impossible trips of the archive under ``path``, each with its reason."""
    types = TRIP_TYPES | {"fleet": "string", "vintage": "int", "copies": "bigint", "reason": "string", "possible": "boolean"}
    columns = ["fleet", "vintage", *ARCHIVE_COLUMNS, "copies", "reason"]
    schema = ", ".join(f"{c} {types[c]}" for c in [*columns, "possible"])
    return spark.read.schema(schema).parquet(path).where("NOT possible").select(*columns)
