"""Running counts kept current as trip files arrive.

The aggregation state is a handful of levels, so each micro-batch publishes
the complete current table. Two copies take turns: a batch replaces the older
one, so readers always find a complete table. Republishing a batch after a failure
writes the same table again, which makes the published result exactly-once even
though the batch function may run twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farelens.functions.recode import provider_name, shared_ride_label
from farelens.plans.for_hire import FOR_HIRE_TABLE, mix_from_counts
from farelens.session import job_path
from farelens.sources.layouts import GREEN_2015, GREEN_CURRENT, YELLOW_CURRENT
from farelens.streaming.runner import FILES_PER_BATCH, read_stream, run_until_caught_up


def _publisher(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")
    return publish


def current_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete table of counts under ``path``."""
    both = spark.read.schema(StructType(schema.fields + [StructField("batch", LongType()), StructField("turn", IntegerType())])).parquet(path)
    newest = both.agg(F.max("batch")).first()[0]
    return both.where(F.col("batch") == F.lit(newest)).select(*schema.fieldNames())


def _run_counts(counts: DataFrame, path: str, name: str) -> DataFrame:
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{path}/_checkpoint")
              .queryName(name)
              .foreachBatch(_publisher(f"{path}/current")))
    run_until_caught_up(writer)
    return current_counts(counts.sparkSession, f"{path}/current", counts.schema)


def for_hire_mix_stream(spark: SparkSession, root: str, output: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """For-hire ride mix, updated per arriving file; late rides always count."""
    path = output or job_path(spark, "for_hire_mix_stream", root)
    rides = read_stream(spark, root, FOR_HIRE_TABLE, files_per_batch)
    cross = (rides.select(provider_name("hvfhs_license_num").alias("provider"),
                          shared_ride_label("SR_Flag").alias("ride_label"))
             .groupBy("provider", "ride_label").agg(F.count(F.lit(1)).alias("n")))
    return mix_from_counts(_run_counts(cross, path, "for_hire_mix_stream"))


def payment_type_counts_stream(spark: SparkSession, root: str, output: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trips per payment type per fleet and vintage, updated per arriving file."""
    path = output or job_path(spark, "payment_type_counts_stream", root)
    parts = []
    for layout in (GREEN_2015, GREEN_CURRENT, YELLOW_CURRENT):
        rows = read_stream(spark, root, layout.table, files_per_batch)
        parts.append(rows.select(F.lit(layout.fleet).alias("fleet"),
                                 layout.vintage_column().alias("vintage"),
                                 F.col(layout.source("payment_type")).cast("int").alias("payment_type")))
    counts = (reduce(lambda a, b: a.unionByName(b), parts)
              .groupBy("fleet", "vintage", "payment_type").agg(F.count(F.lit(1)).alias("n")))
    current = _run_counts(counts, path, "payment_type_counts_stream")
    total = F.sum("n").over(Window.partitionBy("fleet", "vintage"))
    return current.select("fleet", "vintage", "payment_type", "n", (F.col("n") / total).alias("share"))
