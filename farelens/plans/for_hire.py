"""For-hire ride mix: rides by recoded provider and by shared-ride label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.recode import provider_name, shared_ride_label
from farelens.operators.profiling import describe_table
from farelens.operators.sampling import sample_fraction
from farelens.session import job_path
from farelens.sources.tables import read_table

FOR_HIRE_TABLE = "fhv_trips"
#: First second of June and of July 2019, UTC.
JUNE_2019 = (1559347200, 1561939200)


def labelled_rides(df: DataFrame) -> DataFrame:
    """Add ``provider`` and ``ride_label`` to every ride."""
    return df.withColumn("provider", provider_name("hvfhs_license_num")).withColumn(
        "ride_label", shared_ride_label("SR_Flag"))


def provider_label_counts(df: DataFrame) -> DataFrame:
    """Rides per (provider, ride_label); nulls are levels of their own."""
    return (df.select(provider_name("hvfhs_license_num").alias("provider"),
                      shared_ride_label("SR_Flag").alias("ride_label"))
            .groupBy("provider", "ride_label").agg(F.count(F.lit(1)).alias("n")))


def mix_from_counts(cross: DataFrame) -> DataFrame:
    """(dimension, level, n, share) from the provider-by-label counts.

    Both dimensions come from the same small cross table, so the rides are
    scanned once; shares divide by the rides in the dimension, i.e. all rides.
    """
    providers = cross.groupBy(F.col("provider").alias("level")).agg(F.sum("n").alias("n")) \
        .select(F.lit("provider").alias("dimension"), "level", "n")
    labels = cross.groupBy(F.col("ride_label").alias("level")).agg(F.sum("n").alias("n")) \
        .select(F.lit("shared_ride").alias("dimension"), "level", "n")
    mix = providers.unionByName(labels)
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return mix.select("dimension", "level", F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / total).alias("share"))


def for_hire_mix(spark: SparkSession, root: str) -> DataFrame:
    """All for-hire rides by provider and by shared-ride label, with shares."""
    return mix_from_counts(provider_label_counts(read_table(spark, root, FOR_HIRE_TABLE)))


def for_hire_mix_sampled(spark: SparkSession, root: str, output: str | None = None,
                         fraction: float = 0.001, seed: int = 1) -> DataFrame:
    """The ride mix on a seeded sample keeping each stored ride with
    probability ``fraction``.

    The draw hashes each ride's place in its file, so the describe of the
    sample and its counts see the same rides without pinning the sample;
    describes of the full input and of the sample are written beside each
    other under ``output``.
    """
    rides = read_table(spark, root, FOR_HIRE_TABLE)
    sample = sample_fraction(rides, fraction, seed, stored=True)
    path = output or job_path(spark, "for_hire_mix_sampled", root)
    profile = (describe_table(rides).withColumn("input", F.lit("full"))
               .unionByName(describe_table(sample).withColumn("input", F.lit("sample"))))
    profile.write.mode("overwrite").parquet(f"{path}/describe")
    return mix_from_counts(provider_label_counts(sample))


def provider_shared_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rides per provider and label, with each label's share of the provider."""
    cross = provider_label_counts(read_table(spark, root, FOR_HIRE_TABLE))
    total = F.sum("n").over(Window.partitionBy("provider"))
    return cross.select("provider", "ride_label", "n", (F.col("n") / total).alias("provider_share"))


def label_for_hire_trips(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every ride with provider and ride label, written as a parquet table."""
    path = output or job_path(spark, "label_for_hire_trips", root)
    labelled = labelled_rides(read_table(spark, root, FOR_HIRE_TABLE))
    labelled.write.mode("overwrite").parquet(path)
    return spark.read.schema(labelled.schema).parquet(path)


def zone_market_share(spark: SparkSession, root: str) -> DataFrame:
    """June 2019 rides per pickup zone and provider, green cabs among them, with each one's share of the zone.

    Rides are counted before zones are formed, so a busy zone is no larger than its providers.
    """
    def rides(table: str, pickup: str, provider: Column) -> DataFrame:
        june = (F.col(pickup) >= F.timestamp_seconds(F.lit(JUNE_2019[0]))) & (F.col(pickup) < F.timestamp_seconds(F.lit(JUNE_2019[1])))
        return read_table(spark, root, table).where(june).select("PULocationID", provider.alias("provider"))

    both = rides("green_trips", "lpep_pickup_datetime", F.lit("Green cab")).unionByName(
        rides(FOR_HIRE_TABLE, "pickup_datetime", provider_name("hvfhs_license_num")))
    counts = both.groupBy("PULocationID", "provider").agg(F.count(F.lit(1)).alias("n"))
    in_zone = F.sum("n").over(Window.partitionBy("PULocationID"))
    return counts.withColumn("zone_share", F.col("n") / in_zone)
