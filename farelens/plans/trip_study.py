"""The fleet study as the original analysis runs it: split, clean, profile,
fit on the 10% training side and evaluate on the 90% test side.

The split is drawn per stored trip with seed 1111 from a hash of the trip's
place in its file, so fitting and evaluating read the same sides however the
files are split into tasks and even if an executor is lost in between.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import DISTANCE_MODEL, SCATTER
from farelens.operators import profiling
from farelens.operators.cleaning import drop_incomplete_rows, project_columns
from farelens.functions.predicates import all_present
from farelens.operators.sampling import assign_sides, random_split
from farelens.plans.study import CORR_COLUMNS, study_report
from farelens.sources.layouts import FLEET_TABLES, STUDY_COLUMNS
from farelens.sources.tables import read_table


@dataclass
class StudyResult:
    """The study's report, and the profiles it inspects along the way.

    Profiles are built on first access, so running the report alone does not
    pay for them.
    """

    report: DataFrame | None
    trips: DataFrame
    training_side: DataFrame
    training: DataFrame

    @property
    def described(self) -> DataFrame:
        return profiling.describe_table(self.trips.drop("fleet"))

    @property
    def training_described(self) -> DataFrame:
        return profiling.describe_table(self.training_side.drop("fleet"))

    @property
    def correlations(self) -> DataFrame:
        return profiling.correlation_matrix(self.training, ["fleet"], CORR_COLUMNS)

    @property
    def summary(self) -> DataFrame:
        return profiling.numeric_summary(self.training, ["fleet"], CORR_COLUMNS)

    @property
    def payment_levels(self) -> DataFrame:
        return profiling.level_counts(self.training, ["fleet"], "payment_type")

    @property
    def scatter(self) -> DataFrame:
        return profiling.scatter_density(self.training.filter(SCATTER.predicate()), ["fleet"],
                                         "passenger_count", "trip_distance")

    @property
    def trimmed_summary(self) -> DataFrame:
        return profiling.numeric_summary(self.training.filter(DISTANCE_MODEL.predicate()), ["fleet"],
                                         ["passenger_count", "trip_distance"])


def run_trip_study(spark: SparkSession, trips: DataFrame, fleet: str, evaluate_linear: bool = True,
                   training_share: float = 0.1, seed: int = 1111) -> StudyResult:
    """Run the study on one fleet's raw trips, as read from its files."""
    trips = trips.select(F.lit(fleet).alias("fleet"), *STUDY_COLUMNS)
    weights = {"training": training_share, "test": 1.0 - training_share}
    sides = random_split(trips, weights, seed, stored=True)
    training = drop_incomplete_rows(project_columns(sides["training"], ["fleet", *STUDY_COLUMNS]),
                                    STUDY_COLUMNS)
    test = drop_incomplete_rows(project_columns(sides["test"], ["fleet", *STUDY_COLUMNS]), STUDY_COLUMNS)
    complete = all_present(STUDY_COLUMNS)
    sized = (assign_sides(trips, weights, seed, side_column="side", stored=True)
             .groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete")))
    sizes = sized.select(F.lit(fleet).alias("fleet"), F.lit("split").alias("model"), F.inline(F.array(
        F.struct(F.concat("side", F.lit("_rows")).alias("metric"), F.col("rows").cast("double").alias("value")),
        F.struct(F.concat("side", F.lit("_complete")).alias("metric"),
                 F.col("complete").cast("double").alias("value")))))
    result = StudyResult(report=None, trips=trips, training_side=sides["training"], training=training)
    stats = ["n", "min", "q1", "median", "mean", "q3", "max"]
    summary = result.summary.select(
        "fleet", F.lit("profile").alias("model"),
        F.inline(F.array(*[F.struct(F.concat_ws(":", "column_name", F.lit(s)).alias("metric"),
                                    F.col(s).cast("double").alias("value")) for s in stats])))
    levels = result.payment_levels.select(
        "fleet", F.lit("payment_levels").alias("model"),
        F.coalesce(F.col("payment_type").cast("string"), F.lit("missing")).alias("metric"),
        F.col("n").cast("double").alias("value"))
    result.report = (sizes.unionByName(summary).unionByName(levels)
                     .unionByName(study_report(spark, training, test, evaluate_linear=evaluate_linear)))
    return result


def green_trip_study(spark: SparkSession, root: str) -> DataFrame:
    """The green study's report: split sizes, correlations, fits, holdout metrics."""
    trips = read_table(spark, root, FLEET_TABLES["green"])
    return run_trip_study(spark, trips, "green").report


def yellow_trip_study(spark: SparkSession, root: str) -> DataFrame:
    """The yellow study's report; only the classifier is scored on the holdout."""
    trips = read_table(spark, root, FLEET_TABLES["yellow"])
    return run_trip_study(spark, trips, "yellow", evaluate_linear=False).report
