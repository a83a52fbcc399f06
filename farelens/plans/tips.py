"""Yellow tip prediction: one least-squares tip model per vintage.

Each vintage trains on its own card trips (the card code is 'CREDIT' in
2009, 'CRD' in 2011 and 1 afterwards, matched exactly), with no outlier
trimming. All four vintages are fitted by one aggregation. Scoring is a
narrow projection of the scoring table, so every scoring row gets exactly
one prediction without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present
from farelens.operators.linear import LinearModels, fit_linear
from farelens.operators.moments import fit_parts, store_moments
from farelens.plans.exports import export_predictions
from farelens.plans.vintages import TIP_MODEL_COLUMNS, yellow_card_trips
from farelens.session import job_path
from farelens.sources.layouts import YELLOW_2009, YELLOW_2011, YELLOW_CURRENT, read_layout
from farelens.sources.tables import read_table

FEATURES = ["trip_distance", "passenger_count"]
TARGET = "tip_amount"
SCORING_TABLE = "yellow_scoring"
PREDICTION_DDL = "ID bigint, vintage int, tip_amount double"


def fit_tip_models(spark: SparkSession, root: str) -> LinearModels:
    """tip ~ distance + passengers per vintage over complete card trips."""
    return fit_linear(yellow_card_trips(spark, root), ["vintage"], TARGET, FEATURES)


def yellow_tip_models(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients with standard errors, t values and p-values per vintage."""
    return fit_tip_models(spark, root).coefficients(spark, {"vintage": "int"})


def yellow_tip_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """In-sample RMSE and R-squared of each vintage's tip model."""
    train = yellow_card_trips(spark, root).filter(all_present([TARGET, *FEATURES]))
    models = fit_linear(train, ["vintage"], TARGET, FEATURES)
    resid = F.col(TARGET) - models.prediction()
    agg = train.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("n"), F.sum(resid * resid).alias("_rss"),
        F.var_pop(TARGET).alias("_var"))
    tss = F.col("_var") * F.col("n")
    return agg.select("vintage", "n", F.sqrt(F.col("_rss") / F.col("n")).alias("rmse"),
                      F.when(tss > 0, F.lit(1.0) - F.col("_rss") / tss).alias("r2"))


def score_tips(scoring: DataFrame, models: LinearModels) -> DataFrame:
    """ID, vintage and predicted tip of every scoring row (null without features)."""
    return scoring.select(F.col("ID").cast("bigint"), F.col("vintage").cast("int"),
                          models.prediction().alias(TARGET))


def yellow_tip_predictions(spark: SparkSession, root: str, output: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """Fit, score every yellow scoring row, export one stacked headed CSV.

    Coefficients go to ``<output>/coefficients``, predictions to
    ``<output>/predictions``; a rerun replaces both.
    """
    path = output or job_path(spark, "yellow_tip_predictions", root)
    models = fit_tip_models(spark, root)
    models.coefficients(spark, {"vintage": "int"}).write.mode("overwrite").parquet(f"{path}/coefficients")
    scoring = read_table(spark, root, SCORING_TABLE)
    return export_predictions(spark, score_tips(scoring, models), scoring, f"{path}/predictions",
                              PREDICTION_DDL, single_file=single_file)


def tip_models_incremental(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One tip model over all yellow card trips so far, after each yearly file.

    What a file adds to the fit is stored under ``output`` when it arrives. Later
    files are merged with what is stored, and a file delivered again replaces its part.
    """
    path = output or job_path(spark, "tip_models_incremental", root)
    arriving = {2009: YELLOW_2009, 2011: YELLOW_2011, 2018: YELLOW_CURRENT, 2020: YELLOW_CURRENT}
    for year, layout in arriving.items():
        trips = read_layout(spark, root, layout, columns=TIP_MODEL_COLUMNS, with_card_flag=True)
        store_moments(trips.where(F.col("is_card") & (F.col("vintage") == year)), TARGET, FEATURES, path, str(year))
    fits = fit_parts(spark, TARGET, FEATURES, path, [str(year) for year in arriving])
    rows = [(year, fit.n, *(fit.coefficients() or [None] * 3), error) for year, (fit, error) in zip(arriving, fits)]
    return spark.createDataFrame(rows, "through_vintage int, n bigint, intercept double, distance_slope double, passengers_slope double, rmse double")
