"""Green payment prediction: one logistic model of cash over card per vintage.

2015 trains on the 2015 layout, later vintages on the current green table.
All vintages are fitted together by grouped Newton steps over folded rows;
scoring is a narrow projection with each vintage's coefficients inlined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.logistic import WEIGHT, LogisticModels, fit_folded, fit_logistic, kept_folded
from farelens.plans.exports import export_predictions
from farelens.plans.study_models import folded_auc, predicted_type
from farelens.plans.vintages import green_payment_class_rows
from farelens.session import job_path
from farelens.sources.tables import read_table

FEATURES = ["trip_distance", "passenger_count"]
SCORING_TABLE = "green_scoring"
PREDICTION_DDL = "ID bigint, vintage int, payment_type int"


def fit_payment_models(spark: SparkSession, root: str) -> LogisticModels:
    """P(type 2) on distance and passengers per vintage over card and cash trips."""
    return fit_logistic(green_payment_class_rows(spark, root), ["vintage"], "label", FEATURES)


def green_payment_models(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds coefficients and rows used per vintage."""
    return fit_payment_models(spark, root).coefficients(spark, {"vintage": "int"})


def green_payment_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Class balance, in-sample exact AUC and accuracy per vintage, from one read of the trips."""
    with kept_folded(green_payment_class_rows(spark, root), ["vintage"], FEATURES, "label") as folded:
        models = fit_folded(folded, ["vintage"], "label", FEATURES)
        auc = folded_auc(folded, models)
        scored = folded.withColumn("score", models.probability()).filter(F.col("score").isNotNull())
        right = F.when(predicted_type(F.col("score")) == F.col("label") + 1, F.col(WEIGHT)).otherwise(0)
        shares = scored.groupBy("vintage").agg((F.sum(right) / F.sum(WEIGHT)).alias("accuracy"))
        accuracy = spark.createDataFrame(shares.collect(), shares.schema)
    counts = spark.createDataFrame(
        [(key[0], fit.n_negative, fit.n_positive) for key, fit in models.fits.items()],
        "vintage int, n_type1 bigint, n_type2 bigint")
    return (counts.join(auc.select("vintage", "auc"), "vintage", "left")
            .join(accuracy, "vintage", "left")
            .select("vintage", "n_type1", "n_type2", "auc", "accuracy"))


def score_payments(scoring: DataFrame, models: LogisticModels) -> DataFrame:
    p = models.probability()
    return scoring.select(F.col("ID").cast("bigint"), F.col("vintage").cast("int"),
                          p.alias("p_type2"), predicted_type(p).alias("payment_type"))


def green_payment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring row: P(cash) under its vintage's model and the predicted type."""
    return score_payments(read_table(spark, root, SCORING_TABLE), fit_payment_models(spark, root))


def green_payment_predictions(spark: SparkSession, root: str, output: str | None = None,
                              single_file: bool = False) -> DataFrame:
    """Fit, predict every green scoring row's type, export one stacked headed CSV."""
    path = output or job_path(spark, "green_payment_predictions", root)
    models = fit_payment_models(spark, root)
    models.coefficients(spark, {"vintage": "int"}).write.mode("overwrite").parquet(f"{path}/coefficients")
    scoring = read_table(spark, root, SCORING_TABLE)
    predictions = score_payments(scoring, models).drop("p_type2")
    return export_predictions(spark, predictions, scoring, f"{path}/predictions",
                              PREDICTION_DDL, single_file=single_file)
