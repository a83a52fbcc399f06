"""How well the trip models do on trips and years that they weren't fitted on.

Sides are drawn by what a trip holds (``trip_uniform``), so that every figure
follows from the tables alone, however often their files are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import all_present, payment_classes
from farelens.operators.linear import LinearModels, fit_linear
from farelens.operators.logistic import fit_logistic
from farelens.operators.metrics import class_metrics, sum_squares
from farelens.operators.profiling import long_values, numeric_summary
from farelens.plans import payments, tips
from farelens.plans.study_models import evaluation_counts, fit_study_models, payment_auc
from farelens.plans.vintages import TIP_MODEL_COLUMNS
from farelens.sources.layouts import GREEN_CURRENT, GREEN_LAYOUTS, STUDY_COLUMNS, YELLOW_CURRENT, YELLOW_LAYOUTS, harmonize
from farelens.sources.tables import read_table

#: Years that have both trips to learn from and trips to score.
VINTAGES = {"yellow": [2009, 2011, 2018, 2020], "green": [2015, 2017, 2019, 2020]}
STUDY_SEED, MODEL_SEED = 1111, 1
#: Part of all trips on the smaller side: the study trains on it, the yearly models are tested on it.
SMALLER_SIDE = 0.1


def study_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet, the study's models fitted on a tenth of all complete trips and evaluated on the others."""
    trips = harmonize(spark, root, [GREEN_CURRENT, YELLOW_CURRENT], with_fleet=True, draw_seed=STUDY_SEED).where(all_present(STUDY_COLUMNS))
    trips = trips.withColumn("training", F.col("draw") < SMALLER_SIDE)
    training, test = trips.where("training"), trips.where("NOT training")
    sizes = trips.groupBy("fleet").agg(F.count_if("training").alias("n_training"), F.count_if(~F.col("training")).alias("n_test"))

    models = fit_study_models(training, ["fleet"])
    counts = evaluation_counts(test, ["fleet"], models)
    errors, confusion = {}, []
    for row in counts:
        sums = errors.setdefault(row["fleet"], {name: [0.0, 0] for name in models.linear})
        for name, total in sums.items():
            total[0] += row[f"{name}__sse"] or 0.0
            total[1] += row[f"{name}__scored"]
        if row["predicted_class"] is not None:
            confusion.append((row["fleet"], row["true_class"], row["predicted_class"], row["n"]))
    rmse = [(fleet, *[(sse / n) ** 0.5 if n else None for sse, n in (sums["distance"], sums["total"])]) for fleet, sums in errors.items()]

    parts = [sizes, spark.createDataFrame(rmse, "fleet string, rmse_distance double, rmse_total double"),
             payment_auc(test, ["fleet"], models.payment).select("fleet", "auc"),
             class_metrics(spark.createDataFrame(confusion, "fleet string, true_class int, predicted_class int, n bigint"), ["fleet"]).drop("n")]
    result = spark.createDataFrame([("green",), ("yellow",)], "fleet string")
    for part in parts:
        result = result.join(part, "fleet", "left")
    return result.fillna(0, ["n_training", "n_test"])


def _card_trips(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    trips = harmonize(spark, root, YELLOW_LAYOUTS, columns=TIP_MODEL_COLUMNS, with_card_flag=True, **kwargs)
    return trips.where(F.col("is_card") & all_present(TIP_MODEL_COLUMNS)).drop("is_card")


def _years(spark: SparkSession, fleet: str, column: str = "vintage") -> DataFrame:
    return spark.createDataFrame([(year,) for year in VINTAGES[fleet]], f"{column} int")


def _training_sizes(spark: SparkSession, models: LinearModels) -> DataFrame:
    return spark.createDataFrame([(year, fit.n) for (year,), fit in models.fits.items()], "vintage int, n_training bigint")


def tip_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Per yellow vintage, the tip model's error on a tenth of its card trips, fitted on the others."""
    trips = _card_trips(spark, root, draw_seed=MODEL_SEED)
    models = fit_linear(trips.where(F.col("draw") >= SMALLER_SIDE), ["vintage"], tips.TARGET, tips.FEATURES)
    tip = F.col(tips.TARGET)
    found = trips.where(F.col("draw") < SMALLER_SIDE).groupBy("vintage").agg(
        F.count(F.lit(1)).alias("n_holdout"), sum_squares(tip, models.prediction()).alias("sse"),
        F.when(F.min(tip) < F.max(tip), F.var_pop(tip) * F.count(F.lit(1))).alias("spread"))
    found = _years(spark, "yellow").join(_training_sizes(spark, models), "vintage", "left").join(found, "vintage", "left")
    return found.fillna(0, ["n_training", "n_holdout"]).select(
        "vintage", "n_training", "n_holdout", F.sqrt(F.col("sse") / F.col("n_holdout")).alias("rmse"), (1 - F.col("sse") / F.col("spread")).alias("r2"))


def tip_model_transfer(spark: SparkSession, root: str) -> DataFrame:
    """The error of each yellow vintage's tip model on every vintage's card trips.

    One pass scores each trip under all models at once; no trip is copied.
    """
    trips = _card_trips(spark, root)
    models = fit_linear(trips, ["vintage"], tips.TARGET, tips.FEATURES)
    sums, pairs = [F.count(F.lit(1)).alias("n")], []
    for year in VINTAGES["yellow"]:
        fit = {(): models.fits[(year,)]} if (year,) in models.fits else {}
        error = F.col(tips.TARGET) - LinearModels([], tips.TARGET, tips.FEATURES, fit).prediction()
        sums += [F.avg(error * error).alias(f"mse{year}"), F.avg(F.abs(error)).alias(f"mae{year}")]
        pairs.append(F.struct(F.lit(year).alias("fit_vintage"), F.sqrt(f"mse{year}").alias("rmse"), F.col(f"mae{year}").alias("mae")))
    found = _years(spark, "yellow").join(trips.groupBy("vintage").agg(*sums), "vintage", "left").fillna(0, ["n"])
    return found.select(F.col("vintage").alias("eval_vintage"), "n", F.inline(F.array(*pairs))).select("fit_vintage", "eval_vintage", "n", "rmse", "mae")


def payment_model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per green vintage and tenth of predicted cash probability, the share of held-out trips that were paid in cash."""
    trips = harmonize(spark, root, GREEN_LAYOUTS, columns=[*payments.FEATURES, "payment_type"], draw_seed=MODEL_SEED)
    trips = trips.where(payment_classes() & all_present(payments.FEATURES)).withColumn("label", (F.col("payment_type") == 2).cast("int"))
    models = fit_logistic(trips.where(F.col("draw") >= SMALLER_SIDE), ["vintage"], "label", payments.FEATURES)
    scored = trips.where(F.col("draw") < SMALLER_SIDE).withColumn("p", models.probability()).where("p IS NOT NULL")
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return scored.groupBy("vintage", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("cash_share"))


def _training_features(spark: SparkSession, root: str) -> Iterable[DataFrame]:
    """Distance and passengers of the trips that each yearly model learns from."""
    yield _card_trips(spark, root, with_fleet=True).drop(tips.TARGET)
    green = harmonize(spark, root, GREEN_LAYOUTS, columns=[*payments.FEATURES, "payment_type"], with_fleet=True)
    yield green.where(payment_classes() & all_present(payments.FEATURES)).drop("payment_type")


def scoring_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring vintage, how distance and passengers differ from the trips that its model learned from."""
    keys, features = ["fleet", "vintage", "column_name"], tips.FEATURES
    yellow, green = _training_features(spark, root)
    training = yellow.unionByName(green)
    scoring = [read_table(spark, root, table).select(F.lit(fleet).alias("fleet"), F.col("vintage").cast("int"), *features)
               for fleet, table in (("yellow", tips.SCORING_TABLE), ("green", payments.SCORING_TABLE))]
    scoring = scoring[0].unionByName(scoring[1])
    both = training.withColumn("side", F.lit("training")).unionByName(scoring.withColumn("side", F.lit("scoring")))
    summary = numeric_summary(both, ["side", "fleet", "vintage"], features)

    wanted = [(fleet, year, name) for fleet, years in VINTAGES.items() for year in years for name in features]
    result = spark.createDataFrame(wanted, "fleet string, vintage int, column_name string")
    for side in ("training", "scoring"):
        named = [F.col(c).alias(f"{side}_{c}") for c in ("q1", "median", "q3", "min", "max")]
        result = result.join(summary.where(F.col("side") == side).select(*keys, F.col("n").alias(f"n_{side}"), *named), keys, "left")
    result = result.fillna(0, ["n_training", "n_scoring"]).persist()

    # One row for each of the wanted vintages and columns, so these bounds are small whatever the trips.
    bounds = F.broadcast(result.where("n_training > 0").select(*keys, "training_min", "training_max"))
    outside = long_values(scoring, ["fleet", "vintage"], features).join(bounds, keys).groupBy(*keys).agg(
        F.avg((~F.col("value").between(F.col("training_min"), F.col("training_max"))).cast("double")).alias("outside_share"))
    shares = spark.createDataFrame(outside.collect(), outside.schema)
    kept = ["n_training", "n_scoring", *[f"{side}_{c}" for side in ("training", "scoring") for c in ("q1", "median", "q3")]]
    rows = result.join(shares, keys, "left").select(*keys, *kept, "outside_share")
    found = spark.createDataFrame(rows.collect(), rows.schema)
    result.unpersist()
    return found
