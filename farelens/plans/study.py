"""Per-fleet study jobs over all trips: cleaning, profiles, fits and metrics.

Each job reads ``green_trips`` (fleet green) and ``yellow_trips`` (fleet
yellow) under a data root. A trip is *complete* when its six study columns
(passengers, distance, fare, tip, total and payment type) are all neither
null nor NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import DISTANCE_MODEL, PRESETS, SCATTER
from farelens.operators import profiling
from farelens.operators.robust import fit_robust
from farelens.operators.sampling import assign_sides, preview_rows
from farelens.plans.fleets import every_fleet, fleet_trips
from farelens.operators.metrics import class_metrics
from farelens.plans.study_models import (LINEAR_SPECS, PAYMENT_FORMULA, StudyModels,
                                         evaluation_counts, fit_payment, fit_payment_with_auc,
                                         fit_study_models, fit_trimmed_linear, fit_trimmed_linear_with_correlations,
                                         linear_errors, logistic_counts, payment_auc,
                                         payment_class_metrics, payment_scores, predicted_type)
from farelens.session import job_path
from farelens.sources.layouts import FLEET_TABLES, STUDY_COLUMNS
from farelens.sources.tables import read_table

GROUP = ["fleet"]
GROUP_DDL = "fleet string"
CORR_COLUMNS = ["passenger_count", "trip_distance", "total_amount"]


def complete_study_rows(spark: SparkSession, root: str) -> DataFrame:
    """The study columns of every complete trip, values unchanged."""
    return fleet_trips(spark, root, complete=True)


def outlier_preset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete trips kept and dropped by each outlier preset, per fleet."""
    df = fleet_trips(spark, root, complete=True)
    aggs = [F.count(F.lit(1)).alias("complete")]
    aggs += [F.count_if(p.predicate()).alias(f"_{p.name}") for p in PRESETS]
    wide = df.groupBy("fleet").agg(*aggs)
    structs = [F.struct(F.lit(p.name).alias("preset"), F.col("complete"),
                        F.col(f"_{p.name}").alias("kept"),
                        (F.col("complete") - F.col(f"_{p.name}")).alias("dropped"))
               for p in PRESETS]
    counts = wide.select("fleet", F.inline(F.array(*structs)))
    return every_fleet(counts, {"preset": [p.name for p in PRESETS]}, zero=("complete", "kept", "dropped"))


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Complete trips per (passengers, distance) point inside the scatter bounds."""
    df = fleet_trips(spark, root, complete=True).filter(SCATTER.predicate())
    return profiling.scatter_density(df, GROUP, "passenger_count", "trip_distance")


def scatter_bands(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    """Complete trips inside the scatter bounds per passengers and distance band of ``width`` miles."""
    df = fleet_trips(spark, root, complete=True).filter(SCATTER.predicate())
    bands = profiling.scatter_density(df, GROUP, "passenger_count", "trip_distance", width)
    return bands.withColumnRenamed("trip_distance", "distance_from")


def trip_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of passengers, distance and total over complete trips."""
    df = fleet_trips(spark, root, complete=True)
    return every_fleet(profiling.correlation_matrix(df, GROUP, CORR_COLUMNS),
                       {"col_a": CORR_COLUMNS, "col_b": CORR_COLUMNS})


def _linear_fit(spark: SparkSession, root: str, name: str) -> DataFrame:
    target, feature, preset = LINEAR_SPECS[name]
    df = fleet_trips(spark, root, complete=True)
    models = fit_trimmed_linear(df, GROUP, {name: (target, feature, preset)})[name]
    terms = models.coefficients(spark, {"fleet": "string"})
    # A line through two trips fits exactly and says nothing.
    terms = terms.withColumn("estimate", F.when(F.col("n") > 2, F.col("estimate")))
    return every_fleet(terms, {"term": ["intercept", feature]}, zero=("n",))


def distance_on_passengers_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares distance on passengers over trimmed complete trips, per fleet."""
    return _linear_fit(spark, root, "distance")


def total_on_passengers_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares total amount on passengers over trimmed complete trips, per fleet."""
    return _linear_fit(spark, root, "total")


def payment_on_total_logit(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds of cash over card payment on total amount, per fleet."""
    models = fit_payment(fleet_trips(spark, root, complete=True), GROUP)
    return every_fleet(models.coefficients(spark, {"fleet": "string"}), {"term": ["intercept", "total_amount"]}, zero=("n",))


def payment_logit_standard_errors(spark: SparkSession, root: str) -> DataFrame:
    """The payment classifier's coefficients with Wald standard errors, z values and p-values, per fleet."""
    models = fit_payment(fleet_trips(spark, root, complete=True), GROUP)
    terms = models.coefficients(spark, {"fleet": "string"}, with_errors=True)
    return every_fleet(terms, {"term": ["intercept", "total_amount"]}, zero=("n",))


def payment_logit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of each fleet's payment classifier."""
    models = fit_payment(fleet_trips(spark, root, complete=True), GROUP)
    counts = logistic_counts(spark, models, GROUP_DDL)
    counts = every_fleet(counts, zero=("n_type1", "n_type2"))
    return counts.select("fleet", F.lit(PAYMENT_FORMULA).alias("formula"),
                         F.lit(2).alias("positive_class"), "n_type1", "n_type2", "intercept", "slope")


def payment_logit_auc(spark: SparkSession, root: str) -> DataFrame:
    """In-sample exact AUC of the payment classifier over card and cash trips."""
    models, auc = fit_payment_with_auc(fleet_trips(spark, root, complete=True), GROUP)
    counts = logistic_counts(spark, models, GROUP_DDL).select("fleet", "n_type1", "n_type2")
    return every_fleet(counts.join(auc.select("fleet", "auc"), "fleet", "left"), zero=("n_type1", "n_type2"))


def payment_logit_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1, precision and recall over all complete trips."""
    df = fleet_trips(spark, root, complete=True)
    models = fit_payment(df, GROUP)
    return every_fleet(payment_class_metrics(df, GROUP, models), zero=("n",))


def payment_logit_confusion(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted payment type over all complete trips."""
    df = fleet_trips(spark, root, complete=True)
    scored = payment_scores(df, fit_payment(df, GROUP))
    return (scored.groupBy("fleet", F.col("payment_type").alias("true_type"),
                           F.col("pred_payment").alias("predicted_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def study_linear_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of both trimmed linear models over every complete trip."""
    df = fleet_trips(spark, root, complete=True)
    linear = fit_trimmed_linear(df, GROUP)
    fitted = spark.createDataFrame(
        [(key[0], name, fit.n) for name, m in linear.items() for key, fit in m.fits.items()],
        "fleet string, model string, n_fit bigint")
    errors = linear_errors(df, GROUP, linear)
    found = errors.join(fitted, ["fleet", "model"], "left").select("fleet", "model", "n_fit", "n_eval", "rmse")
    return every_fleet(found, {"model": list(LINEAR_SPECS)}, zero=("n_fit", "n_eval"))


def study_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every complete trip with the predictions of its fleet's three models."""
    df = fleet_trips(spark, root, complete=True)
    models = fit_study_models(df, GROUP)
    p = models.payment.probability()
    return df.select(
        "fleet", "passenger_count", "trip_distance", "total_amount", "payment_type",
        models.linear["distance"].prediction().alias("pred_distance"),
        models.linear["total"].prediction().alias("pred_total"),
        p.alias("p_type2"), predicted_type(p).alias("pred_payment"))


def trip_rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlations of passengers, distance and total amount over complete trips, per fleet."""
    found = profiling.rank_correlations(fleet_trips(spark, root, complete=True), GROUP, CORR_COLUMNS)
    return every_fleet(found, {"col_a": CORR_COLUMNS, "col_b": CORR_COLUMNS})


def robust_trip_fits(spark: SparkSession, root: str) -> DataFrame:
    """Distance and total amount on passengers over all complete trips, by lines that absurd trips barely move."""
    columns = ", ".join(f"struct('{name}' AS model, CAST({feature} AS DOUBLE) AS x, CAST({target} AS DOUBLE) AS y)"
                        for name, (target, feature, _) in LINEAR_SPECS.items())
    rows = fleet_trips(spark, root, complete=True).select("fleet", F.expr(f"inline(array({columns}))"))
    fits = fit_robust(rows, ["fleet", "model"], "x", "y")
    found = spark.createDataFrame([(*key, *fit) for key, fit in fits.items()],
                                  "fleet string, model string, n bigint, scale double, intercept double, slope double")
    return every_fleet(found, {"model": list(LINEAR_SPECS)}, zero=("n",))


def study_report(spark: SparkSession, fit_rows: DataFrame, eval_rows: DataFrame,
                 evaluate_linear: bool = True) -> DataFrame:
    """The long (fleet, model, metric, value) report of the study's models.

    Models are fitted on ``fit_rows`` and evaluated on ``eval_rows``, both
    complete trips: RMSE over every row (trimmed or not), AUC over card and
    cash rows, class metrics over all rows. Correlations share the linear
    fits' aggregation and both RMSEs share the confusion table's, so the
    report reads the fitting rows twice (moments, folded classifier rows) and
    the evaluation rows twice (confusion table, folded rows to rank). Where both
    are the same DataFrame, one set of folded rows serves the fit and the AUC.
    """
    linear, correlations = fit_trimmed_linear_with_correlations(fit_rows, GROUP, corr_columns=CORR_COLUMNS)
    if eval_rows is fit_rows:
        payment, auc = fit_payment_with_auc(fit_rows, GROUP)
    else:
        payment = fit_payment(fit_rows, GROUP)
        auc = payment_auc(eval_rows, GROUP, payment)
    models = StudyModels(linear, payment)
    rows = [(fleet, "corr", f"{a}:{b}", corr) for fleet, a, b, corr in correlations]
    for name, m in models.linear.items():
        for key, fit in m.fits.items():
            est = fit.coefficients() or [None, None]
            rows += [(key[0], name, "intercept", est[0]), (key[0], name, "slope", est[1])]
    for key, fit in models.payment.fits.items():
        est = fit.estimate or [None, None]
        rows += [(key[0], "payment", "intercept", est[0]), (key[0], "payment", "slope", est[1])]
    counts = evaluation_counts(eval_rows, GROUP, models)
    if evaluate_linear:
        for fleet in sorted({r["fleet"] for r in counts}):
            mine = [r for r in counts if r["fleet"] == fleet]
            for name in models.linear:
                sse = sum(r[f"{name}__sse"] or 0.0 for r in mine)
                scored = sum(r[f"{name}__scored"] for r in mine)
                rows.append((fleet, name, "rmse", (sse / scored) ** 0.5 if scored else None))
    confusion = spark.createDataFrame(
        [(r["fleet"], r["true_class"], r["predicted_class"], r["n"]) for r in counts],
        "fleet string, true_class int, predicted_class int, n bigint")
    metrics = class_metrics(confusion, GROUP)
    structs = [F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
               for name, col in (("accuracy", "accuracy"), ("f1", "weighted_f1"),
                                 ("weighted_precision", "weighted_precision"),
                                 ("weighted_recall", "weighted_recall"))]
    parts = [spark.createDataFrame(rows, "fleet string, model string, metric string, value double"),
             auc.select("fleet", F.lit("payment").alias("model"), F.lit("auc").alias("metric"),
                        F.col("auc").alias("value")),
             metrics.select("fleet", F.lit("payment").alias("model"), F.inline(F.array(*structs)))]
    return reduce(lambda a, b: a.unionByName(b), parts)


def trip_study_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Correlations, trimmed linear fits with RMSE and classifier metrics per
    fleet, all on every complete trip, written as one parquet table."""
    df = fleet_trips(spark, root, complete=True)
    report = study_report(spark, df, df)
    path = output or job_path(spark, "trip_study_report", root)
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def trimmed_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact summaries of passengers and distance inside the distance-model bounds."""
    df = fleet_trips(spark, root, complete=True).filter(DISTANCE_MODEL.predicate())
    summary = profiling.numeric_summary(df, GROUP, ["passenger_count", "trip_distance"])
    summary = summary.select("fleet", "column_name", "n", "min", "q1", "median", "mean", "q3", "max")
    return every_fleet(summary, {"column_name": ["passenger_count", "trip_distance"]}, zero=("n",))


def trip_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, quartiles, mean, max and missing count over all trips."""
    df = fleet_trips(spark, root, columns=CORR_COLUMNS)
    summary = profiling.numeric_summary(df, GROUP, CORR_COLUMNS)
    return summary.select("fleet", "column_name", "min", "q1", "median", "mean", "q3", "max", "missing")


def trip_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of distance and total per fleet and vintage."""
    df = fleet_trips(spark, root, columns=["trip_distance", "total_amount"], extra=["vintage"])
    return profiling.approx_quartiles(df, ["fleet", "vintage"], ["trip_distance", "total_amount"])


def preview_trips(spark: SparkSession, root: str) -> DataFrame:
    """Up to six trips of each fleet, study columns only."""
    parts = []
    for fleet, table in FLEET_TABLES.items():
        df = read_table(spark, root, table).select(F.lit(fleet).alias("fleet"), *STUDY_COLUMNS)
        parts.append(preview_rows(df, 6))
    return reduce(lambda a, b: a.unionByName(b), parts)


def study_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its side of the study's seeded 10% / 90% split."""
    parts = []
    for fleet, table in FLEET_TABLES.items():
        df = read_table(spark, root, table).select(F.lit(fleet).alias("fleet"), *STUDY_COLUMNS)
        parts.append(assign_sides(df, {"training": 0.1, "test": 0.9}, seed=1111, stored=True))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("fleet", "side", *STUDY_COLUMNS)
