"""The study's three models, fitted per fleet, and their evaluation.

Both linear models come from one aggregation over the complete trips (each
with its own outlier preset as a filter inside the aggregate); the payment
classifier is a grouped Newton fit. Evaluation shares one pass for both
regression errors and one confusion table for all class metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.predicates import DISTANCE_MODEL, TOTAL_MODEL, OutlierPreset, payment_classes
from farelens.operators.grouping import key_of
from farelens.operators.linear import LinearModels, moment_aggregates, solve_from_moments
from farelens.operators.logistic import WEIGHT, LogisticModels, fit_folded, fit_logistic, kept_folded
from farelens.operators.metrics import class_metrics, confusion_table, exact_auc, sum_squares

# name -> (target, feature, outlier preset) of the two linear models
LINEAR_SPECS = {
    "distance": ("trip_distance", "passenger_count", DISTANCE_MODEL),
    "total": ("total_amount", "passenger_count", TOTAL_MODEL),
}
PAYMENT_FORMULA = "payment_type ~ total_amount"


@dataclass
class StudyModels:
    linear: dict[str, LinearModels]
    payment: LogisticModels


def fit_trimmed_linear(df: DataFrame, group_cols: list[str],
                       specs: dict[str, tuple[str, str, OutlierPreset]] | None = None) -> dict[str, LinearModels]:
    """Fit every linear spec on its own trimmed rows, all in one aggregation."""
    return fit_trimmed_linear_with_correlations(df, group_cols, specs)[0]


def fit_trimmed_linear_with_correlations(
        df: DataFrame, group_cols: list[str],
        specs: dict[str, tuple[str, str, OutlierPreset]] | None = None,
        corr_columns: list[str] | None = None) -> tuple[dict[str, LinearModels], list[tuple]]:
    """Fit every linear spec on its own trimmed rows and, in the same
    aggregation, the Pearson correlations of ``corr_columns`` over all rows.

    Returns the fits and (group..., col_a, col_b, corr) for each pair
    col_a < col_b in the given order; corr is None for a constant column.
    """
    specs = LINEAR_SPECS if specs is None else specs
    corr_columns = corr_columns or []
    aggs = []
    for name, (target, feature, preset) in specs.items():
        aggs += moment_aggregates(target, [feature], prefix=f"{name}__", where=preset.predicate())
    pairs = [(a, b) for i, a in enumerate(corr_columns) for b in corr_columns[i:]]
    aggs += [F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"corr__{a}__{b}")
             for a, b in pairs]
    rows = df.groupBy(*group_cols).agg(*aggs).collect()
    correlations = []
    for row in rows:
        for a, b in pairs:
            if a == b:
                continue
            va, vb, cab = row[f"corr__{a}__{a}"], row[f"corr__{b}__{b}"], row[f"corr__{a}__{b}"]
            ok = va is not None and vb is not None and va > 0 and vb > 0
            correlations.append((*key_of(row, group_cols), a, b, cab / (va * vb) ** 0.5 if ok else None))
    out = {}
    for name, (target, feature, _) in specs.items():
        models = LinearModels(list(group_cols), target, [feature])
        for row in rows:
            models.fits[key_of(row, group_cols)] = solve_from_moments(row, target, [feature],
                                                                      prefix=f"{name}__")
        out[name] = models
    return out, correlations


def payment_label(df: DataFrame) -> DataFrame:
    """Card and cash trips with label 0 for type 1 and 1 for type 2."""
    return (df.filter(payment_classes())
            .withColumn("label", (F.col("payment_type") == 2).cast("int")))


def fit_payment(df: DataFrame, group_cols: list[str], features: list[str] | None = None) -> LogisticModels:
    """Logistic P(type 2) per group over card and cash trips."""
    return fit_logistic(payment_label(df), group_cols, "label", features or ["total_amount"])


def fit_study_models(complete: DataFrame, group_cols: list[str]) -> StudyModels:
    return StudyModels(fit_trimmed_linear(complete, group_cols), fit_payment(complete, group_cols))


def evaluation_counts(df: DataFrame, group_cols: list[str], models: StudyModels) -> list:
    """One pass over ``df`` giving, per group and (true, predicted) payment
    type, the rows and each linear model's squared error sum and scored rows.

    The result is a handful of rows per group from which every class metric
    and both RMSEs follow.
    """
    scored = payment_scores(df, models.payment)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, linear in models.linear.items():
        pred = linear.prediction()
        aggs += [sum_squares(F.col(linear.target), pred).alias(f"{name}__sse"),
                 F.count(pred).alias(f"{name}__scored")]
    return (scored.groupBy(*group_cols, F.col("payment_type").alias("true_class"),
                           F.col("pred_payment").alias("predicted_class"))
            .agg(*aggs).collect())


def predicted_type(probability: Column) -> Column:
    """Type 2 when P(type 2) > 0.5, else type 1; null without a probability."""
    return F.when(probability > 0.5, F.lit(2)).when(probability <= 0.5, F.lit(1)).cast("int")


def linear_errors(df: DataFrame, group_cols: list[str], linear: dict[str, LinearModels]) -> DataFrame:
    """Per group and model: rows scored and RMSE, in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("n_eval")]
    for name, models in linear.items():
        pred = models.prediction()
        aggs.append(sum_squares(F.col(models.target), pred).alias(f"{name}__sse"))
        aggs.append(F.count(pred).alias(f"{name}__scored"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    structs = [F.struct(F.lit(name).alias("model"),
                        F.sqrt(F.col(f"{name}__sse") / F.col(f"{name}__scored")).alias("rmse"))
               for name in linear]
    return wide.select(*group_cols, "n_eval", F.inline(F.array(*structs)))


def payment_scores(df: DataFrame, payment: LogisticModels) -> DataFrame:
    p = payment.probability()
    return df.withColumn("p_type2", p).withColumn("pred_payment", predicted_type(F.col("p_type2")))


def payment_auc(df: DataFrame, group_cols: list[str], payment: LogisticModels) -> DataFrame:
    """Exact AUC of P(type 2) over the card and cash rows of ``df``, computed at once."""
    with kept_folded(payment_label(df), group_cols, payment.features, "label") as folded:
        return folded_auc(folded, payment)


def fit_payment_with_auc(df: DataFrame, group_cols: list[str]) -> tuple[LogisticModels, DataFrame]:
    """The fits of ``fit_payment`` and their in-sample AUC, from one read of ``df``."""
    with kept_folded(payment_label(df), group_cols, ["total_amount"], "label") as folded:
        payment = fit_folded(folded, group_cols, "label", ["total_amount"])
        return payment, folded_auc(folded, payment)


def folded_auc(folded: DataFrame, models: LogisticModels) -> DataFrame:
    """Exact AUC per group over the rows behind ``folded``: a row per group, computed before they are released."""
    scored = folded.withColumn("score", models.probability())
    auc = exact_auc(scored, models.group_cols, "score", models.label, weight_col=WEIGHT)
    return folded.sparkSession.createDataFrame(auc.collect(), auc.schema)


def payment_class_metrics(df: DataFrame, group_cols: list[str], payment: LogisticModels) -> DataFrame:
    scored = payment_scores(df, payment)
    return class_metrics(confusion_table(scored, group_cols, "payment_type", "pred_payment"), group_cols)


def logistic_counts(spark: SparkSession, payment: LogisticModels, group_ddl: str) -> DataFrame:
    rows = [(*key, fit.n_negative, fit.n_positive,
             None if fit.estimate is None else fit.estimate[0],
             None if fit.estimate is None else fit.estimate[1])
            for key, fit in payment.fits.items()]
    return spark.createDataFrame(rows, f"{group_ddl}, n_type1 bigint, n_type2 bigint, "
                                       "intercept double, slope double")
