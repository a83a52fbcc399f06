"""Model evaluation as Spark aggregates.

Every classification metric comes from one confusion table per group, which
is tiny (classes x classes), so all of them share a single pass over the
scored rows. Regression error is one aggregate per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.ranking import exact_auc

__all__ = ["rmse", "confusion_table", "class_metrics", "exact_auc", "sum_squares"]


def sum_squares(target: Column, prediction: Column) -> Column:
    diff = target.cast("double") - prediction
    return F.sum(diff * diff)


def rmse(df: DataFrame, group_cols: list[str], target: str, prediction: Column) -> DataFrame:
    """Root mean squared error per group over rows with a prediction."""
    scored = df.withColumn("_pred", prediction).filter(F.col("_pred").isNotNull())
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        sum_squares(F.col(target), F.col("_pred")).alias("_sse"))
    return agg.select(*group_cols, "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))


def confusion_table(df: DataFrame, group_cols: list[str], true_col: str, pred_col: str) -> DataFrame:
    """Rows per (group, true class, predicted class) that occur."""
    return (df.groupBy(*group_cols, F.col(true_col).alias("true_class"),
                       F.col(pred_col).alias("predicted_class"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_metrics(confusion: DataFrame, group_cols: list[str]) -> DataFrame:
    """Accuracy and class-share-weighted F1, precision and recall per group.

    A class that is never predicted has precision 0; F1 is 0 when precision
    and recall are both 0. Classes that occur only as predictions weigh 0.
    """
    cls = [*group_cols, "class"]
    truth = (confusion.groupBy(*group_cols, F.col("true_class").alias("class"))
             .agg(F.sum("n").alias("true_n"),
                  F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("n"))
                        .otherwise(0)).alias("tp")))
    predicted = (confusion.groupBy(*group_cols, F.col("predicted_class").alias("class"))
                 .agg(F.sum("n").alias("pred_n")))
    per_class = truth.join(predicted, cls, "left")
    precision = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("true_n")
    per_class = per_class.select(*cls, "true_n", "tp", precision.alias("precision"),
                                 recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    per_class = per_class.withColumn("f1", f1)
    agg = per_class.groupBy(*group_cols).agg(
        F.sum("true_n").alias("n"), F.sum("tp").alias("_tp"),
        F.sum(F.col("true_n") * F.col("f1")).alias("_f1"),
        F.sum(F.col("true_n") * F.col("precision")).alias("_precision"),
        F.sum(F.col("true_n") * F.col("recall")).alias("_recall"))
    n = F.col("n").cast("double")
    return agg.select(*group_cols, "n",
                      (F.col("_tp") / n).alias("accuracy"),
                      (F.col("_f1") / n).alias("weighted_f1"),
                      (F.col("_precision") / n).alias("weighted_precision"),
                      (F.col("_recall") / n).alias("weighted_recall"))
