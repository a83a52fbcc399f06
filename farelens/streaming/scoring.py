"""Scoring rows as they arrive with per-vintage models fitted beforehand.

The models are fitted on the whole training tables before the stream first
starts, stored beside its checkpoint and inlined into the streaming projection
as constants. A restart reads the stored ones. Predictions
go to a parquet file sink, whose commit log makes each micro-batch's files
visible exactly once, so after a stop and restart every ID is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.linear import LinearModels
from farelens.operators.logistic import LogisticModels
from farelens.plans import payments, tips
from farelens.plans.payments import SCORING_TABLE as GREEN_SCORING
from farelens.plans.payments import fit_payment_models, score_payments
from farelens.plans.tips import SCORING_TABLE as YELLOW_SCORING
from farelens.plans.tips import fit_tip_models, score_tips
from farelens.session import job_path
from farelens.streaming.models import keep_models
from farelens.streaming.runner import FILES_PER_BATCH, read_stream, run_until_caught_up


def _score_stream(spark: SparkSession, predictions: DataFrame, path: str, name: str) -> DataFrame:
    writer = (predictions.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", f"{path}/_checkpoint")
              .option("path", f"{path}/predictions")
              .queryName(name))
    run_until_caught_up(writer)
    return spark.read.schema(predictions.schema).parquet(f"{path}/predictions")


def yellow_tip_predictions_stream(spark: SparkSession, root: str, output: str | None = None,
                                  files_per_batch: int = FILES_PER_BATCH, refit: bool = False) -> DataFrame:
    """Tip predictions for yellow scoring rows as they arrive; ``refit`` fits new models for those still to come."""
    path = output or job_path(spark, "yellow_tip_predictions_stream", root)
    empty = LinearModels(["vintage"], tips.TARGET, tips.FEATURES)
    models = keep_models(spark, f"{path}/models", lambda: fit_tip_models(spark, root), empty, refit)
    scored = score_tips(read_stream(spark, root, YELLOW_SCORING, files_per_batch), models)
    return _score_stream(spark, scored, path, "yellow_tip_predictions_stream")


def green_payment_predictions_stream(spark: SparkSession, root: str, output: str | None = None,
                                     files_per_batch: int = FILES_PER_BATCH, refit: bool = False) -> DataFrame:
    """Predicted payment types for green scoring rows as they arrive; ``refit`` fits new models for those still to come."""
    path = output or job_path(spark, "green_payment_predictions_stream", root)
    empty = LogisticModels(["vintage"], "label", payments.FEATURES)
    models = keep_models(spark, f"{path}/models", lambda: fit_payment_models(spark, root), empty, refit)
    scored = score_payments(read_stream(spark, root, GREEN_SCORING, files_per_batch), models).drop("p_type2")
    return _score_stream(spark, scored, path, "green_payment_predictions_stream")
