"""Evaluate a model against a naive baseline on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.sources.reports import save_json, save_table

log = logging.getLogger(__name__)


def compute_error_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the MAE and RMSE of ``prediction_col`` and the ``baseline`` column."""

    def build_metrics(prefix: str, estimate_col: str) -> list[Column]:
        error = F.col(estimate_col) - F.col(label_col)
        return [
            F.avg(F.abs(error)).alias(f"{prefix}_mae"),
            F.sqrt(F.avg(error * error)).alias(f"{prefix}_rmse"),
        ]

    return predictions.agg(
        F.count(label_col).alias("test_rows"),
        *build_metrics("model", prediction_col),
        *build_metrics("baseline", "baseline"),
    )


def save_evaluation(
    predictions: DataFrame, label_col: str, prediction_col: str, folder: str
) -> DataFrame:
    """Write ``predictions`` and their ``errors`` under ``folder``, and return the predictions."""
    saved_predictions = save_table(predictions, f"{folder}/predictions")
    metrics = save_json(
        compute_error_metrics(saved_predictions, label_col, prediction_col),
        f"{folder}/errors",
    )
    log.info("Test errors of %s: %s", prediction_col, metrics.first().asDict())
    return saved_predictions.drop("baseline")
