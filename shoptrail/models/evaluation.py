"""Backtest results and metrics for evaluating predictions on held-out data."""

from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

Metrics = dict[str, float | None]


class Backtest(NamedTuple):
    """A model's predictions and evaluation metrics for the held-out period; undefined metrics are None."""

    predictions: DataFrame
    quality: Metrics


def evaluate_probabilities(
    scored: DataFrame, probability_col: str, label_col: str
) -> Metrics:
    """Evaluate the ranking (``auc``) and accuracy (``brier_score``) of probabilities against a boolean label."""
    scores_and_labels = scored.selectExpr(
        f"{probability_col} AS score", f"double({label_col}) AS label"
    )
    metrics = scores_and_labels.selectExpr(
        "avg(score) AS predicted_share",
        "avg(label) AS actual_share",
        "avg(pow(score - label, 2)) AS brier_score",
    ).first()
    has_both_classes = metrics.actual_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        "auc": evaluator.evaluate(scores_and_labels) if has_both_classes else None,
        **metrics.asDict(),
    }


def evaluate_forecast(
    scored: DataFrame, prediction_col: str, baseline_col: str, actual_col: str
) -> Metrics:
    """Compute the mean absolute error of a forecast and its baseline, and the ratio of predicted to actual totals."""
    metrics = scored.selectExpr(
        f"avg(abs({prediction_col} - {actual_col})) AS mean_absolute_error",
        f"avg(abs({baseline_col} - {actual_col})) AS baseline_error",
        f"try_divide(sum({prediction_col}), sum({actual_col})) AS total_ratio",
    )
    return metrics.first().asDict()
