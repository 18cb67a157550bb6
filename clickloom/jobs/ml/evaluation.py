"""Evaluation metrics for predictions. A metric is null when its denominator is 0."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from clickloom.functions.columns import ColumnOrName, as_column, explode_rows, is_finite

# Maps a prediction column to aggregate expressions keyed by metric name.
MetricsFn = Callable[[ColumnOrName], dict[str, Column]]


def class_metrics(
    predicted: ColumnOrName, classes: Sequence[int] = (0, 1)
) -> dict[str, Column]:
    """Build classification metric aggregates that compare ``predicted`` with ``label``.

    A null prediction is an abstention. It lowers coverage and recall, but neither accuracy nor precision.
    """
    predicted = as_column(predicted)
    label = col("label")
    is_correct = predicted == label
    prediction_count = count(predicted)
    metrics = {
        "accuracy": try_divide(count_if(is_correct), prediction_count),
        "error_rate": try_divide(count_if(~is_correct), prediction_count),
        "coverage": try_divide(prediction_count, count("*")),
    }
    for class_label in classes:
        true_positives = count_if(is_correct & (label == class_label))
        metrics[f"precision_{class_label}"] = try_divide(
            true_positives, count_if(predicted == class_label)
        )
        metrics[f"recall_{class_label}"] = try_divide(
            true_positives, count_if(label == class_label)
        )
    return metrics


def error_metrics(estimate: ColumnOrName) -> dict[str, Column]:
    """Build MSE and MAE aggregates of ``estimate`` against ``response``, ignoring non-finite responses."""
    error = when(is_finite("response"), as_column(estimate) - col("response"))
    return {"mse": avg(error * error), "mae": avg(F.abs(error))}


def measure(
    predictions: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, float | None]:
    return dict(zip(metrics, predictions.agg(*metrics.values()).first()))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ``metric, score`` rows from ``label, predicted, response, estimate`` in a single pass."""
    metrics = class_metrics("predicted") | error_metrics("estimate")
    return predictions.select(explode_rows(["metric", "score"], metrics.items()))
