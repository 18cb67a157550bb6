"""Training results, and persistence of models and reports."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.ml.evaluation import MetricsFn, measure
from clickloom.sources.storage import StoragePath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, which scores samples with ``transform``, and a report of its parameters and metrics."""

    model: PipelineModel
    report: dict[str, Any]

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.save(f"{folder}/model")
        save_report(spark, self.report, folder)


def fit_model(estimator: Estimator, train_df: DataFrame) -> Model:
    return drop_training_summary(estimator.fit(train_df), train_df.sparkSession)


def drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop the training summary. It references the SparkSession, which scoring would try to serialise to every task."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def build_training_result(
    stages: list[Transformer],
    samples: DataFrame,
    metrics_fn: MetricsFn,
    **model_info: Any,
) -> TrainingResult:
    """Assemble fitted stages into a pipeline model, and report ``model_info`` along with its holdout metrics."""
    model = PipelineModel(stages)
    holdout_metrics = measure(
        model.transform(samples.filter("held_out")), metrics_fn("prediction")
    )
    return TrainingResult(model, {**model_info, "held_out": holdout_metrics})


def get_linear_coefficients(model: Model) -> dict[str, Any]:
    return {
        "weights": model.coefficients.toArray().tolist(),
        "intercept": model.intercept,
    }


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/model")


def save_report(spark: SparkSession, report: dict[str, Any], folder: str) -> None:
    """Log a report and write it to ``report.json``."""
    report_json = json.dumps(report, indent=2)
    logger.info("report in %s:\n%s", folder, report_json)
    StoragePath(spark, f"{folder}/report.json").write_text(report_json)
