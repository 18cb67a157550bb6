"""Two-model voting ensemble that emits an up or down signal only when both models agree."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from clickloom.functions.vectors import is_valid_vector
from clickloom.jobs.ml.classifiers import SCALED_COL, fit_scaler, positive_class_score
from clickloom.jobs.ml.evaluation import class_metrics, measure
from clickloom.jobs.ml.models import TrainingResult, fit_model
from clickloom.jobs.ml.samples import (
    FEATURE_COUNT,
    SEED,
    VECTOR_COL,
    Balance,
    prepare_valid_samples,
)
from clickloom.plans.scratch import cached

VOTE_THRESHOLD = 0.55


def train_ensemble(
    samples: DataFrame,
    num_components: int = 5,
    l2: float = 0.4,
    num_trees: int = 3,
    depth: int = 2,
    seed: int = SEED,
) -> TrainingResult:
    """Standardise, balance the classes and apply PCA, then fit a logistic regression and a random forest regressor."""
    with cached(samples.select("sample_id", "label", VECTOR_COL)) as train_df:
        scaler = fit_scaler(train_df)
        balance = Balance.of(train_df)
        scaled = scaler.transform(train_df)
        pca = PCA(k=num_components, inputCol=SCALED_COL, outputCol="components").fit(
            balance.apply(scaled)
        )
        projected = pca.transform(scaled).withColumn("copies", balance.copies())
        logistic = LogisticRegression(
            featuresCol="components", weightCol="copies", regParam=l2
        )
        forest = RandomForestRegressor(
            featuresCol="components",
            predictionCol="forest_score",
            numTrees=num_trees,
            maxDepth=depth,
            seed=seed,
        )
        base_models = [
            fit_model(logistic, projected),
            fit_model(forest, balance.apply(projected)),
        ]
        model = PipelineModel([scaler, pca, *base_models])
        predicted_label = expr("CASE verdict WHEN 1 THEN 1 WHEN -1 THEN 0 END")
        return TrainingResult(
            model,
            measure(predict_ensemble(model, train_df), class_metrics(predicted_label)),
        )


def predict_ensemble(
    model: PipelineModel, samples: DataFrame, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Add both models' positive-class scores and a ``verdict``: 1 or -1 if both vote that way, otherwise 0."""

    def to_vote(score_col: str) -> Column:
        return (
            when(col(score_col) > threshold, 1)
            .when(col(score_col) < 1 - threshold, -1)
            .otherwise(0)
        )

    logistic_vote = to_vote("logistic_score")
    verdict = when(logistic_vote == to_vote("forest_score"), logistic_vote).otherwise(0)
    scored = model.transform(samples).withColumn(
        "logistic_score", positive_class_score("probability")
    )
    return scored.select(
        *samples.columns, "logistic_score", "forest_score", verdict.alias("verdict")
    )


def score_points(
    model: PipelineModel, points: DataFrame, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Run :func:`predict_ensemble` on ``sample_id, features`` rows.

    ``status`` is ``scored``, or ``rejected`` if the feature vector is invalid.
    """
    points = points.select("sample_id", "features")
    scored = predict_ensemble(
        model, prepare_valid_samples(points), threshold
    ).withColumn("status", lit("scored"))
    rejected = points.filter(
        ~is_valid_vector("features", FEATURE_COUNT).eqNullSafe(True)
    )
    return scored.select(
        "sample_id", "status", "logistic_score", "forest_score", "verdict"
    ).unionByName(
        rejected.select("sample_id", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )
