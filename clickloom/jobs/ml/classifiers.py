"""Classifiers that predict ``label``. Samples marked ``held_out`` form the test set and the rest the training set."""

from typing import Literal

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get

from clickloom.jobs.ml.evaluation import class_metrics
from clickloom.jobs.ml.models import (
    TrainingResult,
    fit_model,
    get_linear_coefficients,
    build_training_result,
)
from clickloom.jobs.ml.samples import VECTOR_COL

SCALED_COL = "scaled"

Scaling = Literal["standard", "min_max"]


def predicted_class(prediction_col: str = "prediction") -> Column:
    return col(prediction_col).cast("int")


def positive_class_score(scores_col: str) -> Column:
    """Extract the class 1 score from a model's ``probability`` or ``rawPrediction`` vector."""
    return vector_to_array(col(scores_col))[1]


def with_probability(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``probability`` with its class 1 value; add ``predicted`` and ``flagged`` (at or above ``threshold``)."""
    probability = positive_class_score("probability")
    return predictions.withColumns(
        {
            "probability": probability,
            "predicted": predicted_class(),
            "flagged": probability >= threshold,
        }
    )


def with_interaction(
    samples: DataFrame, left_index: int = 0, right_index: int = 1
) -> DataFrame:
    """Set ``vector`` to two features and their product, ``interaction``, to allow a nonlinear decision boundary."""
    left = get("features", left_index)
    right = get("features", right_index)
    product = left * right
    return samples.withColumns(
        {
            "interaction": product,
            VECTOR_COL: array_to_vector(array(left, right, product)),
        }
    )


def fit_scaler(samples: DataFrame, scaling: Scaling = "standard") -> Model:
    """Fit a feature scaler that adds the ``scaled`` column."""
    scaler = {"standard": StandardScaler(withMean=True), "min_max": MinMaxScaler()}[
        scaling
    ]
    return scaler.setParams(inputCol=VECTOR_COL, outputCol=SCALED_COL).fit(samples)


def train_logistic(
    samples: DataFrame,
    l2: float = 0.0,
    scaling: Scaling | None = None,
    fit_intercept: bool = True,
) -> TrainingResult:
    """Train a logistic regression model. The ``l2`` penalty applies to the feature weights after ``scaling``."""
    scalers = [fit_scaler(samples, scaling)] if scaling else []
    # Spark's built-in standardisation speeds up fitting, but with regularisation it would change what is penalised.
    estimator = LogisticRegression(
        featuresCol=SCALED_COL if scaling else VECTOR_COL,
        regParam=l2,
        fitIntercept=fit_intercept,
        standardization=not l2,
    )
    model = fit_model(
        estimator, PipelineModel(scalers).transform(samples.filter("NOT held_out"))
    )
    return build_training_result(
        [*scalers, model], samples, class_metrics, **get_linear_coefficients(model)
    )


def train_svm(
    samples: DataFrame,
    l2: float = 0.01,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
) -> TrainingResult:
    """Train a linear support vector classifier on standardised features. ``rawPrediction`` holds the margin."""
    scaler = fit_scaler(samples)
    estimator = LinearSVC(
        featuresCol=SCALED_COL,
        regParam=l2,
        maxIter=max_iterations,
        tol=tolerance,
        standardization=False,
    )
    model = fit_model(estimator, scaler.transform(samples.filter("NOT held_out")))
    return build_training_result(
        [scaler, model], samples, class_metrics, **get_linear_coefficients(model)
    )


def train_naive_bayes(samples: DataFrame, smoothing: float = 1.0) -> TrainingResult:
    """Train a multinomial naive Bayes classifier. Features must be non-negative."""
    training_samples = samples.filter("NOT held_out")
    model = NaiveBayes(featuresCol=VECTOR_COL, smoothing=smoothing).fit(
        training_samples
    )
    if model.numClasses > 1:
        return build_training_result([model], samples, class_metrics)
    # Spark predicts the index of a class among those seen in training, which is 0 even if it only saw class 1.
    constant_predictor = SQLTransformer(
        statement=f"SELECT *, {training_samples.first()['label']}d AS prediction FROM __THIS__"
    )
    return build_training_result([constant_predictor], samples, class_metrics)
