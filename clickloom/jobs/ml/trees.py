"""Decision trees and random forests over numeric and categorical features.

``categorical`` maps a feature index to its number of categories, which are encoded from 0. Any other value of
that feature is assigned to an extra "unknown" category during both training and scoring.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from clickloom.jobs.ml.evaluation import MetricsFn, class_metrics, error_metrics
from clickloom.jobs.ml.models import TrainingResult, fit_model, build_training_result
from clickloom.jobs.ml.samples import FEATURE_COUNT, SEED

_ENCODED_COL = "coded"


def train_tree(
    samples: DataFrame,
    categorical: Mapping[int, int] | None = None,
    impurity: str = "gini",
    depth: int = 5,
    max_bins: int = 32,
    width: int = FEATURE_COUNT,
) -> TrainingResult:
    """Train a decision tree classifier that adds ``prediction`` and ``leaf``. The report lists its decision rules."""
    estimator = DecisionTreeClassifier(
        impurity=impurity, maxDepth=depth, maxBins=max_bins, leafCol="leaf", seed=SEED
    )
    return _train(estimator, samples, categorical or {}, width)


def train_forest(
    samples: DataFrame,
    categorical: Mapping[int, int] | None = None,
    num_trees: int = 3,
    impurity: str = "entropy",
    depth: int = 3,
    max_bins: int = 32,
    feature_subset: str = "sqrt",
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> TrainingResult:
    """Train a random forest classifier on bootstrap samples.

    ``feature_subset`` sets the size of the random feature subset considered at each split, e.g. ``"0.5"``.
    """
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        impurity=impurity,
        maxDepth=depth,
        maxBins=max_bins,
        featureSubsetStrategy=feature_subset,
        seed=seed,
    )
    return _train(estimator, samples, categorical or {}, width)


def train_regression_forest(
    samples: DataFrame,
    categorical: Mapping[int, int] | None = None,
    num_trees: int = 20,
    depth: int = 5,
    seed: int = SEED,
    width: int = FEATURE_COUNT,
) -> TrainingResult:
    """Train a random forest regressor that predicts ``response`` by averaging its trees' predictions."""
    estimator = RandomForestRegressor(
        labelCol="response", numTrees=num_trees, maxDepth=depth, seed=seed
    )
    return _train(estimator, samples, categorical or {}, width, error_metrics)


def _train(
    estimator: Estimator,
    samples: DataFrame,
    categorical: Mapping[int, int],
    width: int,
    metrics_fn: MetricsFn = class_metrics,
) -> TrainingResult:
    feature_cols = [f"x{index}" for index in range(width)]
    features_sql = ", ".join(
        f"{_encode_feature_sql(index, categorical)} AS {name}"
        for index, name in enumerate(feature_cols)
    )
    encoders = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=feature_cols, outputCol=_ENCODED_COL),
    ]
    # Tree estimators identify categorical features from the vector column's metadata.
    nominal_attrs = [
        {"idx": index, "num_vals": num_categories + 1}
        for index, num_categories in categorical.items()
    ]
    metadata = {
        "ml_attr": {
            "num_attrs": width,
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
    }
    train_df = (
        PipelineModel(encoders)
        .transform(samples.filter("NOT held_out"))
        .withMetadata(_ENCODED_COL, metadata)
    )
    model = fit_model(estimator.setFeaturesCol(_ENCODED_COL), train_df)
    return build_training_result(
        [*encoders, model],
        samples,
        metrics_fn,
        rules=model.toDebugString.splitlines()[1:],
    )


def _encode_feature_sql(index: int, categorical: Mapping[int, int]) -> str:
    value = f"features[{index}]"
    if index not in categorical:
        return value
    num_categories = categorical[index]
    return f"if({value} >= 0 AND {value} < {num_categories} AND {value} % 1 = 0, {value}, {num_categories})"
