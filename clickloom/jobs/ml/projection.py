"""PCA dimensionality reduction and its effect on classifier accuracy."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickloom.jobs.ml.classifiers import SCALED_COL, fit_scaler, predicted_class
from clickloom.jobs.ml.evaluation import measure
from clickloom.jobs.ml.models import TrainingResult, fit_model
from clickloom.jobs.ml.samples import VECTOR_COL
from clickloom.plans.scratch import cached

_CLASSIFIER_INPUTS = {"full": SCALED_COL, "reduced": "components"}


def train_projection(samples: DataFrame, num_components: int = 3) -> TrainingResult:
    """Standardise, apply PCA, and fit a logistic regression on each of the full and reduced feature sets.

    A principal component's sign is arbitrary, so each is oriented to make its largest-magnitude loading positive.
    """
    with cached(samples.select(VECTOR_COL, "label")) as train_df:
        scaler = fit_scaler(train_df)
        pca = PCA(k=num_components, inputCol=SCALED_COL, outputCol="unturned").fit(
            scaler.transform(train_df)
        )
        signs = [
            np.sign(component[np.abs(component).argmax()])
            for component in pca.pc.toArray().T
        ]
        sign_flip = ElementwiseProduct(
            scalingVec=Vectors.dense(signs), inputCol="unturned", outputCol="components"
        )
        projected = PipelineModel([scaler, pca, sign_flip]).transform(train_df)
        classifiers = [
            fit_model(
                LogisticRegression(featuresCol=features_col, predictionCol=name),
                projected,
            )
            .setRawPredictionCol("")
            .setProbabilityCol("")
            for name, features_col in _CLASSIFIER_INPUTS.items()
        ]
        model = PipelineModel([scaler, pca, sign_flip, *classifiers])
        accuracies = {
            f"accuracy_{name}": expr(f"avg(double({name} = label))")
            for name in _CLASSIFIER_INPUTS
        }
        report = measure(model.transform(train_df), accuracies)
    return TrainingResult(
        model,
        {**report, "explained_variance": pca.explainedVariance.toArray().tolist()},
    )


def project(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Return each sample's principal component scores ``pc1, pc2, ...`` and both classifiers' predictions."""
    component_scores = vector_to_array(col("components"))
    return model.transform(samples).select(
        "sample_id",
        "label",
        *(
            component_scores[index].alias(f"pc{index + 1}")
            for index in range(model.stages[1].getK())
        ),
        *(
            predicted_class(name).alias(f"predicted_{name}")
            for name in _CLASSIFIER_INPUTS
        ),
    )
