"""K-means clustering and nearest-centroid assignment."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, get, least, lit, pmod, sqrt, xxhash64

from clickloom.functions.vectors import squared_distance
from clickloom.jobs.ml.models import TrainingResult, fit_model
from clickloom.jobs.ml.samples import SEED, VECTOR_COL
from clickloom.plans.scratch import materialize

# Approximate number of centroids sent to the executors in each pass.
CENTROIDS_PER_PASS = 10_000


def train_kmeans(
    samples: DataFrame, n_clusters: int = 2, max_iterations: int = 100, seed: int = SEED
) -> TrainingResult:
    estimator = KMeans(
        featuresCol=VECTOR_COL,
        predictionCol="cluster_id",
        k=n_clusters,
        maxIter=max_iterations,
        seed=seed,
    )
    model = fit_model(estimator, samples)
    return TrainingResult(PipelineModel([model]), {"centres": _get_centroids(model)})


def assign_clusters(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Assign each sample to its nearest centroid, returning ``sample_id, cluster_id, distance``."""
    assigned_centroid = get(lit(_get_centroids(model.stages[-1])), "cluster_id")
    distance = sqrt(squared_distance("features", assigned_centroid))
    return model.transform(samples).select(
        "sample_id", "cluster_id", distance.alias("distance")
    )


def _get_centroids(model: KMeansModel) -> list[list[float]]:
    return [centroid.tolist() for centroid in model.clusterCenters()]


def with_nearest_centroid(
    df: DataFrame,
    vector_col: str,
    centroids: DataFrame,
    centroids_per_pass: int = CENTROIDS_PER_PASS,
) -> DataFrame:
    """Add the ``centre_id`` and ``distance`` of the nearest centroid, breaking ties by the smaller ID.

    ``centroids`` has the columns ``centre_id, centre``. Large centroid sets are sent to the executors in several
    passes, and ``df`` is never shuffled. The result is empty if there are no centroids.
    """
    centroids = materialize(centroids.select("centre_id", "centre"))
    n_passes = math.ceil(centroids.count() / centroids_per_pass)
    match_type = (
        f"struct<distance double, centre_id {dict(centroids.dtypes)['centre_id']}>"
    )
    assignments = df.filter(lit(n_passes > 0)).withColumn(
        "_nearest", lit(None).cast(match_type)
    )
    for pass_index in range(n_passes):
        if centroid_batch := centroids.filter(
            pmod(xxhash64("centre_id"), lit(n_passes)) == pass_index
        ).collect():
            nearest = _make_nearest_centroid_finder(sorted(centroid_batch), match_type)(
                vector_col
            )
            assignments = (
                materialize(assignments) if pass_index else assignments
            ).withColumn("_nearest", least("_nearest", nearest))
    return assignments.select(*df.columns, "_nearest.centre_id", "_nearest.distance")


def _make_nearest_centroid_finder(
    centroids: list[Row], match_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that returns the nearest centroid's distance and ID. Ties go to the first centroid."""
    ids, points = (np.array(column) for column in zip(*centroids))

    def find_nearest(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        min_sq_distances = np.full(len(matrix), np.inf)
        nearest_indices = np.zeros(len(matrix), int)
        for index, point in enumerate(points):
            sq_distances = np.square(matrix - point).sum(axis=1)
            nearest_indices[sq_distances < min_sq_distances] = index
            min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        return pa.StructArray.from_arrays(
            [np.sqrt(min_sq_distances), ids[nearest_indices]], ["distance", "centre_id"]
        )

    return arrow_udf(find_nearest, match_type)
