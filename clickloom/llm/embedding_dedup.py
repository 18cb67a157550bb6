"""Near-duplicate detection for embeddings: E8 lattice LSH generates candidates and cosine similarity verifies them."""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from clickloom.functions.columns import all_not_null
from clickloom.llm.batches import slices
from clickloom.llm.lattice import LatticeHash
from clickloom.llm.links import SimilarityMeasure, link_similar_rows, row_key


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    recall: float = 0.999,
    embedding: str = "embedding",
    vec_id: str = "vec_id",
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id, n_links, component_id, kept`` for each row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``, their vectors have
    the same dimension, and their ``within`` columns are equal and non-null. A pair exactly at the threshold is found
    with probability ``recall`` regardless of table size. More similar pairs are more likely to be found, and identical
    vectors always are.

    ``n_links`` is the number of directly linked rows. ``component_id`` is the smallest id in the connected component,
    and ``kept`` flags the row with that id. Vectors that are null, empty or zero, or that contain a null or non-finite
    element, are never linked. Duplicate rows are linked to each other. Null ids sort last.
    """
    scope = when(all_not_null(*within), to_json(struct(*within)) if within else lit(""))
    content = struct(scope.alias("scope"), col(embedding).alias("vector"))
    contents = vectors.select(
        row_key(vec_id, content).alias("key"), content.alias("content")
    )
    max_scope_size = (
        contents.groupBy("content.scope").count().agg(F.max("count")).first()[0]
    )
    lattice = LatticeHash.for_recall(threshold, recall, max_scope_size or 0, seed)

    @arrow_udf("array<bigint>")
    def compute_cells(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assign_cells(batch[chunk], lattice)
                for chunk in slices(pc.list_value_length(batch))
            ]
        )

    hashed = contents.withColumn("cells", compute_cells("content.vector"))
    digest = unhex(md5(to_json("content")))
    signatures = hashed.select(
        "key",
        when(all_not_null("cells", "content.scope"), digest).alias("digest"),
        array_size("content.vector").alias("elements"),
        transform("cells", lambda cell: xxhash64(cell, "content.scope")).alias(
            "buckets"
        ),
    )
    measure = SimilarityMeasure(
        _cosine_similarities, threshold, halfway=math.cos(math.acos(threshold) / 2)
    )
    return link_similar_rows(signatures, contents, measure).select(
        col("key.id").alias(vec_id),
        "n_links",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def _assign_cells(vectors: pa.Array, lattice: LatticeHash) -> pa.Array:
    """Return the lattice cell keys of each vector, or null if it cannot be normalised."""
    cells = [None] * len(vectors)
    for row_indices, matrix in _group_by_dimension(vectors):
        for row_index, keys in zip(
            row_indices,
            lattice.cells(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)),
        ):
            cells[row_index] = keys
    return pa.array(cells, pa.list_(pa.int64()))


def _cosine_similarities(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with -1 where scopes or dimensions differ."""
    similarities = np.full((len(left), len(right)), -1.0)
    for (rows, left_matrix), (columns, right_matrix) in product(
        _group_by_dimension(left.field("vector")),
        _group_by_dimension(right.field("vector")),
    ):
        if left_matrix.shape[1] == right_matrix.shape[1]:
            squared_norm_products = np.outer(
                (left_matrix * left_matrix).sum(1), (right_matrix * right_matrix).sum(1)
            )
            similarities[np.ix_(rows, columns)] = (
                left_matrix @ right_matrix.T / np.sqrt(squared_norm_products)
            )
    scope_ids = (
        pa.concat_arrays([left.field("scope"), right.field("scope")])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.where(
        scope_ids[: len(left), None] == scope_ids[len(left) :], similarities, -1
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of the finite, non-zero vectors of each dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in set(dimensions.tolist()) - {0}:
        row_indices = np.flatnonzero(dimensions == dim)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(-1, dim)
        )
        max_abs = np.abs(matrix).max(1)
        is_valid = (max_abs > 0) & (max_abs < np.inf)
        if is_valid.any():
            yield row_indices[is_valid], np.ldexp(
                matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )
