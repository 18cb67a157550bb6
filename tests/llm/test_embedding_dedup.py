import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickloom.llm import links, queries
from clickloom.llm.embedding_dedup import embedding_components
from clickloom.llm.lattice import ROOTS, LatticeHash, nearest_points
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, brute_force_connected_components
from tests.support import assert_rows, append_to_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(vectors, similarities, rng):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    similarities = np.reshape(similarities, (-1, 1))
    return similarities * vectors + np.sqrt(1 - similarities**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    centres = nearest_points(points)
    assert ROOTS.shape == (240, 8) and ((ROOTS**2).sum(1) == 2).all()
    assert (
        (centres.sum(1) % 2 == 0).all()
        and (centres % 1 == centres[:, :1] % 1).all()
        and (centres % 0.5 == 0).all()
    )
    assert ((points - centres) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("size", [1_000, 100_000, 10_000_000])
def test_recall_at_threshold_holds_across_dataset_sizes(size):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.for_recall(0.93, 0.99, size)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))

    def measure_collision_rate(similarity):
        pairs = zip(
            lattice.cells(vectors),
            lattice.cells(make_vectors_with_similarity(vectors, similarity, rng)),
        )
        return np.mean(
            [
                not set(left_cells).isdisjoint(right_cells)
                for left_cells, right_cells in pairs
            ]
        )

    assert measure_collision_rate(0.93) > 0.975
    assert measure_collision_rate(0) < 300 / size + 0.001


def test_near_duplicates_and_large_cluster_match_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_NODES", 32)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 64)))
    neighbours = make_vectors_with_similarity(
        base_vectors, rng.uniform(0.9, 1, 150), rng
    )
    cluster = make_vectors_with_similarity(base_vectors[[0] * 200], 0.99, rng)
    vectors = np.vstack(
        [base_vectors, 3 * neighbours, cluster, base_vectors[:40]]
    ).astype(np.float32)
    labels = np.concatenate([np.arange(300) % 3, [0] * 200, np.arange(40) % 2])
    ids = rng.permutation(len(vectors)).tolist()
    append_to_table(tmp_path, "embeddings", zip(ids, vectors.tolist(), labels.tolist()))

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    expected = brute_force_connected_components(
        ids, (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    )
    assert_rows(
        queries.embedding_duplicates(spark, str(tmp_path)),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        ((20 + i, vector, 0), (20 + i, 0, 20 + i, True))
        for i, vector in enumerate(invalid_vectors)
    ]
    cases += [
        ((1, [1.0, 0.0], 0), (1, 4, 1, True)),
        ((2, [1e300, 1e298], 0), (2, 4, 1, False)),
        ((2, [1e300, 1e298], 0), (2, 4, 1, False)),
        ((3, [1e-320, 0.0], 0), (3, 4, 1, False)),
        ((None, [1.0, 0.0], 0), (None, 4, 1, False)),
        ((4, [1.0, 0.0, 0.0], 0), (4, 0, 4, True)),
        ((5, [-1.0, 0.0], 0), (5, 0, 5, True)),
        ((6, [1.0, 0.0], 1), (6, 0, 6, True)),
        ((7, [1.0, 0.0], None), (7, 0, 7, True)),
        ((8, [1.0, 0.0], None), (8, 0, 8, True)),
    ]
    vectors = table(VECTOR_SCHEMA, [row for row, _ in cases]).withColumns(
        {c: lit(0) for c in CONFLICTING_COLUMN_NAMES if c != "label"}
    )
    assert_rows(
        embedding_components(vectors, within=["label"]),
        [expected for _, expected in cases],
    )


def test_compares_all_rows_without_grouping_columns(table):
    vectors = table(VECTOR_SCHEMA, [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], None)])
    assert_rows(embedding_components(vectors), [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_table(table):
    assert embedding_components(table(VECTOR_SCHEMA, []), within=["label"]).isEmpty()
