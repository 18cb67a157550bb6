"""Tests for the ML jobs that have exact expected results."""

import math
from collections import Counter

import numpy as np
import pytest

from clickloom.jobs.ml import (
    baskets,
    clusters,
    evaluation,
    formats,
    queries,
    regression,
    samples,
    sql,
    terms,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    parametrize_queries,
    append_to_table,
    collect_sorted_rows,
)

POINT_QUERIES = [
    (queries.feature_scaling, sql.SCALED_FEATURES),
    (queries.balance_classes, sql.BALANCED_CLASSES),
    (queries.matrix_stats, sql.MATRIX_STATISTICS),
]
OTHER_QUERIES = [
    (queries.feature_matrix_transpose, sql.TRANSPOSED_MATRIX),
    (queries.vector_features, sql.EMBEDDING_FEATURES),
    (queries.line_fit_by_group, sql.SUPPLIER_REGRESSIONS),
    (queries.frequent_category_sets, sql.FREQUENT_CATEGORY_SETS),
]

EDGE_CASE_POINTS = [
    *(
        (
            sample_id,
            0.0,
            None,
            [0.1] * 6 + [float(sample_id * feature) for feature in range(6)],
        )
        for sample_id in (9, -2, 4)
    ),
    (5, 1.0, None, [float("nan")] * 12),
    (6, 1.0, None, [None] * 12),
    (7, 2.0, None, [1.0]),
    (8, None, None, None),
]


@parametrize_queries(POINT_QUERIES + OTHER_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(POINT_QUERIES)
@pytest.mark.parametrize("rows", [EDGE_CASE_POINTS, EDGE_CASE_POINTS[:1], []], ids=len)
def test_matches_sql_on_edge_cases(spark, tmp_path, query, expected, rows):
    append_to_table(tmp_path, "labeled_points", rows)
    assert_matches_sql(query(spark, tmp_path), expected, tmp_path, allow_empty=not rows)


def test_oversampling_generates_all_copies_under_extreme_imbalance(spark):
    imbalanced_df = spark.range(4202).selectExpr(
        "id AS sample_id", "double(id = 0) AS label"
    )
    oversampled_df = samples.Balance.of(imbalanced_df).apply(imbalanced_df)
    assert_rows(
        oversampled_df.filter("label = 1").select("copy_no"),
        zip(range(1, 5 * 4201 + 1)),
    )


def test_split_assigns_20_percent_of_each_label_to_test_set(spark):
    rows = collect_sorted_rows(queries.random_split(spark, data_dir()))
    test_counts = Counter(label for _, label, split in rows if split == "test")
    assert all(
        abs(test_counts[label] - n / 5) <= 2 * math.sqrt(n)
        for label, n in Counter(row[1] for row in rows).items()
    )


def test_ols_requires_two_distinct_x_values(table):
    points = table(
        "g int, x double, y double",
        [(1, 0.1, 1.0), (1, 0.1, 2.0), (2, 0.0, 1.0), (2, 2.0, 5.0)],
    )
    assert_rows(
        regression.fit_ols_by_group(points, "g", "x", "y"),
        [(1, 2, None, None, None), (2, 2, 2.0, 1.0, 0.0)],
    )


def test_itemset_at_exactly_min_support_is_frequent(table):
    orders = table(
        "items array<bigint>",
        [([10, 9],)] * 7 + [([1],)] * 6 + [([item],) for item in range(20, 107)],
    )
    assert_rows(
        baskets.find_frequent_itemsets(orders, 0.07),
        [("9", 1, 7), ("10", 1, 7), ("9,10", 2, 7)],
    )
    assert baskets.find_frequent_itemsets(orders.limit(0)).isEmpty()


@pytest.mark.parametrize("centres_per_pass", [100, 4])
def test_nearest_centroid_matches_brute_force(table, centres_per_pass):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 4, (40, 2)).astype(float)
    centroids = rng.integers(0, 4, (10, 2)).astype(float)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    points_df = table("id int, v array<double>", enumerate(points.tolist()))
    centroids_df = table(
        "centre_id int, centre array<double>", enumerate(centroids.tolist())
    )
    assigned_df = clusters.with_nearest_centroid(
        points_df, "v", centroids_df, centres_per_pass
    ).drop("v")
    assert_rows(
        assigned_df,
        zip(range(40), distances.argmin(1).tolist(), distances.min(1).tolist()),
    )
    assert clusters.with_nearest_centroid(
        points_df, "v", centroids_df.limit(0)
    ).isEmpty()


def test_abstentions_lower_recall_but_not_precision(table):
    rows = [
        (1.0, 1, 1.0, 3.0),
        (1.0, None, 2.0, 1.0),
        (0.0, 1, float("nan"), 0.0),
        (1.0, 1, None, 0.0),
    ]
    metrics = evaluation.evaluate(
        table("label double, predicted int, response double, estimate double", rows)
    )
    expected = {
        "accuracy": 2 / 3,
        "error_rate": 1 / 3,
        "coverage": 0.75,
        "mse": 2.5,
        "mae": 1.5,
    }
    expected_by_class = {
        "precision_0": None,
        "recall_0": 0.0,
        "precision_1": 2 / 3,
        "recall_1": 2 / 3,
    }
    assert_rows(metrics, (expected | expected_by_class).items())


def test_sparse_and_dense_formats_produce_same_vectors(spark, tmp_path):
    texts = {"sparse": "1 1:0.5 3:2\n0\n", "dense": "1,0.5 0 2\n0,0 0 0\n1,too short\n"}
    for text_format, text in texts.items():
        (tmp_path / text_format).write_text(text)
        formats.import_vectors(
            spark, text_format, f"{tmp_path}/{text_format}", 3, f"{tmp_path}/vectors"
        )
    vectors = formats.load_vectors(spark, f"{tmp_path}/vectors")
    actual = sorted(
        (row.label, row.vector.toArray().tolist()) for row in vectors.collect()
    )
    assert actual == [(0.0, [0.0, 0.0, 0.0])] * 2 + [(1.0, [0.5, 0.0, 2.0])] * 2
    assert ("sparse", 1.0, 2, 1, 1, 2.0) in collect_sorted_rows(
        formats.profile_vectors(vectors)
    )


def test_term_vectors_share_contiguous_vocabulary_index(spark, table, tmp_path):
    lines = table(
        "line string",
        [
            ("first\tpear:2 apple:1",),
            ("second\tpear:5 junk zero:0",),
            ("no tab",),
            (None,),
        ],
    )
    terms.write_term_vectors(terms.parse_term_counts(lines), str(tmp_path))
    assert_rows(
        terms.read_vocabulary(spark, str(tmp_path)), [("apple", 0), ("pear", 1)]
    )
    entries = terms.read_term_vectors(spark, str(tmp_path)).selectExpr(
        "title", "inline(entries)"
    )
    assert_rows(
        entries,
        [("first", 0, "apple", 1), ("first", 1, "pear", 2), ("second", 1, "pear", 5)],
    )
