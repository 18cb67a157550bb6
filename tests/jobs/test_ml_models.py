"""Tests that check trained models against NumPy reference solutions and holdout accuracy."""

import json
import random

import numpy as np
import pandas as pd
import pytest

from clickloom.jobs.ml import (
    classifiers,
    embeddings,
    ensemble,
    queries,
    recommender,
    regression,
    samples,
    trees,
)
from clickloom.jobs.ml.models import load_model
from clickloom.sources.tables import read_table
from tests.support import assert_rows, data_dir, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def points():
    """Load the samples that have exactly 12 features, all finite."""
    pdf = (
        pd.read_parquet(f"{data_dir()}/labeled_points.parquet")
        .set_index("sample_id")
        .sort_index()
    )
    return pdf[
        [
            row is not None and len(row) == 12 and np.isfinite(row).all()
            for row in pdf["features"]
        ]
    ]


@pytest.fixture
def scored(spark, points):
    """Provide a helper that runs a query, checks its sample IDs, and returns the result and feature matrix."""

    def run_query(query, holdout_fraction=None, mask=points["label"].isin([0, 1])):
        result = (
            query(spark, data_dir())
            .toArrow()
            .to_pandas()
            .set_index("sample_id")
            .sort_index()
        )
        assert result.index.equals(points[mask].index)
        if holdout_fraction:
            assert abs(
                result["held_out"].sum() - holdout_fraction * len(result)
            ) <= 2 * np.sqrt(len(result))
        return result, np.stack(points[mask]["features"])

    return run_query


@pytest.fixture
def labelled(spark):
    return samples.mark_holdout(
        samples.filter_labelled(
            samples.prepare_valid_samples(
                read_table(spark, data_dir(), "labeled_points")
            )
        ),
        0.3,
    )


def standardize(x):
    return (x - x.mean(0)) / x.std(0, ddof=1)


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def reference_logistic_probabilities(x, y):
    """Fit unregularized logistic regression with Newton's method and return the fitted probabilities."""
    x, weights = add_intercept(standardize(x)), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    return p


def log_loss(p, y):
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def accuracy_gain_over_baseline(result):
    holdout = result[result["held_out"]]
    return (holdout["predicted"] == holdout["label"]).mean() - holdout[
        "label"
    ].value_counts(normalize=True).max()


def test_linear_regression_matches_least_squares_on_training_set(scored, points):
    result, x = scored(queries.linear_regression, 0.2, np.isfinite(points["response"]))
    is_train = ~result["held_out"]
    weights = np.linalg.lstsq(add_intercept(x[is_train]), result["response"][is_train])[
        0
    ]
    assert result["prediction"].to_numpy() == pytest.approx(
        add_intercept(x) @ weights, abs=1e-6
    )


def test_elastic_net_approximates_coordinate_descent_solution(spark, points):
    valid_points = points[np.isfinite(points["response"])]
    x = np.stack(valid_points["features"])
    y = valid_points["response"].to_numpy()

    def objective(residuals, w):
        return np.mean(residuals**2) / 2 + 0.24 * np.abs(w).sum() + 0.03 * (w**2).sum()

    z = (x - x.mean(0)) / x.std(0)
    ref_weights = np.zeros(12)
    for j in list(range(12)) * 200:
        rho = z[:, j] @ (y - z @ ref_weights) / len(y) + ref_weights[j]
        ref_weights[j] = np.sign(rho) * max(abs(rho) - 0.24, 0) / 1.06

    terms = dict(collect_sorted_rows(queries.elastic_net_regression(spark, data_dir())))
    weights = np.array([terms[f"x{j}"] for j in range(12)])
    residuals = y - x @ weights - terms["intercept"]
    assert objective(residuals, weights * x.std(0)) <= 1.01 * objective(
        y - y.mean() - z @ ref_weights, ref_weights
    )
    mse = np.mean(residuals**2)
    assert (terms["rmse"], terms["r2"]) == pytest.approx(
        (np.sqrt(mse), 1 - mse / y.var())
    )


def test_elastic_net_reports_decreasing_objective_and_consistent_residuals(labelled):
    valid_df = samples.filter_finite_response(labelled)
    trained = regression.train_elastic_net(valid_df, max_iterations=4)
    history = trained.report["objective_history"]
    assert len(history) == 5 and history == sorted(history, reverse=True)
    rmse = regression.compute_residuals(trained.model, valid_df).selectExpr(
        "sqrt(avg(residual * residual))"
    )
    assert_rows(rmse, [(trained.report["rmse"],)])


def test_logistic_regression_minimizes_log_loss(scored):
    result, x = scored(queries.logistic_regression, 0.3)
    is_train = ~result["held_out"]
    y = result["label"][is_train]
    p = result["probability"]
    assert log_loss(p[is_train], y) == pytest.approx(
        log_loss(reference_logistic_probabilities(x[is_train], y), y), abs=1e-4
    )
    assert (result["predicted"] == (p > 0.5)).all() and (
        result["flagged"] == (p >= 0.1)
    ).all()


def test_interaction_model_uses_two_features_and_their_product(scored):
    result, x = scored(queries.interaction_logistic, 0.3)
    assert (result["interaction"] == x[:, 0] * x[:, 1]).all()
    is_train = ~result["held_out"]
    expected = reference_logistic_probabilities(
        np.column_stack([x[:, :2], result["interaction"]])[is_train],
        result["label"][is_train],
    )
    assert result["probability"][is_train].to_numpy() == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("scaling", ["standard", "min_max"])
def test_l2_regularization_shrinks_scaled_feature_weights(labelled, scaling):
    low_l2_report, high_l2_report = (
        classifiers.train_logistic(labelled, l2, scaling).report for l2 in (0.001, 0.2)
    )
    assert (
        np.linalg.norm(high_l2_report["weights"])
        < np.linalg.norm(low_l2_report["weights"]) / 2
    )
    assert low_l2_report["held_out"]["accuracy"] > 0.7


def test_svm_approximates_subgradient_descent_solution(scored):
    result, x = scored(queries.linear_svm, 0.3)
    z = add_intercept(standardize(x))
    is_train = ~result["held_out"]
    signed_z = z[is_train] * (2 * result["label"][is_train].to_numpy()[:, None] - 1)

    def objective(w):
        return np.maximum(0, 1 - signed_z @ w).mean() + 0.005 * (w[:-1] ** 2).sum()

    ref_weights = np.zeros(13)
    for step in range(1, 2000):
        ref_weights += (
            (signed_z @ ref_weights < 1) @ signed_z / len(signed_z)
            - 0.01 * np.append(ref_weights[:-1], 0)
        ) / np.sqrt(step)
    assert (
        objective(np.linalg.lstsq(z, result["margin"])[0])
        <= objective(ref_weights) + 0.002
    )
    assert (result["predicted"] == (result["margin"] > 0)).all()


def test_naive_bayes_matches_reference_from_training_counts(scored):
    result, x = scored(queries.naive_bayes, 0.5)
    x_by_class = [
        x[~result["held_out"] & (result["label"] == label)] for label in (0, 1)
    ]
    scores = [
        np.log(len(rows) + 1) + x @ np.log((rows.sum(0) + 1) / (rows.sum() + 12))
        for rows in x_by_class
    ]
    assert (result["predicted"] == np.argmax(scores, axis=0)).all()


def test_naive_bayes_trained_on_single_class_predicts_that_class(labelled):
    trained = classifiers.train_naive_bayes(labelled.where("label = 1"))
    assert_rows(
        trained.model.transform(labelled).select("prediction").distinct(), [(1.0,)]
    )


def test_decision_tree_leaves_predict_majority_training_class(scored):
    result, _ = scored(queries.decision_tree, 0.3)
    train = result[~result["held_out"]]
    assert (
        (train["predicted"] == train["label"]).groupby(train["leaf"]).mean() >= 0.5
    ).all()
    assert (
        result["leaf"].nunique() <= 32 and accuracy_gain_over_baseline(result) >= 0.04
    )


def test_random_forest_beats_majority_baseline_and_is_deterministic(scored):
    result, _ = scored(queries.random_forest, 0.3)
    assert accuracy_gain_over_baseline(result) >= 0.04
    assert result.equals(scored(queries.random_forest)[0])


def test_regression_forest_beats_mean_baseline_on_holdout(scored, points):
    result, _ = scored(queries.forest_regression, 0.3, np.isfinite(points["response"]))
    holdout = result[result["held_out"]]
    assert ((holdout["prediction"] - holdout["response"]) ** 2).mean() < holdout[
        "response"
    ].var() / 2


def test_categories_are_unordered_and_invalid_codes_get_separate_category(table):
    label_by_code = {
        0.0: 1.0,
        1.0: 0.0,
        2.0: 1.0,
        3.0: 0.0,
        1.5: 1.0,
        -1.0: 1.0,
        99.0: 1.0,
    }
    rows = [
        (sample_id, label, None, [code])
        for sample_id, (code, label) in enumerate(list(label_by_code.items()) * 20)
    ]
    categorical_df = samples.mark_holdout(
        samples.prepare_valid_samples(table("labeled_points", rows), width=1), 0.3
    )
    report = trees.train_tree(
        categorical_df, {0: 4}, impurity="entropy", depth=1, width=1
    ).report
    assert (
        report["held_out"]["error_rate"] == 0
        and "If (feature 0 in {" in report["rules"][0]
    )


def test_ensemble_signals_only_on_agreement_and_meets_accuracy_threshold(scored):
    result, _ = scored(queries.signal_ensemble)
    scores = result[["logistic_score", "forest_score"]]
    votes = (scores > 0.55).to_numpy(int) - (scores < 0.45).to_numpy(int)
    assert (
        result["verdict"] == np.where(votes[:, 0] == votes[:, 1], votes[:, 0], 0)
    ).all()
    assert (
        scores[result["label"] == 1].mean() > scores[result["label"] == 0].mean()
    ).all()
    non_abstained = result[result["verdict"] != 0]
    assert (non_abstained["verdict"] == 2 * non_abstained["label"] - 1).mean() >= 0.75


def test_ensemble_save_and_load_preserves_scores(spark, labelled, tmp_path):
    trained = ensemble.train_ensemble(labelled)
    trained.save(spark, str(tmp_path))
    original_df, loaded_df = (
        ensemble.predict_ensemble(model, labelled)
        for model in (trained.model, load_model(str(tmp_path)))
    )
    assert_rows(
        *(
            df.select("sample_id", "logistic_score", "forest_score")
            for df in (loaded_df, original_df)
        )
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == trained.report and report["coverage"] < 1


def test_pca_projection_uses_leading_eigenvectors(scored):
    result, x = scored(queries.pca_projection)
    components = np.linalg.eigh(np.cov(standardize(x).T))[1][:, :-4:-1]
    projected = standardize(x) @ (
        components * np.sign(components[np.abs(components).argmax(0), range(3)])
    )
    assert result[["pc1", "pc2", "pc3"]].to_numpy() == pytest.approx(
        projected, abs=1e-8
    )
    for column, features in (("predicted_full", x), ("predicted_reduced", projected)):
        assert (
            result[column]
            == (reference_logistic_probabilities(features, result["label"]) > 0.5)
        ).mean() >= 0.995


def test_kmeans_centroids_equal_cluster_means(scored, points):
    result, x = scored(queries.kmeans_clusters, mask=points["features"].notna())
    means = np.array([x[result["cluster_id"] == cluster].mean(0) for cluster in (0, 1)])
    distances = np.linalg.norm(x[:, None] - means, axis=2)
    assert (result["cluster_id"] == distances.argmin(1)).all()
    assert result["distance"].to_numpy() == pytest.approx(distances.min(1), abs=1e-3)


def test_recommender_fits_training_ratings(spark):
    result = queries.rating_recommender(spark, data_dir()).toArrow().to_pandas()
    well_formed = "feed = 'ratings' AND regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[0-9]([.][0-9]+)?')"
    assert [(len(result),)] == run_sql(
        f"SELECT count(*) FROM raw_lines WHERE {well_formed}", data_dir()
    )[1]
    assert (
        np.mean((result["prediction"].to_numpy() - result["rating"].to_numpy()) ** 2)
        <= result["rating"].var() / 4
    )


def test_recommender_predicts_unseen_pairs(table):
    rng, base_id = np.random.default_rng(1), 2**40
    true_ratings = rng.uniform(0.5, 1.5, (60, 2)) @ rng.uniform(0.5, 1.5, (2, 40))
    rows = [
        (base_id + user, base_id + item, rating, rng.random() < 0.2)
        for (user, item), rating in np.ndenumerate(true_ratings)
    ]
    rows += rows[:40] * 30
    schema = (
        "seq int, user_id bigint, product_id bigint, rating double, held_out boolean"
    )
    ratings = table(schema, [(seq, *row) for seq, row in enumerate(rows)])
    model = recommender.train_recommender(ratings.where("NOT held_out"), factors=2)
    assert model.users.count() == 60
    assert model.mean_squared_error(ratings.where("held_out")) < true_ratings.var() / 10
    assert_rows(
        model.predict(table("user_id bigint, product_id bigint", [(1, base_id)])),
        [(1, base_id, None)],
    )


def test_skewed_user_factors_match_least_squares_regardless_of_partitioning(
    table, setting, monkeypatch
):
    monkeypatch.setattr(recommender, "PARTNERS_PER_LOT", 8)
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, rng.randrange(30)]),
            rng.randrange(80),
            rng.randrange(10, 51) / 10,
        )
        for _ in range(600)
    ]
    ratings = table("user_id bigint, product_id bigint, rating double", rows)
    model = recommender.train_recommender(ratings, factors=3, iterations=1)
    user_factors = dict(model.users.collect())
    product_factors = dict(model.products.collect())
    for user in (0, 1):
        x, y = map(
            np.array,
            zip(
                *(
                    (product_factors[product], rating)
                    for rater, product, rating in rows
                    if rater == user
                )
            ),
        )
        assert user_factors[user] == pytest.approx(
            np.linalg.solve(x.T @ x + 0.01 * len(y) * np.eye(3), x.T @ y), rel=1e-9
        )

    setting("spark.sql.shuffle.partitions", 5)
    setting("spark.sql.adaptive.enabled", "false")
    assert (
        dict(
            recommender.train_recommender(
                ratings.repartition(3), factors=3, iterations=1
            ).users.collect()
        )
        == user_factors
    )


def test_blockwise_recommendations_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(recommender, "IDS_PER_BLOCK", 9)
    rng = np.random.default_rng(3)
    user_factors = rng.integers(-2, 3, (20, 3)).astype(float)
    product_factors = rng.integers(-2, 3, (30, 3)).astype(float)
    rated = {(0, product) for product in range(2, 30)} | {
        *zip(range(1, 15), rng.integers(40, size=14).tolist())
    }
    model = recommender.Recommender(
        table("user_id bigint, user_factors array<double>", enumerate(user_factors)),
        table(
            "product_id bigint, product_factors array<double>",
            enumerate(product_factors),
        ),
    )
    expected = []
    for user, scores in enumerate((user_factors @ product_factors.T).tolist()):
        ranked = sorted(
            (-score, product)
            for product, score in enumerate(scores)
            if (user, product) not in rated
        )
        expected += [
            (user, rank, product, scores[product])
            for rank, (_, product) in enumerate(ranked[:4], 1)
        ]
    assert_rows(
        model.recommend(table("user_id bigint, product_id bigint", rated), places=4),
        expected,
    )


def test_same_language_documents_share_topics(spark):
    result = queries.topic_mixtures(spark, data_dir("sf0.001")).toArrow().to_pandas()
    mixtures = result.pivot(index="doc_id", columns="topic", values="weight")
    languages_sql = "SELECT doc_id, lang FROM documents WHERE regexp_matches(text, '[A-Za-z]') ORDER BY doc_id"
    doc_ids, lang = map(np.array, zip(*run_sql(languages_sql, data_dir("sf0.001"))[1]))
    assert list(mixtures.index) == list(doc_ids) and list(mixtures.columns) == list(
        range(50)
    )
    weights = mixtures.to_numpy()
    assert (weights >= 0).all() and weights.sum(1) == pytest.approx(1, abs=1e-9)

    normalized = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    similarity = normalized @ normalized.T
    same_lang = lang[:, None] == lang
    assert (
        similarity[same_lang & ~np.eye(len(lang), dtype=bool)].mean()
        > similarity[~same_lang].mean() + 0.1
    )


def test_words_with_shared_context_are_nearest_neighbours(table):
    rng = random.Random(7)
    fruit = ["apple", "pear", "plum", "fig"]
    tools = ["saw", "drill", "file", "axe"]
    texts = [
        (", ".join(rng.choices(words, k=12)).title(),) for words in [fruit, tools] * 300
    ] + [(None,), ("rare",)]
    vectors = embeddings.train_word_vectors(table("text string", texts))
    nearest = embeddings.find_nearest_words(vectors, "apple").orderBy("place").collect()
    assert {row.word for row in nearest[:3]} == set(fruit[1:]) and len(nearest) == 7
    assert all(len(row.embedding) == 6 for row in nearest)
    assert embeddings.find_nearest_words(vectors, "rare").isEmpty()


def test_all_words_meeting_min_count_have_vectors(table):
    texts = table(
        "text string", [("a a a b b c d",), ("alone",)] * 9 + [("a rare",)] * 8
    )
    vectors = embeddings.train_word_vectors(texts, min_count=9, iterations=2)
    assert_rows(
        vectors.selectExpr("word", "size(embedding)"),
        [(word, 6) for word in ("a", "b", "c", "d", "alone")],
    )


def test_nearest_neighbours_of_english_word_are_english(spark):
    nearest = collect_sorted_rows(
        queries.word_vectors_and_synonyms(spark, data_dir()).select("place", "word")
    )
    words_sql = "SELECT DISTINCT lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) FROM documents WHERE lang = 'en'"
    english_words = {word for (word,) in run_sql(words_sql, data_dir())[1]}
    assert [rank for rank, _ in nearest] == list(range(1, 31))
    assert sum(word in english_words for _, word in nearest) >= 28
