"""ML jobs that run on stored tables. Models and reports are written to the shared checkpoint folder."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from clickloom.jobs.ml import (
    baskets,
    classifiers,
    clusters,
    embeddings,
    ensemble,
    features,
    projection,
    recommender,
    regression,
    terms,
    topics,
    trees,
)
from clickloom.jobs.ml.classifiers import (
    predicted_class,
    positive_class_score,
    with_probability,
)
from clickloom.jobs.ml.models import TrainingResult, load_model, save_report
from clickloom.jobs.ml.samples import (
    FEATURE_COUNT,
    SEED,
    Balance,
    prepare_valid_samples,
    mark_holdout,
    filter_labelled,
    filter_finite_response,
)
from clickloom.operators.joins import join_lookup
from clickloom.operators.sampling import with_split
from clickloom.plans.scratch import scratch_folder
from clickloom.sources.tables import from_rows, read_feed, read_table

EMBEDDING_WIDTH = 64
# Feature index -> number of categories, for the categorical features of labeled_points.
CATEGORY_CARDINALITIES = {0: 4, 1: 4, 2: 3, 3: 3}


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each sample to the test (20%) or training (80%) split."""
    samples = _read_points(spark, data_dir).select("sample_id", "label")
    return with_split(samples, ["sample_id"], {"test": 0.2, "train": 0.8}, SEED)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised and min-max scaled values of each sample's features."""
    return features.scale_features(_load_valid_samples(spark, data_dir))


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample so that both classes are roughly the same size."""
    samples = filter_labelled(_read_points(spark, data_dir))
    return Balance.of(samples).apply(samples).select("sample_id", "copy_no", "label")


def vector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums and maxima for each embedding, and compare its two halves."""
    return features.describe_embeddings(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_WIDTH
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row sums, column sums, diagonal and trace of the feature matrix."""
    return features.describe_matrix(_load_valid_samples(spark, data_dir), FEATURE_COUNT)


def feature_matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the centred features and responses with one matrix row per feature, and read all entries back."""
    folder = scratch_folder(spark, "transposed")
    features.write_transposed(
        filter_finite_response(_load_valid_samples(spark, data_dir)),
        FEATURE_COUNT,
        folder,
    )
    return features.read_transposed(spark, folder)


def line_fit_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of price on quantity for each supplier."""
    fits = regression.fit_ols_by_group(
        read_table(spark, data_dir, "lineitem"),
        "l_suppkey",
        "l_quantity",
        "l_extendedprice",
    )
    return fits.withColumnRenamed("l_suppkey", "supplier_id")


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets with a minimum support of 40% of orders."""
    return baskets.find_frequent_itemsets(
        baskets.build_category_baskets(read_table(spark, data_dir, "visit_actions"))
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on 80% of the samples, save it, and score all samples with the reloaded model."""
    samples = mark_holdout(
        filter_finite_response(_load_valid_samples(spark, data_dir)), 0.2
    )
    model = _save_and_reload_model(
        spark, "linear-regression", regression.train_linear(samples)
    )
    return model.transform(samples).select(
        "sample_id", "response", "held_out", "prediction"
    )


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and fit metrics of an elastic net model. Residuals are saved alongside the report."""
    samples = filter_finite_response(_load_valid_samples(spark, data_dir))
    result = regression.train_elastic_net(samples)
    folder = scratch_folder(spark, "elastic-net")
    report = result.report
    save_report(spark, report, folder)
    regression.compute_residuals(result.model, samples).write.parquet(
        f"{folder}/residuals"
    )
    weights = ((f"x{index}", weight) for index, weight in enumerate(report["weights"]))
    rows = [
        ("intercept", report["intercept"]),
        *weights,
        ("rmse", report["rmse"]),
        ("r2", report["r2"]),
    ]
    return from_rows(spark, rows, "term string, estimate double")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's class and positive-class probability, flagging probabilities of 10% or more."""
    samples = _load_labelled_samples(spark, data_dir, held_out=0.3)
    model = _report_and_get_model(
        spark, "logistic-regression", classifiers.train_logistic(samples)
    )
    scored = with_probability(model.transform(samples), threshold=0.1)
    return scored.select(
        "sample_id", "label", "held_out", "probability", "predicted", "flagged"
    )


def interaction_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample with a logistic regression on the first two features and their interaction term."""
    samples = classifiers.with_interaction(
        _load_labelled_samples(spark, data_dir, held_out=0.3)
    )
    model = _report_and_get_model(
        spark, "interaction-logistic", classifiers.train_logistic(samples)
    )
    scored = with_probability(model.transform(samples))
    return scored.select(
        "sample_id", "label", "interaction", "held_out", "probability", "predicted"
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and return each sample's margin and predicted class."""
    samples = _load_labelled_samples(spark, data_dir, held_out=0.3)
    model = _report_and_get_model(spark, "linear-svm", classifiers.train_svm(samples))
    return _classify_samples(
        model, samples, positive_class_score("rawPrediction").alias("margin")
    )


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier on half of the samples and classify all of them."""
    samples = _load_labelled_samples(spark, data_dir, held_out=0.5).filter(
        "array_min(features) >= 0"
    )
    return _classify_samples(
        _report_and_get_model(
            spark, "naive-bayes", classifiers.train_naive_bayes(samples)
        ),
        samples,
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a decision tree, then predict each sample's leaf and class with the reloaded model."""
    samples = _load_labelled_samples(spark, data_dir, held_out=0.3)
    model = _save_and_reload_model(spark, "decision-tree", trees.train_tree(samples))
    return _classify_samples(model, samples, col("leaf").cast("int"))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample with a random forest of three shallow trees."""
    samples = _load_labelled_samples(spark, data_dir, held_out=0.3)
    return _classify_samples(
        _report_and_get_model(
            spark, "random-forest", trees.train_forest(samples, CATEGORY_CARDINALITIES)
        ),
        samples,
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's response with a random forest regressor, which does not assume linearity."""
    samples = mark_holdout(
        filter_finite_response(_load_valid_samples(spark, data_dir)), 0.3
    )
    model = _report_and_get_model(
        spark,
        "regression-forest",
        trees.train_regression_forest(samples, CATEGORY_CARDINALITIES),
    )
    return model.transform(samples).select(
        "sample_id", "response", "held_out", "prediction"
    )


def signal_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the two-model ensemble, then predict each sample's signal with the reloaded model."""
    samples = filter_labelled(_load_valid_samples(spark, data_dir))
    model = _save_and_reload_model(
        spark, "signal-ensemble", ensemble.train_ensemble(samples)
    )
    return ensemble.predict_ensemble(model, samples).select(
        "sample_id", "label", "logistic_score", "forest_score", "verdict"
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample onto three principal components, and classify it from both the full and reduced features."""
    samples = filter_labelled(_load_valid_samples(spark, data_dir))
    return projection.project(
        _report_and_get_model(spark, "pca", projection.train_projection(samples)),
        samples,
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a two-cluster k-means model, then return each sample's cluster and distance to its centroid."""
    samples = _load_valid_samples(spark, data_dir)
    return clusters.assign_clusters(
        _save_and_reload_model(spark, "kmeans", clusters.train_kmeans(samples)), samples
    )


def rating_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save user and product factors, then predict every observed rating with the reloaded model."""
    ratings = recommender.parse_ratings(read_feed(spark, data_dir, "ratings"))
    folder = scratch_folder(spark, "recommender")
    recommender.train_recommender(ratings).save(folder)
    model = recommender.Recommender.load(spark, folder)
    save_report(spark, {"mse": model.mean_squared_error(ratings)}, folder)
    return model.predict(ratings)


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated products from a saved recommender, with the user and product factors."""
    ratings = recommender.parse_ratings(read_feed(spark, data_dir, "ratings"))
    folder = scratch_folder(spark, "recommender")
    recommender.train_recommender(ratings).save(folder)
    model = recommender.Recommender.load(spark, folder)
    model.recommend(ratings).write.parquet(f"{folder}/lists")
    recommendations = spark.read.parquet(f"{folder}/lists")
    enriched = join_lookup(
        join_lookup(recommendations, model.users, ["user_id"]),
        model.products,
        ["product_id"],
    )
    factor_cols = ("user_factors", "product_factors")
    return enriched.withColumns(
        {name: array_join(col(name).cast("array<string>"), ",") for name in factor_cols}
    )


def topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as term-count vectors, fit 50 topics, and return each document's topic distribution."""
    folder = scratch_folder(spark, "term-vectors")
    terms.write_term_vectors(
        terms.count_terms(read_table(spark, data_dir, "documents")), folder
    )
    vocabulary_size = terms.read_vocabulary(spark, folder).count()
    mixtures = topics.fit_topic_mixtures(
        terms.read_term_vectors(spark, folder), vocabulary_size
    )
    return mixtures.selectExpr("bigint(title) AS doc_id", "topic", "weight")


def word_vectors_and_synonyms(
    spark: SparkSession, data_dir: str, word: str = "the"
) -> DataFrame:
    """Train and save six-dimensional word embeddings, then return the 30 nearest neighbours of ``word``."""
    folder = scratch_folder(spark, "word-vectors")
    embeddings.train_word_vectors(
        read_table(spark, data_dir, "documents")
    ).write.parquet(folder)
    return embeddings.find_nearest_words(spark.read.parquet(folder), word)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_points")


def _load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_valid_samples(_read_points(spark, data_dir))


def _load_labelled_samples(
    spark: SparkSession, data_dir: str, held_out: float
) -> DataFrame:
    return mark_holdout(filter_labelled(_load_valid_samples(spark, data_dir)), held_out)


def _classify_samples(
    model: PipelineModel, samples: DataFrame, *extra_cols: Column
) -> DataFrame:
    scored = model.transform(samples)
    return scored.select(
        "sample_id",
        "label",
        "held_out",
        *extra_cols,
        predicted_class().alias("predicted"),
    )


def _report_and_get_model(
    spark: SparkSession, name: str, result: TrainingResult
) -> PipelineModel:
    save_report(spark, result.report, scratch_folder(spark, name))
    return result.model


def _save_and_reload_model(
    spark: SparkSession, name: str, result: TrainingResult
) -> PipelineModel:
    folder = scratch_folder(spark, name)
    result.save(spark, folder)
    return load_model(folder)
