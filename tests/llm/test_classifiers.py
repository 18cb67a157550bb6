import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickloom.llm import queries
from clickloom.llm.language_id import WINDOW_BYTES, fit_network, train_language_id
from clickloom.llm.quality import describe, fit_factorization_machine, train_quality
from clickloom.llm.toxicity import train_toxicity
from clickloom.llm.training import SampleLimits
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, document, generate_text, words
from tests.support import assert_rows, data_dir, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 7), (2, 0), (2, 0), (9999, 1)]
EDGE_CASE_TEXTS = [None, "", " \n", "\0", "1234 ...", "😀"]


def values(texts, column, strings):
    return [
        value
        for _, value in collect_sorted_rows(
            texts(enumerate(strings)).select("doc_id", column)
        )
    ]


def generate_toxic_text(seed, num_words, suffixes=("o", "ish", "er")):
    """Generate random text containing three synthetic toxic terms."""
    rng = random.Random(seed)
    tokens = words(rng, num_words) + [
        rng.choice(("zorblat", "quaxfum")) + rng.choice(suffixes) for _ in range(3)
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def slope(loss_fn, param, index, eps=1e-3):
    param[index] += eps
    loss_plus = loss_fn()
    param[index] -= 2 * eps
    loss_minus = loss_fn()
    param[index] += eps
    return (loss_plus - loss_minus) / (2 * eps)


def test_sampling_respects_limits_and_preserves_minority_class(table, texts):
    docs = texts(
        [
            *((i, "x" * 10) for i in range(1000)),
            (5, "x" * 10),
            (5, "y" * 500),
            (None, "z"),
        ]
    )
    labels = table(LABEL_SCHEMA, [(i, int(i < 20)) for i in range(1000)])
    sample_df = SampleLimits(max_rows=100, max_text_bytes=100).draw(docs, labels)
    assert_rows(sample_df.groupBy("label").count(), [(0, 80), (1, 20)])
    assert_rows(
        SampleLimits(max_rows=100, max_text_bytes=100).draw(
            docs.repartition(3), labels.repartition(3)
        ),
        sample_df,
    )
    assert (
        SampleLimits(max_bytes=305, max_text_bytes=100).draw(docs, labels).count() == 30
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.9),
        (queries.quality_scores, "quality", 0.5, 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_on_both_classes(spark, query, label, threshold, least):
    input_dir = data_dir("sf0.1")
    scored = (
        query(spark, input_dir)
        .join(queries.read_corpus(spark, input_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == queries.read_corpus(spark, input_dir).count()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least


def test_toxicity_detects_unseen_inflections_and_toxic_end_of_long_text(table, texts):
    docs = [
        (i, generate_toxic_text(i, 80) if i % 4 == 3 else generate_text(i, 80))
        for i in range(300)
    ]
    docs += [*enumerate(EDGE_CASE_TEXTS, 300), docs[3], (None, "no id")]
    labels = [(i, int(i % 4 == 3 and i < 300)) for i in range(306)]
    score_col = train_toxicity(
        texts(docs), table(LABEL_SCHEMA, labels + EDGE_CASE_LABELS)
    ).score("text")

    long_text = generate_text(1000, 300_000)
    assert (
        min(
            values(
                texts,
                score_col,
                [
                    generate_toxic_text(1001, 80, ["ing"]).upper(),
                    long_text + generate_toxic_text(1002, 20) * 6,
                ],
            )
        )
        > 0.7
    )
    assert (
        max(
            values(
                texts, score_col, [generate_text(1003, 80), long_text, *EDGE_CASE_TEXTS]
            )
        )
        < 0.3
    )


def test_quality_uses_text_structure_and_metadata_interactions(table, texts):
    rows = [
        (i, f"{generate_text(i, 1)}!!! " * 50 if i % 2 else generate_text(i, 50))
        for i in range(200)
    ]
    docs = texts([*rows, *enumerate(EDGE_CASE_TEXTS, 200), rows[0], (None, "no id")])
    labels = [(i, int(i % 2 == 0 and i < 200)) for i in range(206)]
    score_col = train_quality(
        docs, table(LABEL_SCHEMA, labels + EDGE_CASE_LABELS)
    ).score("text")
    clean_score, spam_score, long_score, *edge_scores = values(
        texts,
        score_col,
        [
            generate_text(999, 50),
            "buy!!! " * 50,
            generate_text(0, 300_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert (
        clean_score > 0.9
        and spam_score < 0.1
        and edge_scores[0] == edge_scores[1]
        and all(0 <= score <= 1 for score in (long_score, *edge_scores))
    )

    # The label is the XNOR of two categorical features, which a linear model cannot learn.
    identical_docs = texts((i, "same") for i in range(200))
    metadata = [col("doc_id") % 2, col("doc_id") % 4 > 1]
    model = train_quality(
        identical_docs,
        table(LABEL_SCHEMA, [(i, int(i % 4 in (0, 3))) for i in range(200)]),
        metadata,
    )
    assert [
        round(score)
        for score in values(texts, model.score("text", metadata), ["same"] * 4)
    ] == [1, 0, 0, 1]


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    doc_features = describe(
        pa.array([generate_text(i, 12) for i in range(4)]),
        pa.array([[i] for i in range(4)]),
    )
    labels = np.array([0, 1, 1, 0])
    model = fit_factorization_machine(doc_features, labels, rank=3, steps=2, seed=0)
    row_ids, feature_ids, feature_values = model._features(doc_features)
    row_features = list(zip(feature_ids[row_ids == 1], feature_values[row_ids == 1]))
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(row_features, 2)
    )
    expected = (
        model.bias[0]
        + sum(model.weights[i] * x for i, x in row_features)
        + pairwise_sum
    )
    assert model._logits(row_ids, feature_ids, feature_values)[0][1] == pytest.approx(
        expected, rel=1e-5
    )

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * labels) * model._logits(row_ids, feature_ids, feature_values)[0]
        ).mean()

    for param, gradient in zip(
        [model.bias, model.weights, model.factors],
        model._gradients(doc_features, labels),
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            slope(compute_loss, param, index), rel=1e-2
        )


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_classifiers_handle_empty_and_single_class_input(table, texts, train):
    score_col = train(texts([]), table(LABEL_SCHEMA, [])).score("text")
    assert (
        values(texts, score_col, [None, "words"]) == [0.5, 0.5]
        and values(texts, score_col, []) == []
    )
    score_col = train(texts([(1, "some words")]), table(LABEL_SCHEMA, [(1, 0)])).score(
        "text"
    )
    assert values(texts, score_col, ["some words"])[0] < 0.5


def test_language_id_held_out_accuracy(spark):
    predictions = queries.language_predictions(spark, data_dir()).join(
        queries.read_corpus(spark, data_dir()), "doc_id"
    )
    held_out = (
        predictions.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )
    assert len(held_out) > 100 and (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.score.between(0, 1).all()


def test_language_id_uses_full_text_and_handles_edge_cases(table, texts):
    docs = [
        document(i, generate_text(i, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    docs += [
        docs[0],
        document(None, "no id"),
        document(90, None),
        document(91, generate_text(0, 9), None),
    ]
    model = train_language_id(table(DOCUMENT_SCHEMA, docs), steps=200)
    assert model.languages == sorted(SYLLABLES)

    mostly_east = generate_text(1, 30_000, "north") + generate_text(2, 150_000, "east")
    strings = [
        generate_text(100, 4, "south").upper(),
        generate_text(101, 4, "north"),
        mostly_east,
        *EDGE_CASE_TEXTS,
    ]
    predictions = values(texts, model.identify("text"), strings)
    assert [prediction["lang"] for prediction in predictions] == [
        "south",
        "north",
        "east",
        *["und"] * len(EDGE_CASE_TEXTS),
    ]
    assert 0.8 < predictions[2]["score"] < 0.9 and predictions[3]["score"] == 0
    assert_rows(
        model.keep_identified(texts(enumerate(strings)), min_score=0.9),
        texts(enumerate(strings[:2])),
    )


def test_network_gradients_match_numerical_gradients():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(3, WINDOW_BYTES), dtype=np.uint8)
    labels = np.arange(3)
    model = fit_network(windows, labels, ["a", "b", "c"], filters=4, steps=0, seed=0)

    def compute_loss():
        pooled = np.hstack(
            [feature_map.max(0) for feature_map in model._responses(windows)]
        )
        return -np.log(model._softmax(pooled).diagonal()).mean()

    for param, gradient in zip(
        [*model.filters, model.weights, model.bias], model._gradients(windows, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            slope(compute_loss, param, index, 1e-4), rel=1e-2
        )


def test_language_id_returns_undetermined_without_training_data(table, texts):
    model = train_language_id(table(DOCUMENT_SCHEMA, []))
    assert_rows(
        model.keep_identified(texts([(1, "words"), (2, "123"), (3, None)])),
        texts([(1, "words")]),
    )
    prediction_col = model.identify("text")
    assert (
        values(texts, prediction_col, ["words"]) == [{"lang": "und", "score": 0}]
        and values(texts, prediction_col, []) == []
    )
