"""Tests that word vectors are independent of co-occurrence matrix tiling and keep shuffle size low."""

from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest

from clickloom.jobs.ml import embeddings
from tests.support import assert_rows, random_texts, measure_remaining_shuffle_bytes


def _mutual_information(
    texts: list[list[str]], vocabulary: list[str], window: int
) -> np.ndarray:
    counts = Counter(word for text in texts for word in text)
    word_index = {word: i for i, word in enumerate(vocabulary)}
    cooccurrences = np.zeros((len(word_index), len(word_index)))
    for left, right in (
        pair
        for text in texts
        for offset in range(1, window + 1)
        for pair in zip(text, text[offset:])
    ):
        if left != right and left in word_index and right in word_index:
            cooccurrences[word_index[left], word_index[right]] += 1
    freqs = np.array([counts[word] for word in vocabulary])
    return np.log(
        (
            (cooccurrences + cooccurrences.T)
            / (np.outer(freqs, freqs) * 2 * window / counts.total())
        ).clip(min=1)
    )


def test_tiled_iteration_matches_full_matrix_iteration(table, setting, monkeypatch):
    monkeypatch.setattr(embeddings, "MEETINGS_PER_CELL", 1_000)
    monkeypatch.setattr("clickloom.jobs.ml.word_blocks.ROWS_PER_BLOCK", 300)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    texts = [*random_texts(40, 100, seed=3), "aa aa aa", "", *["alone"] * 9]
    documents = table("text string", [(text,) for text in texts])
    initial_vectors, updated_vectors = (
        dict(
            embeddings.train_word_vectors(
                documents, min_count=9, window=3, iterations=n
            ).collect()
        )
        for n in (0, 1)
    )
    vocabulary = [
        word for word, n in Counter(" ".join(texts).split()).items() if n >= 9
    ]
    assert (
        set(updated_vectors) == set(vocabulary)
        and updated_vectors["alone"] == [0.0] * 6
    )

    ppmi_matrix = _mutual_information(
        [text.split() for text in texts], vocabulary, window=3
    )
    expected = (
        ppmi_matrix @ np.linalg.qr([initial_vectors[word] for word in vocabulary]).Q
    )
    actual = np.array([updated_vectors[word] for word in vocabulary])
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-6)


def test_word_vector_shuffle_bytes_per_pair_are_bounded(
    spark, table, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # Disable shuffle cleanup so that every shuffle file is counted.
    monkeypatch.setattr(
        "clickloom.plans.scratch.session_settings", lambda *_: nullcontext()
    )
    documents = table(
        "text string", [(text,) for text in random_texts(500, 200, seed=4)]
    )
    num_pairs = 400 * 399 // 2
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: embeddings.train_word_vectors(documents, iterations=2)
        )
        < 20 * num_pairs
    )


def test_texts_without_cooccurrences(table):
    for text, expected in {"alone": [("alone", True)], "42": []}.items():
        vectors = embeddings.train_word_vectors(
            table("text string", [(text,)] * 5), iterations=1
        )
        assert_rows(
            vectors.selectExpr("word", "embedding = array_repeat(0d, 6)"), expected
        )
