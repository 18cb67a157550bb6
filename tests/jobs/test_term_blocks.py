"""Tests that term vectors are independent of block boundaries and keep shuffle size low."""

from collections import Counter
from contextlib import nullcontext

from clickloom.jobs.ml import terms
from tests.support import assert_rows, random_texts, measure_remaining_shuffle_bytes


def _read_vector_entries(spark, path) -> list[tuple]:
    vectors = terms.read_term_vectors(spark, str(path)).orderBy("title").collect()
    return [(title, list(map(tuple, entries))) for title, entries in vectors]


def test_term_vector_shuffle_bytes_per_entry_are_bounded(
    spark, table, setting, monkeypatch, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # Disable shuffle cleanup so that every shuffle file is counted.
    monkeypatch.setattr(
        "clickloom.plans.scratch.session_settings", lambda *_: nullcontext()
    )
    texts = random_texts(1_000, 200, seed=2)
    table("doc_id bigint, text string", enumerate(texts)).repartition(4).write.parquet(
        f"{tmp_path}/documents"
    )
    documents = spark.read.parquet(f"{tmp_path}/documents")
    shuffle_bytes = measure_remaining_shuffle_bytes(
        spark,
        lambda: terms.write_term_vectors(terms.count_terms(documents), str(tmp_path)),
    )

    counts = {str(title): Counter(text.split()) for title, text in enumerate(texts)}
    word_index = {
        word: i for i, word in enumerate(sorted(set().union(*counts.values())))
    }
    expected = [
        (title, sorted((word_index[word], word, n) for word, n in row.items()))
        for title, row in counts.items()
    ]
    assert _read_vector_entries(spark, tmp_path) == sorted(expected)
    assert shuffle_bytes < 3 * sum(map(len, counts.values()))


def test_term_counts_are_aggregated_by_title(table):
    rows = [
        (1, "b A a"),
        (1, "a c"),
        (None, "x"),
        (None, "X y"),
        (2, "z, z! y"),
        (3, None),
        (4, "42"),
        (4, ""),
    ]
    expected = [
        ("1", "a", 3),
        ("1", "b", 1),
        ("1", "c", 1),
        (None, "x", 2),
        (None, "y", 1),
        ("2", "y", 1),
    ]
    assert_rows(
        terms.count_terms(table("doc_id bigint, text string", rows)),
        [*expected, ("2", "z", 2)],
    )


def test_title_spanning_multiple_blocks_produces_one_vector(
    spark, table, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr("clickloom.jobs.ml.word_blocks.ROWS_PER_BLOCK", 2)
    rows = [
        ("p", "c", 5),
        (None, "b", 1),
        ("q", "c", 2),
        ("q", "a", None),
        ("q", None, 4),
        ("p", "c", 3),
    ]
    counts = table(
        "title string, word string, n bigint",
        [*rows, ("p", "a", 2**40), (None, "a", 7)],
    ).coalesce(1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    terms.write_term_vectors(counts, str(tmp_path))
    assert _read_vector_entries(spark, tmp_path) == [
        (None, [(1, "a", 7), (2, "b", 1)]),
        ("p", [(1, "a", 2**40), (3, "c", 3), (3, "c", 5)]),
        ("q", [(0, None, 4), (1, "a", None), (3, "c", 2)]),
    ]


def test_documents_without_words_produce_no_vectors(spark, table, tmp_path):
    documents = table("doc_id bigint, text string", [(1, None), (2, "42")])
    terms.write_term_vectors(terms.count_terms(documents), str(tmp_path))
    assert _read_vector_entries(spark, tmp_path) == []
