"""Tests for disk usage during topic model training."""

from collections import Counter
from pathlib import Path

from clickloom.jobs.ml import terms, topics
from clickloom.plans import scratch
from tests.support import (
    assert_rows,
    random_texts,
    measure_remaining_shuffle_bytes,
    count_rows_per_file,
)


def _list_table_dirs(root: Path) -> set[Path]:
    return {file.parent for file in count_rows_per_file(root)}


def test_topic_training_cleans_up_files_from_previous_iterations(
    spark, table, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    counts = [Counter(text.split()) for text in random_texts(40, 200, seed=1)]
    word_index = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
    entries = [
        [(word_index[word], word, n) for word, n in sorted(word_counts.items())]
        for word_counts in counts
    ]
    vectors = table(
        terms.VECTOR_SCHEMA, [(str(title), row) for title, row in enumerate(entries)]
    )

    def train() -> None:
        assert (
            topics.fit_topic_mixtures(
                vectors, len(word_index), topics.TopicSettings(iterations=3)
            ).count()
            == 40 * 50
        )

    matrix_bytes = len(word_index) * 50 * 4
    assert measure_remaining_shuffle_bytes(spark, train) < matrix_bytes
    assert len(_list_table_dirs(tmp_path)) == 1


def test_working_tables_clean_up_only_their_own_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    numbers = spark.read.parquet(f"{tmp_path}/numbers")
    with scratch.WorkingTables(spark) as tables:
        for _ in range(3):
            numbers = tables.store(numbers.selectExpr("id * 2 AS id"), "numbers")
            assert len(_list_table_dirs(tmp_path)) == 2
        assert_rows(numbers, [(0,), (8,), (16,)])
    assert _list_table_dirs(tmp_path) == {tmp_path / "numbers"}
