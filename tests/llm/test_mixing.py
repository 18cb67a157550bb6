import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickloom.llm import queries
from clickloom.llm.mixing import TemperatureMix, word_count
from tests.support import assert_rows, data_dir, collect_sorted_rows

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens int"
SIZES = np.array([100.0, 1000.0, 20000.0])
SOURCES = np.array([3.0, 2.0, 1.0])
SKEWED_ROWS = [
    (i, "abcd"[(i >= 2400) + (i >= 2800) + (i >= 2950)], 1 + i * 7 % 40)
    for i in range(3000)
]


def expected_weights(exponent):
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    weights = expected_weights(
        TemperatureMix(entropy=0.9, max_epochs=None).exponent(SIZES, SOURCES)
    )
    assert -(weights @ np.log(weights)) == pytest.approx(0.9 * math.log(6))


@pytest.mark.parametrize("entropy", [None, 0.99])
def test_max_epochs_takes_precedence_over_target_entropy(entropy):
    weights = expected_weights(
        TemperatureMix(entropy, max_epochs=4).exponent(SIZES, SOURCES)
    )
    assert weights[0] * (SIZES @ SOURCES) / SIZES[0] == pytest.approx(4)


def test_mix_is_unchanged_when_target_entropy_is_already_met(table):
    mixed_df = TemperatureMix(entropy=0.1).realise(
        table(TOKEN_COUNT_SCHEMA, SKEWED_ROWS), "n_tokens"
    )
    assert_rows(mixed_df.select("doc.*"), SKEWED_ROWS)
    with pytest.raises(ValueError, match="budget"):
        TemperatureMix(max_epochs=2, budget=3)


def test_quotas_are_filled_by_epoch_regardless_of_partitioning(table):
    mix = TemperatureMix(entropy=0.9, max_epochs=10, budget=0.7, blocks=16)
    docs = table(TOKEN_COUNT_SCHEMA, SKEWED_ROWS)
    mixed_df = mix.realise(docs, "n_tokens").select(
        "doc.*", "weight", "epoch", "progress"
    )
    sampled_rows = mixed_df.collect()
    tokens_by_source = {
        name: sum(n_tokens for _, source, n_tokens in SKEWED_ROWS if source == name)
        for name in "abcd"
    }
    exponent = mix.exponent(np.array([*tokens_by_source.values()], float), np.ones(4))
    for name, total in tokens_by_source.items():
        source_rows = [row for row in sampled_rows if row.source == name]
        weight = total**exponent / sum(
            n_tokens**exponent for n_tokens in tokens_by_source.values()
        )
        quota = weight * 0.7 * sum(tokens_by_source.values())
        assert source_rows[0].weight == pytest.approx(weight)
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(quota, abs=21)
        assert sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        ) == pytest.approx(quota / 2, abs=41)
        repeat_counts = Counter(row.doc_id for row in source_rows)
        assert {repeat_counts[i] for i, source, _ in SKEWED_ROWS if source == name} == {
            quota // total,
            quota // total + 1,
        }

    sorted_rows = sorted(
        (row for row in sampled_rows if row.source == "d"), key=lambda row: row.progress
    )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    assert_rows(
        mix.realise(docs.repartition(5), "n_tokens").select(
            "doc.*", "weight", "epoch", "progress"
        ),
        sampled_rows,
    )


def test_edge_case_rows(texts):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c " * 500_000),
        (2, None),
        (3, ""),
        (4, " d\n"),
        (5, None),
    ]
    source_col = when(col("doc_id") == 5, "silent").when(col("doc_id") < 4, "web")
    docs = texts(rows).withColumn("source", source_col)
    mixed_df = TemperatureMix(None, None, budget=2).realise(docs, word_count("text"))
    assert mixed_df.select("doc.*").columns == docs.columns
    token_counts = [(1, 2), (1, 2), (None, 500_000), (2, 0), (3, 0), (4, 1)]
    assert_rows(
        mixed_df.select("doc.doc_id", "n_tokens", "epoch"),
        [(*row, epoch) for row in token_counts for epoch in (0, 1)],
    )


def test_single_source_and_empty_table(table):
    assert (
        TemperatureMix()
        .realise(table(TOKEN_COUNT_SCHEMA, SKEWED_ROWS[:50]), "n_tokens")
        .count()
        == 50
    )
    assert TemperatureMix().realise(table(TOKEN_COUNT_SCHEMA, []), "n_tokens").isEmpty()


def test_corpus_mix_fills_token_budget(spark):
    total_words = sum(
        len(text.split())
        for (text,) in collect_sorted_rows(
            queries.read_corpus(spark, data_dir()).select("text")
        )
    )
    mixed_df = queries.source_mix(spark, data_dir())
    assert mixed_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        0.8 * total_words, rel=0.02
    )
