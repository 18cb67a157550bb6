"""Tests that chunked window functions match Spark's built-ins without sending an entire hot key to one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, when

from clickloom.operators import ordered
from clickloom.operators.folds import Fold, fold_in_order
from clickloom.plans.chunks import CHUNK, with_chunks
from tests.support import assert_rows, get_executed_plan

SCHEMA = "seq bigint, key string, ts bigint, value bigint"
ORDER = ["ts", "seq"]


@pytest.fixture
def skewed(table):
    """Build a skewed DataFrame where half of the rows share one key and a fifth have a null key.

    Timestamps contain ties, and both timestamps and values may be null.
    """
    rng = random.Random(1)
    keys = ["hot"] * 50 + [None] * 20 + [f"cold{i}" for i in range(30)]
    timestamps = [None, *range(-20, 20)]
    values = [None, None, *range(-9, 9)]
    return table(
        SCHEMA,
        [
            (seq, rng.choice(keys), rng.choice(timestamps), rng.choice(values))
            for seq in range(900)
        ],
    )


def cumulative_window(*keys):
    return Window.partitionBy(*keys).orderBy(*ORDER)


def test_only_hot_keys_are_split_into_chunks(skewed):
    chunk_sizes = (
        with_chunks(skewed, ["key"], ORDER).groupBy("key", CHUNK).count().collect()
    )
    assert {row["key"] for row in chunk_sizes if row[CHUNK] > 0} == {"hot", None}
    assert max(row["count"] for row in chunk_sizes) < skewed.count() / 5


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("chunked", "built_in"), [(ordered.with_previous, lag), (ordered.with_next, lead)]
)
def test_lag_and_lead(skewed, keys, chunked, built_in):
    expected = skewed.withColumn(
        "other", built_in("seq").over(cumulative_window(*keys))
    )
    assert_rows(chunked(skewed, keys, ORDER, other="seq"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("chunked", "built_in"),
    [
        (ordered.with_running_sum, F.sum),
        (ordered.with_running_max, F.max),
        (ordered.with_running_min, F.min),
    ],
)
def test_running_aggregates(skewed, keys, chunked, built_in):
    expected = skewed.withColumn(
        "running", built_in("value").over(cumulative_window(*keys))
    )
    assert_rows(chunked(skewed, keys, ORDER, "running", "value"), expected)


@pytest.mark.parametrize(
    "order",
    [
        "timestamp_micros(seq * 1001)",
        "timestampadd(MICROSECOND, seq * 1001, timestamp_ntz'2018-10-07 02:30:00')",
        "if(seq < 600, seq / 7, double('nan'))",
        "concat('\"é', chr(10), seq)",
    ],
)
def test_supports_non_integer_sort_keys(skewed, order):
    order_by = [expr(order), "seq"]
    expected = skewed.withColumn(
        "other", lag("seq").over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_rows(ordered.with_previous(skewed, ["key"], order_by, other="seq"), expected)


def test_descending_row_number_avoids_single_partition(skewed):
    order_by = [-col("ts"), "seq"]
    numbered = ordered.with_row_number(skewed, [], order_by, "position")
    assert_rows(
        numbered,
        skewed.withColumn("position", row_number().over(Window.orderBy(*order_by))),
    )
    assert "SinglePartition" not in get_executed_plan(numbered)


@pytest.mark.parametrize("preceding", [1, 3])
def test_moving_sum(skewed, preceding):
    expected = skewed.withColumn(
        "moving",
        F.sum("value").over(cumulative_window("key").rowsBetween(-preceding, 0)),
    )
    assert_rows(
        ordered.with_moving_sum(skewed, ["key"], ORDER, "moving", "value", preceding),
        expected,
    )


def test_duplicate_rows_are_preserved_at_chunk_boundaries(skewed):
    duplicated_df = skewed.union(skewed).union(skewed)
    expected = duplicated_df.withColumn(
        "other", lead("seq").over(cumulative_window("key"))
    )
    assert_rows(ordered.with_next(duplicated_df, ["key"], ORDER, other="seq"), expected)


def test_row_number_scales_to_thousands_of_chunks(spark, monkeypatch):
    monkeypatch.setattr("clickloom.plans.chunks.ROWS_PER_CHUNK", 40)
    df = spark.range(100_000)
    numbered = ordered.with_row_number(df, [], [-col("id")], "position")
    assert_rows(
        numbered.groupBy(col("id") + col("position")).count(), [(100_000, 100_000)]
    )


def test_empty_input(table):
    assert ordered.with_row_number(
        table(SCHEMA, []), ["key"], ORDER, "position"
    ).isEmpty()


def test_change_points_returns_rows_preceding_a_change(table):
    values = [1, 1, 2, None, 3, 4]
    df = table(
        SCHEMA,
        [*((seq, "a", seq, value) for seq, value in enumerate(values)), (9, "b", 9, 7)],
    )
    assert_rows(
        ordered.change_points(df, ["key"], ORDER, "value").select("seq", "next_value"),
        [(1, 2), (4, 4)],
    )


def add_seq(state, row):
    return ((state.total if state else 0) + row.seq,)


@pytest.mark.parametrize(
    "shortcut", [{}, {"summary": ["sum(seq) AS seq"], "leap": add_seq}]
)
def test_fold_resumes_from_initial_states(skewed, table, setting, shortcut):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    initial_states = table(
        "key string, state struct<total bigint>", [("hot", (1000,)), ("absent", (5,))]
    )
    folded = fold_in_order(
        skewed,
        ["key"],
        ORDER,
        Fold("total bigint", add_seq, **shortcut),
        initial_states,
    )
    expected = F.sum("seq").over(cumulative_window("key")) + when(
        col("key") == "hot", 1000
    ).otherwise(0)
    assert_rows(folded.select("seq", "state.total"), skewed.select("seq", expected))
