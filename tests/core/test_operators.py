"""Tests for the ranking, join, list and sampling operators."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clickloom.operators import lists, ranking, sampling
from clickloom.operators.joins import (
    broadcast_if_small,
    interval_join,
    join_lookup,
    stream_interval_join,
)
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def scores(table):
    return table(
        "team string, id int, score int",
        [("a", 1, 5), ("a", 2, 9), ("a", 3, 5), (None, 4, 1)],
    )


@pytest.mark.parametrize("trim_up_to", [1000, 1])
def test_top_n_never_exceeds_n_on_ties(scores, setting, trim_up_to):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", trim_up_to)
    top_df = ranking.top_n_per_group(scores, ["team"], [-col("score"), "id"], 2)
    assert_rows(top_df.select("id", "place"), [(2, 1), (1, 2), (4, 1)])


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    pre_shuffle_plan = get_executed_plan(
        ranking.top_n_per_group(df, ["key"], ["id"], 3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_k_and_last_per_key(scores):
    assert_rows(
        ranking.top_k(scores, [-col("score"), "id"], 2),
        [(1, "a", 2, 9), (2, "a", 1, 5)],
    )
    assert_rows(
        ranking.last_per_key(scores, ["team"], ["score", "id"]),
        [("a", 2, 9), (None, 4, 1)],
    )
    assert ranking.top_k(scores.limit(0), ["id"], 2).isEmpty()


def test_zip_rows_pairs_by_position(spark):
    zipped = ranking.zip_rows(
        spark.range(200).toDF("up"),
        ["up"],
        spark.range(150).toDF("down"),
        [-col("down")],
    )
    assert_rows(
        zipped, [(position, position, 149 - position) for position in range(150)]
    )


def test_lookup_join_uses_skew_join_between_aggregations(spark, setting):
    setting("spark.sql.shuffle.partitions", 8)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000).withColumn("key", expr("if(id % 10 < 9, 0, id)"))
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    totals = joined.groupBy("key").agg(F.max("count"), F.min("id"))
    assert "skew=true" in get_executed_plan(totals)
    assert (0, 54_000, 0) in collect_sorted_rows(totals)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("tolerance", [0, 5])
def test_interval_join_matches_naive_range_join(table, how, tolerance):
    rng, keys = random.Random(3), ["a", "b", None]
    left, right = (
        table(
            f"key string, {time_col} bigint",
            [(rng.choice(keys), rng.randint(-150, 150)) for _ in range(120)],
        )
        for time_col in ("sent", "seen")
    )
    join_condition = expr(f"key = other AND abs(sent - seen) <= {tolerance}")
    expected = left.join(
        right.withColumnRenamed("key", "other"), join_condition, how
    ).drop("other")
    assert_rows(
        interval_join(left, right, "key", ("sent", "seen"), tolerance, how), expected
    )


@pytest.mark.parametrize("tolerance", [0, 1, 5, 8, 100])
def test_stream_interval_join_emits_each_matching_pair_once(spark, tolerance):
    left, right = (
        spark.range(-70, 70).selectExpr("'a' AS key", f"id AS {time_col}")
        for time_col in ("sent", "seen")
    )
    expected = [
        ("a", sent, seen)
        for sent, seen in product(range(-70, 70), repeat=2)
        if abs(sent - seen) <= tolerance
    ]
    assert_rows(
        stream_interval_join(
            left, right, "key", ("sent", "seen"), tolerance, lit(True)
        ),
        expected,
    )


def test_interval_join_avoids_cross_product_of_non_matching_hot_key_rows(spark):
    left = spark.range(300_000).selectExpr(
        "'hot' AS key", "0L AS sent", "id AS left_id"
    )
    right = spark.range(300_000).selectExpr(
        "'hot' AS key", "if(id = 0, 5L, 6L) AS seen", "id AS right_id"
    )
    joined = interval_join(left, right, "key", ("sent", "seen"), 5, "left")
    assert_rows(joined.groupBy("right_id").count(), [(0, 300_000)])
    assert (
        interval_join(right, left, "key", ("seen", "sent"), 5, "left_anti").count()
        == 299_999
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, setting, max_rows, is_broadcast):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = join_lookup(
        spark.range(100), broadcast_if_small(spark.range(10), max_rows), ["id"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast


def test_concat_in_order_keeps_all_values_of_hot_key(table):
    rng = random.Random(4)
    rows = [
        (rng.choice("hhhhhhab"), rng.randint(0, 99), rng.choice([None, 2, 10, 33]))
        for _ in range(800)
    ]
    values_by_key = defaultdict(list)
    for key, _, value in sorted(row for row in rows if row[2] is not None):
        values_by_key[key].append(str(value))
    actual = lists.concat_in_order(
        table("key string, ts int, value int", rows), ["key"], ["ts"], "value", "->"
    )
    assert_rows(
        actual,
        [
            (key, "->".join(values), len(values))
            for key, values in values_by_key.items()
        ],
    )


def test_concat_values_by_key_returns_empty_string_for_missing_side(table):
    left = table("k int, v int", [(1, 10), (1, 9), (1, 9), (2, 1)])
    right = table("k int, w int", [(2, 5), (3, 6)])
    actual = lists.concat_values_by_key({"left": left, "right": right}, "k")
    assert_rows(actual, [(1, "9,9,10", ""), (2, "1", "5"), (3, "", "6")])


def test_set_operations_keep_duplicates_and_match_nulls(table):
    left = table("v int", [(1,), (1,), (2,), (2,), (None,)])
    right = table("v int", [(2,), (3,), (None,)])
    union_rows = [("union", 1, 2), ("union", 2, 3), ("union", 3, 1), ("union", None, 2)]
    assert_rows(
        lists.set_operations(left, right),
        [*union_rows, ("intersect", 2, 1), ("intersect", None, 1), ("subtract", 1, 2)],
    )


def test_bernoulli_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(10_000)
    sample = collect_sorted_rows(sampling.bernoulli_sample(df, ["id"], 0.4, seed=1))
    assert abs(len(sample) - 4000) < 200
    assert sample == collect_sorted_rows(
        sampling.bernoulli_sample(df.repartition(7), ["id"], 0.4, seed=1)
    )
    assert sample != collect_sorted_rows(
        sampling.bernoulli_sample(df, ["id"], 0.4, seed=2)
    )


def test_fixed_size_sample_is_uniform(spark):
    samples = [
        collect_sorted_rows(
            sampling.fixed_size_sample(spark.range(1000), ["id"], 100, seed)
        )
        for seed in range(8)
    ]
    assert all(
        [rank for rank, _ in sample] == list(range(1, 101)) for sample in samples
    )
    quartile_counts = Counter(
        row_id // 250 for sample in samples for _, row_id in sample
    )
    assert all(abs(quartile_counts[quartile] - 200) < 50 for quartile in range(4))
    assert sampling.fixed_size_sample(spark.range(3), ["id"], 10, 0).count() == 3


def test_split_sizes_are_proportional_to_weights(spark):
    split_df = sampling.with_split(
        spark.range(10_000), ["id"], {"a": 1, "b": 3, "c": 6}, seed=5
    )
    sizes = dict(collect_sorted_rows(split_df.groupBy("split_name").count()))
    assert sizes == pytest.approx({"a": 1000, "b": 3000, "c": 6000}, abs=200)
    assert sum(sizes.values()) == 10_000
