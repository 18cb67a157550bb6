"""Tests for the user behavior jobs."""

import math
from collections import Counter

import pytest

from clickloom.jobs.behavior import events, items, queries, sql, visitors
from clickloom.jobs.sql_parts import utc_date
from clickloom.operators.sliding import Windows
from clickloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    parametrize_queries,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)

STREAM_QUERIES = [
    (queries.hot_items_stream, sql.HOT_ITEMS),
    (queries.page_views_stream, sql.HOURLY_PAGE_VIEWS),
    (queries.unique_visitors_stream, sql.HOURLY_VISITORS),
    (queries.bitmap_visitors_stream, sql.HOURLY_BITMAP_VISITORS),
]
BATCH_QUERIES = [
    (queries.hot_items, sql.HOT_ITEMS),
    (queries.hourly_traffic, sql.HOURLY_TRAFFIC),
    (queries.category_day_grid, sql.DAILY_PURCHASES),
    (queries.category_daily_peaks, sql.DAILY_VIEW_PEAKS),
    (queries.item_ranking_index, sql.ITEM_RANKING),
    (queries.zip_item_rankings, sql.PAIRED_ITEM_RANKINGS),
    (queries.behavior_totals_with_counters, sql.EXPORT_COUNTERS),
    (queries.behavior_dedupe_snapshot, sql.SNAPSHOT_TOTALS),
]


def views(*rows):
    return [
        {"behavior": "pv", "ts": ts, "item_id": entity_id, "user_id": entity_id}
        for ts, entity_id in rows
    ]


@parametrize_queries(STREAM_QUERIES + BATCH_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(STREAM_QUERIES + BATCH_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_log, query, expected):
    input_dir = odd_log(
        "user_behavior",
        span=6 * 3600,
        user_id=[None, -7, 0, 2**62, *[1] * 20, *range(40)],
        item_id=[None, 5, 5, 5, *range(8)],
        category_id=[None, 1, 2],
        behavior=["pv", "pv", "pv", "PV", "buy", "", None],
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_hot_items_are_emitted_on_window_close_exactly_once_across_restarts(live):
    run = live(
        items.start_hot_items, "user_behavior", windows=Windows(600, 300), places=1
    )
    run.push(views((1000, 2), (1100, 1), (1199, 2)))
    assert run.delivered("rankings") == []
    run.push(views((1200, 1)))
    assert run.delivered("rankings") == [(1200, 1, 2, 2)]
    run.close()
    assert run.delivered("rankings") == [
        (1200, 1, 2, 2),
        (1500, 1, 1, 2),
        (1800, 1, 1, 1),
    ]


def test_hot_items_use_column_pruning_and_predicate_pushdown(spark):
    scan = get_executed_plan(queries.hot_items(spark, data_dir("sf0.001"))).split(
        "FileScan"
    )[-1]
    assert (
        "struct<item_id:bigint,behavior:string,ts:bigint>" in scan
        and "EqualTo(behavior,pv)" in scan
    )


def test_bitmap_count_updates_before_window_close_without_storing_user_ids(spark, live):
    run = live(visitors.start_bitmap_visitors, "user_behavior")
    run.push(views((4000, 1), (4001, 1)))
    assert run.delivered("counts") == [(7200, 1)]
    run.push(views((4002, 1), (4003, 900)))
    assert_rows(run.job.read_latest("counts", ["window_end"]), [(7200, 2)])
    assert (
        "user_id"
        not in spark.read.format("statestore")
        .load(run.job.checkpoint)
        .schema.simpleString()
    )


def test_bitmap_counts_users_with_colliding_hashes_once(live):
    run = live(visitors.start_bitmap_visitors, "user_behavior", bits=128)
    run.push(views(*((4000, user_id) for user_id in range(5000))))
    assert run.delivered("counts") == [(7200, 128)]


def test_exported_rows_match_reported_counts(spark, table, tmp_path):
    purchase = (1, 2, 3, None, "buy", 50)
    log = table(
        "user_behavior",
        [purchase, purchase, (2, None, 3, 4, "buy", 9), (3, 2, 3, 4, "pv", 70)],
    )
    assert_rows(
        events.export_purchases(log.repartition(3), f"{tmp_path}/all", 10),
        [(4, 1, 2, 9, 70, 12)],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/all"), [purchase, purchase])
    assert_rows(
        events.export_purchases(table("user_behavior", []), f"{tmp_path}/none"),
        [(0, 0, 0, None, None, 0)],
    )


def test_visitor_estimates_are_close_to_exact_counts(spark):
    _, exact_counts = run_sql(
        f"""SELECT category_id, {utc_date("ts")} AS visit_date, count(*), count(DISTINCT user_id) FROM user_behavior
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY category_id, ROLLUP (visit_date)""",
        data_dir("sf0.1"),
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            queries.category_visitors_estimate(spark, data_dir("sf0.1"))
        )
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_visitor_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    log = read_table(spark, data_dir("sf0.1"), "user_behavior")
    baseline, duplicated = (
        visitors.estimate_category_visitors(df)
        for df in (log, log.union(log.repartition(3)))
    )
    assert_rows(duplicated.drop("views"), baseline.drop("views"))


def test_bernoulli_sample_is_a_40_percent_subset_of_each_behavior(spark):
    log = collect_sorted_rows(read_table(spark, data_dir(), "user_behavior"))
    sample = collect_sorted_rows(queries.behavior_bernoulli_sample(spark, data_dir()))
    assert Counter(sample) <= Counter(log)
    sample_counts = Counter(row[4] for row in sample)
    assert all(
        abs(sample_counts[name] - 0.4 * n) <= 3 * math.sqrt(n)
        for name, n in Counter(row[4] for row in log).items()
    )
