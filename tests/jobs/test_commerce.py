"""Tests for the commerce jobs."""

import json
import random
from collections import Counter
from dataclasses import replace

import pytest

from clickloom.jobs.commerce import journeys, queries, sessions, sql
from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.jobs.commerce.queries import AUGUST_PARAMS
from clickloom.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    parametrize_queries,
    append_to_table,
    collect_sorted_rows,
    run_sql,
)

QUERIES = [
    (queries.session_summary, sql.SESSION_SUMMARIES),
    (queries.session_filter, sql.HOMEWARE_SESSIONS),
    (queries.session_length_distribution, sql.LENGTH_DISTRIBUTION),
    (queries.top_categories, sql.TOP_CATEGORIES),
    (queries.top_category_sessions, sql.TOP_CATEGORY_SESSIONS),
    (queries.session_page_paths, sql.PAGE_PATHS),
    (queries.user_duration_totals, sql.DURATION_TOTALS),
    (queries.table_function_order_lines, sql.ORDER_LINES),
    (queries.product_json_flatten, sql.PRODUCT_ATTRIBUTES),
    (queries.product_offers_explode, sql.PRODUCT_OFFERS),
]

# Synthetic product JSON. Most entries are malformed or do not match the schema.
EDGE_CASE_JSON = [
    '{"product_status": 0, "seller": {"shop": "a", "grade": 2}, "offers": [{"price": 1}, {"price": 1}]}',
    '{"product_status": "0", "seller": {"shop": 5, "grade": "2"}, "offers": []}',
    '{"product_status": "007", "seller": "none", "offers": [7, null, {"price": "1", "stock": 2, "coupon": 3}]}',
    '{"product_status": 9999999999, "seller": {"grade": 2.5}, "offers": {"price": 1}}',
    '{"Product_Status": 0, "offers": [{"price": 99999999999999999999, "coupon": "é\\""}]}',
    *(
        '{"product_status": false}',
        '{"product_status": 0',
        '[{"product_status": 0}]',
        "0",
        "",
        None,
    ),
]


@pytest.fixture(scope="module")
def odd_shop(tmp_path_factory):
    """Write a small commerce dataset with dirty values in every column and a third of the actions from one crawler."""
    input_dir = tmp_path_factory.mktemp("shop")
    rng = random.Random(6)
    id_lists = [None, None, "", "1,1", " 23 ,n/a,4,", "5,6,7,8,9,10,11,12", "-1,2 3"]
    times = [
        f"2018-08-{day} {hour}:00:{second:02}"
        for day in (29, 30)
        for hour in (10, 23)
        for second in range(12)
    ]
    choices = {
        "action_date": ["2018-08-29"] * 4 + ["2018-08-30", "2018-08-31", None],
        "user_id": [None, 1, 1, 1, *range(2, 12)],
        "session_id": [
            None,
            "",
            *["crawler"] * 70,
            *(f"s{number}" for number in range(140)),
        ],
        "page_id": [None, 1, 2, 3, 4, 6, 7],
        "action_time": [None, "unknown", "2018-08-32 10:00:00", *times],
        "search_keywords": [
            None,
            "",
            "lamp",
            " lamp",
            "mug,lamp",
            "限量",
            "\U0001f4a1",
        ],
        "click_category_id": [None, -1, -1, 0, 9, 23, 100],
        "click_product_id": [None, -1, *range(13)],
        "order_category_ids": id_lists,
        "order_product_ids": id_lists,
        "pay_category_ids": id_lists,
        "city_id": [None, 99, *range(10)],
    }
    actions = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(900)
    ]
    append_to_table(input_dir, "visit_actions", actions + actions[:200])
    ages = enumerate([20, 50, 19, 51, None, 30, 30, 30], start=1)
    append_to_table(
        input_dir,
        "user_info",
        [
            {"user_id": user_id, "age": age, "professional": "nurse"}
            for user_id, age in ages
        ],
    )
    append_to_table(
        input_dir,
        "product_info",
        [
            (product_id, f"product {product_id}", info)
            for product_id, info in enumerate(EDGE_CASE_JSON)
        ],
    )
    return input_dir


def page_views(*views):
    common_fields = {"action_date": "2018-08-02", "session_id": "s"}
    return [
        common_fields | {"page_id": page, "action_time": f"2018-08-02 12:00:0{second}"}
        for second, page in views
    ]


@parametrize_queries(QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_shop, query, expected):
    assert_matches_sql(query(spark, odd_shop), expected, odd_shop)


def test_select_sessions_applies_all_profile_filters(spark):
    actions, users = read_tables(spark, data_dir(), "visit_actions", "user_info")
    facts = sessions.build_action_facts(actions, AUGUST_PARAMS)
    unfiltered = sessions.select_sessions(facts, users, AUGUST_PARAMS).select(
        "session_id", "city", "sex"
    )
    _, city, sex = collect_sorted_rows(unfiltered.dropna())[0]
    filtered = sessions.select_sessions(
        facts, users, replace(AUGUST_PARAMS, cities=(city,), sex=(sex,))
    )
    assert_rows(
        filtered.select(*unfiltered.columns),
        [row for row in collect_sorted_rows(unfiltered) if row[1:] == (city, sex)],
    )


def test_preaggregated_facts_produce_the_same_sessions(spark, odd_shop):
    actions, users = read_tables(spark, odd_shop, "visit_actions", "user_info")
    facts = sessions.build_action_facts(actions, AUGUST_PARAMS)
    aggregated_facts = sessions.aggregate_facts(facts)
    assert_rows(
        sessions.summarize_sessions(aggregated_facts),
        sessions.summarize_sessions(facts),
    )
    assert_rows(
        *(
            sessions.select_sessions(df, users, queries.HOMEWARE_PARAMS)
            for df in (aggregated_facts, facts)
        )
    )


def test_ratios_round_half_up_and_are_zero_without_sessions(table):
    lengths = table(
        "visit_length bigint, step_length bigint", [(0, 1)] * 29 + [(1801, 61)] * 171
    )
    nonempty_buckets = sessions.compute_length_distribution(lengths).filter(
        "measure = 'seconds' AND n_sessions > 0"
    )
    assert_rows(
        nonempty_buckets.select("bucket", "ratio"), [("0", 0.15), ("1801+", 0.86)]
    )
    assert_rows(
        sessions.compute_length_distribution(lengths.limit(0)).select(
            "n_sessions", "ratio"
        ),
        [(0, 0.0)] * 16,
    )


def test_stratified_sample_fills_hourly_quotas(spark):
    _, eligible_sessions = run_sql(
        f"""SELECT session_id, start_time, keywords, categories
        FROM ({sql.SESSION_SUMMARIES}) JOIN user_info USING (user_id) WHERE age BETWEEN 20 AND 50""",
        data_dir(),
    )
    daily_counts = Counter(row[1][:10] for row in eligible_sessions)
    hourly_counts = Counter(row[1][:13] for row in eligible_sessions)
    quotas = {
        hour: min(n, 100 // len(daily_counts) * n // daily_counts[hour[:10]])
        for hour, n in hourly_counts.items()
    }
    expected = [
        (hour.replace(" ", "_"), i + 1, n, hourly_counts[hour])
        for hour, n in quotas.items()
        for i in range(n)
    ]

    sample = collect_sorted_rows(queries.session_stratified_sample(spark, data_dir()))
    assert [row[:4] for row in sample] == sorted(expected)
    sampled_sessions = {row[4:] for row in sample}
    assert len(sampled_sessions) == len(sample) and sampled_sessions <= set(
        eligible_sessions
    )
    assert all(row[0] == row[5][:13].replace(" ", "_") for row in sample)
    assert sample == collect_sorted_rows(
        queries.session_stratified_sample(spark, data_dir())
    )


def test_list_parameters_accept_comma_separated_strings():
    params_json = '{"start_date": "2018-08-01", "end_date": "2018-08-30", "sex": "", "page_flow": "3, 1", "cities": "a,b"}'
    assert TaskParameters.from_json(params_json) == replace(
        AUGUST_PARAMS, page_flow=(3, 1), cities=("a", "b")
    )


def test_page_flow_allows_self_transitions(table):
    actions = table("visit_actions", page_views((0, 1), (0, 1), (0, 1), (1, 1), (2, 2)))
    rates = journeys.compute_conversion_rates(
        actions, replace(AUGUST_PARAMS, page_flow=(1, 1, 2))
    )
    assert_rows(rates, [(1, 1, 1, 3, 0.75), (2, 1, 2, 1, 1 / 3)])
