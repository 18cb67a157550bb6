"""End-to-end query tests on small synthetic datasets with manually computed expected results."""

from collections import Counter

from clickloom.jobs.behavior import queries as behavior
from clickloom.jobs.commerce import queries as commerce
from clickloom.jobs.logs import queries as logs
from clickloom.jobs.ml import queries as ml
from clickloom.jobs.risk import queries as risk
from tests.support import assert_rows, append_to_table, collect_sorted_rows

# Products 2 and 3 intentionally contain malformed JSON.
PRODUCTS = [
    (
        1,
        "mug",
        '{"note":1,"note":2,"product_status":"0","seller":{"shop":"s","grade":"2"},"offers":[{"price":4},7]}',
    ),
    (2, "jar", '{"product_status":0,"offers":[{"price":1}]},"x":1'),
    (3, "pot", '{"product_status":0,"offers":[{"price":1}]}}] junk'),
    (
        4,
        "pan",
        '{"product_status":1,"seller":{"grade":3},"offers":[{"stock":2,"coupon":"C"}]}',
    ),
]


def action(session_id, user_id, time="10:00:00", day="2018-08-02", **fields):
    return {
        "session_id": session_id,
        "user_id": user_id,
        "action_date": day,
        "action_time": f"{day} {time}",
        **fields,
    }


def test_product_attributes_and_offers(spark, tmp_path):
    append_to_table(tmp_path, "product_info", PRODUCTS)
    expected_attributes = [
        (1, 0, "s", None, 2),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (4, 1, None, 3, 1),
    ]
    assert_rows(commerce.product_json_flatten(spark, tmp_path), expected_attributes)
    expected_offers = [
        (1, 1, 4, None, None),
        (1, 2, None, None, None),
        (4, 1, None, 2, "C"),
    ]
    assert_rows(commerce.product_offers_explode(spark, tmp_path), expected_offers)


def test_top_categories(spark, tmp_path):
    append_to_table(
        tmp_path, "user_info", [{"user_id": 1, "age": 50}, {"user_id": 2, "age": 51}]
    )
    actions = [
        *[action("a", 2, click_category_id=5)] * 2,
        action(
            "a",
            1,
            click_category_id=6,
            order_category_ids="7, 7,n/a,6",
            pay_category_ids="8",
        ),
        action("a", 1, click_category_id=-1, pay_category_ids="3"),
        action("a", 1, day="2018-08-31", click_category_id=9),
        action("b", 2, click_category_id=9),
    ]
    append_to_table(tmp_path, "visit_actions", actions)
    expected = [
        (1, 5, 2, 0, 0),
        (2, 6, 1, 1, 0),
        (3, 7, 0, 2, 0),
        (4, 3, 0, 0, 1),
        (5, 8, 0, 0, 1),
    ]
    assert_rows(commerce.top_categories(spark, tmp_path), expected)


def test_duration_totals(spark, tmp_path):
    day1, day2 = "2018-08-02", "2018-08-03"
    visits = [("b", day1, "10:00:20"), ("a", day1, "10:00:05"), ("a", day2, "10:01:40")]
    append_to_table(
        tmp_path,
        "visit_actions",
        [
            action(session_id, 1, time, day)
            for session_id, day, end in visits
            for time in ("10:00:00", end)
        ],
    )
    expected = [
        (1, day1, "a", 5, 25, 125, 5),
        (1, day1, "b", 20, 25, 125, 25),
        (1, day2, "a", 100, 125, 125, 120),
    ]
    assert_rows(commerce.user_duration_totals(spark, tmp_path), expected)


def test_web_log_lateness(spark, tmp_path):
    times = [
        "00:02:00",
        "00:01:59",
        "00:01:58",
        "00:00:59",
        "00:00:58",
        "25:00:00",
        "00:02:01",
    ]
    lines = [
        (seq, "web", f"10.0.0.1 ann - 01/01/1970:{time} +0800 GET /")
        for seq, time in enumerate(times)
    ]
    append_to_table(tmp_path, "raw_lines", [*reversed(lines), (9, "air", "")])
    statuses = [
        "on_time",
        "on_time",
        "late",
        "late",
        "too_late",
        "malformed",
        "on_time",
    ]
    result = logs.web_log_lateness(spark, tmp_path)
    assert_rows(
        result.select("seq", "status", "behind"),
        zip(range(7), statuses, [0, 1, 2, 61, 62, None, 0]),
    )
    assert collect_sorted_rows(result)[0] == (
        0,
        "on_time",
        "10.0.0.1",
        "ann",
        120,
        "GET",
        "/",
        0,
    )


def test_risk_report(spark, tmp_path):
    append_to_table(
        tmp_path, "user_info", [{"user_id": 1, "username": "ann", "city": "mihulwick"}]
    )
    failures = [(1, 10), (1, 11), (1, 12), (1, 14), (3, 10)]
    append_to_table(
        tmp_path,
        "login_events",
        [
            (seq, user_id, None, "fail", ts)
            for seq, (user_id, ts) in enumerate(failures)
        ],
    )
    clicks = [(2, 86_399)] * 103 + [(2, 86_400)] * 101 + [(3, 5)] * 100
    append_to_table(
        tmp_path,
        "ad_clicks",
        [(seq, user_id, 7, None, None, ts) for seq, (user_id, ts) in enumerate(clicks)],
    )
    assert_rows(
        risk.user_risk_report(spark, tmp_path),
        [(1, "ann", "mihulwick", 2, 0, 0), (2, None, None, 0, 2, 4)],
    )


def test_partition_profile(spark, tmp_path):
    items = [None, None, *range(600), *[7] * 50]
    append_to_table(
        tmp_path, "user_behavior", [{"seq": 1, "item_id": item} for item in items]
    )
    profile = collect_sorted_rows(
        behavior.behavior_repartition_profile(spark, tmp_path)
    )
    assert len(profile) == 601 and {
        item: count for item, count, _, _ in profile
    } == Counter(items)
    partition_sizes = {
        i: sum(count for _, count, partition_id, _ in profile if partition_id == i)
        for i in range(16)
    }
    assert {(partition_id, size) for _, _, partition_id, size in profile} == set(
        partition_sizes.items()
    )


def test_transposed_matrix_rounding_and_sign(spark, tmp_path):
    features_by_sample = {9: [5.0, 1.0, 1e300], 4: [0.0, 0.0, -1e300]}
    append_to_table(
        tmp_path,
        "labeled_points",
        [
            (sample, None, 3.0, values + [0.0] * 9)
            for sample, values in features_by_sample.items()
        ],
    )
    entries = ml.feature_matrix_transpose(spark, tmp_path).filter(
        "column_no = 0 AND row_no IN (0, 1, 2, 12)"
    )
    expected = [
        (0, 0, 4, -2.5, -2.0, -3.0, -2.0, -1),
        (1, 0, 4, -0.5, 0.0, -1.0, 0.0, -1),
        (2, 0, 4, -1e300, -1e300, -1e300, -1e300, -1),
        (12, 0, 4, 0.0, 0.0, 0.0, 0.0, 0),
    ]
    # Compare as strings to distinguish -0.0 from 0.0.
    assert str(collect_sorted_rows(entries)) == str(expected)
