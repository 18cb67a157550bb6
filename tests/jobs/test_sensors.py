"""Tests for the sensor jobs."""

import json
import random
from itertools import pairwise, product

import pytest

from clickloom.jobs.sensors import alerts, queries, sql
from clickloom.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, data_dir, parametrize_queries

QUERIES = [
    (queries.sensor_rising_alerts_stream, sql.RISING_ALERTS),
    (queries.sensor_jump_alerts_stream, sql.JUMP_ALERTS),
    (queries.sensor_freezing_alerts_stream, sql.FREEZING_ROUTES),
    (queries.sensor_route_merge_stream, sql.STATUSES),
]


def make_readings(*points):
    return [(ts, "s", ts, float(temperature)) for ts, temperature in points]


def reference_rising_alerts(rows):
    """Yield the expected rising-temperature alerts for one sensor by processing its readings sequentially."""
    timer_ts = None
    for (*_, prev_temperature), (_, sensor_id, ts, temperature) in pairwise(
        sorted(rows, key=lambda row: (row[2], row[0]))
    ):
        if timer_ts is not None and ts >= timer_ts:
            yield sensor_id, timer_ts
            timer_ts = None
        timer_ts = (timer_ts or ts + 10) if temperature > prev_temperature else None
    if timer_ts is not None:
        yield sensor_id, timer_ts


@parametrize_queries(QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_log, query, expected):
    temperatures = [
        None,
        float("nan"),
        float("inf"),
        -4.0,
        20.0,
        22.0,
        29.75,
        30.0,
        30.25,
        32.0,
        40.0,
        42.25,
    ]
    input_dir = odd_log(
        "sensor_readings",
        span=400,
        sensor_id=[None, "", "A", *"aaaaabcde"],
        temperature=temperatures,
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_sustained_rise_alerts_match_reference_timer(table, live):
    rng, rows_by_sensor = random.Random(5), []
    for sensor_index in range(12):
        ts, temperature, rows = 1000, 0.0, []
        for seq in range(100):
            ts = ts + rng.choice([0, 0, 1, 2, 3, 10])
            temperature = temperature + rng.choice([1] * 12 + [0, -1])
            rows.append((seq, f"s{sensor_index}", ts, temperature))
        rows_by_sensor.append(rows)
    all_rows = [row for rows in rows_by_sensor for row in rows]
    expected = sorted(
        alert for rows in rows_by_sensor for alert in reference_rising_alerts(rows)
    )
    assert_rows(alerts.rising_alerts(table("sensor_readings", all_rows)), expected)

    stream = live(alerts.start_rising_alerts, "sensor_readings")
    for start, end in pairwise([1000, 1100, 1104, 2000]):
        batch = [row for row in all_rows if start <= row[2] < end]
        stream.push(batch)
        assert stream.delivered("alerts") == [
            alert for alert in expected if alert[1] <= max(row[2] for row in batch)
        ]


def test_readings_in_same_second_are_buffered_in_one_state_row(live):
    sensor_ids = [f"s{i}" for i in range(200)]
    rows = [
        (seq, sensor_id, ts, float(ts))
        for seq, (ts, sensor_id) in enumerate(product([1000, 1001, 1011], sensor_ids))
    ]
    stream = live(alerts.start_rising_alerts, "sensor_readings")
    query = stream.push(rows)
    assert stream.delivered("alerts") == sorted(
        (sensor_id, 1011) for sensor_id in sensor_ids
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 3
    )


def test_duplicate_reading_cancels_timer_but_invalid_reading_does_not(live):
    stream = live(alerts.start_rising_alerts, "sensor_readings")
    stream.push([])
    invalid_rows = [
        (5, None, 1002, 0.0),
        (6, "", None, 0.0),
        (7, "", 1002, None),
        (8, "", 1002, float("nan")),
    ]
    rows_with_duplicate = [
        (3, "resent", 1000, 1.0),
        (4, "resent", 1001, 2.0),
        (4, "resent", 1001, 2.0),
    ]
    stream.push(
        [(1, "", 1000, 1.0), (2, "", 1001, 2.0), *rows_with_duplicate, *invalid_rows]
    )
    stream.close()
    assert stream.delivered("alerts") == [("", 1011)]


def test_multi_hour_rise_is_processed_in_chunks(table):
    rng = random.Random(6)
    rows = make_readings(
        *(
            (ts, ts if ts % 9000 else 0)
            for ts in sorted(rng.sample(range(1, 40_000), 25_000))
        )
    )
    assert_rows(
        alerts.rising_alerts(table("sensor_readings", rows)),
        reference_rising_alerts(rows),
    )


def test_jump_equal_to_threshold_does_not_alert(table):
    jumps = alerts.jump_alerts(
        table("sensor_readings", make_readings((1, 50), (2, 60), (3, 49.75)))
    )
    assert_rows(jumps, [(3, "s", 3, 60.0, 49.75)])


def test_high_and_low_readings_have_separate_output_schemas(live):
    stream = live(alerts.start_statuses, "sensor_readings")
    stream.push(make_readings((1, 30), (2, 30.25)))
    assert (stream.delivered("low"), stream.delivered("high")) == (
        [(1, "s", "healthy")],
        [(2, "s", 30.25, "warning")],
    )


def test_freezing_readings_are_routed_to_alerts_output(live):
    stream = live(alerts.start_freezing_alerts, "sensor_readings")
    stream.push(make_readings((1, 32), (2, 31.75)))
    assert (stream.delivered("main", "seq"), stream.delivered("alerts", "message")) == (
        [(1,)],
        [("freezing alert for s",)],
    )
