"""Tests for the risk jobs."""

import pytest

from clickloom.jobs.risk import logins, queries, sql
from clickloom.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, assert_rows, data_dir, parametrize_queries

LOGIN_QUERIES = [
    (queries.login_failure_alerts_stream, sql.FAILURE_ALERTS),
    (queries.login_failure_bursts, sql.FAILURE_BURSTS),
]
USER_QUERIES = [
    (queries.user_risk_report, sql.SUSPICIOUS_USERS),
    (queries.buyers_not_blacklisted, sql.TRUSTED_BUYERS),
]


def make_login_attempts(*attempts, first_seq=0):
    return [
        (seq, 1, None, event_type, ts)
        for seq, (ts, event_type) in enumerate(attempts, first_seq)
    ]


@parametrize_queries(LOGIN_QUERIES + USER_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(LOGIN_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_log, query, expected):
    event_types = ["fail"] * 6 + ["success", "FAIL", None]
    input_dir = odd_log(
        "login_events",
        span=100,
        user_id=[1, 1, 1, 2, 3, 4, None],
        event_type=event_types,
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_alert_boundaries(table):
    rows = make_login_attempts(
        (10, "fail"), (10, "fail"), (11, "fail"), (13, "fail"), (13, None), (14, "fail")
    )
    assert_rows(
        logins.failure_alerts(table("login_events", rows)),
        [(1, 1, 10, 10), (2, 1, 10, 11)],
    )


def test_burst_detection_uses_only_start_of_failure_streak(table):
    slow_start_attempts = [(0, "fail"), (2, "fail"), (2, "fail"), (3, "success")]
    rows = make_login_attempts(
        *slow_start_attempts,
        (3, "fail"),
        (4, "fail"),
        (4, "fail"),
        (5, "fail"),
        (5, "fail"),
    )
    assert_rows(logins.failure_bursts(table("login_events", rows)), [(4, 1, 3, 4, 3)])


def test_late_events_within_watermark_delay_trigger_and_suppress_alerts(live):
    stream = live(logins.start_failure_alerts, "login_events", delay=5)
    stream.push(
        make_login_attempts(
            (99, "fail"), (103, "fail"), (104, "fail"), (105, "success")
        )
    )
    stream.push(
        make_login_attempts(
            (100, "fail"), (103, "success"), (200, "success"), first_seq=10
        )
    )
    assert stream.delivered("alerts") == [(10, 1, 99, 100)]


@pytest.mark.parametrize("schema", [SCHEMAS["login_events"], None])
def test_ip_export_reads_matching_files_and_overwrites_output(spark, tmp_path, schema):
    # Synthetic logins from private IP addresses.
    files = {
        "a.csv": "1,7,10.0.0.1,fail,5\n4,7,,fail,8",
        "b.csv": "2,7,10.0.0.2,fail,6",
        "c.tmp": "3,7,10.0.0.3,fail,7",
    }
    for name, rows in files.items():
        (tmp_path / name).write_text(f"seq,user_id,ip,event_type,ts\n{rows}\n")
    for _ in range(2):
        exported_df = logins.export_ip_changes(
            spark, f"{tmp_path}/*.csv", f"{tmp_path}/changes", schema
        )
    assert_rows(exported_df, [(1, 7, 5, "10.0.0.1", "10.0.0.2")])
