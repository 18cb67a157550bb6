"""Tests for the marketing jobs."""

from datetime import date

from clickloom.jobs.marketing import ad_clicks, app_events, queries, sql
from clickloom.sources.files import watch_lines
from clickloom.sources.tables import read_table
from clickloom.streaming.job import StreamJob
from tests.support import assert_matches_sql, assert_rows, data_dir, parametrize_queries

APP_EVENT_QUERIES = [
    (queries.marketing_total_stream, sql.EVENT_TOTALS),
    (queries.marketing_by_channel_stream, sql.EVENTS_BY_CHANNEL),
]
CLICK_QUERIES = [
    (queries.ad_click_blacklist_stream, sql.CLICK_BLACKLIST),
    (queries.ad_clicks_by_province_stream, sql.CLICKS_BY_PROVINCE),
]


def make_clicks(*timestamps):
    return [(ts, 1, 7, "hesk", "mihulwick", ts) for ts in timestamps]


@parametrize_queries(APP_EVENT_QUERIES + CLICK_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


def test_batch_variants_match_sql(spark):
    events, clicks = (
        read_table(spark, data_dir(), name)
        for name in ("marketing_events", "ad_clicks")
    )
    assert_matches_sql(app_events.count_total(events), sql.EVENT_TOTALS, data_dir())
    assert_matches_sql(
        app_events.count_by_channel(events), sql.EVENTS_BY_CHANNEL, data_dir()
    )
    assert_matches_sql(
        ad_clicks.count_by_province(clicks), sql.CLICKS_BY_PROVINCE, data_dir()
    )


@parametrize_queries(APP_EVENT_QUERIES)
def test_app_events_match_sql_on_edge_cases(spark, odd_log, query, expected):
    input_dir = odd_log(
        "marketing_events",
        span=5 * 3600,
        finish=lambda row: row | {"ts": row["ts"] and row["ts"] * 1000 + 999},
        user_id=[None, "", *"aaaaaaabcdefghijk"],
        behavior=["CLICK", "UNINSTALL", "uninstall", None],
        channel=["appshop", None],
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


@parametrize_queries(CLICK_QUERIES)
def test_clicks_match_sql_on_edge_cases(spark, odd_log, query, expected):
    users = [1, 1, 1, 1, 2, None]
    ads = [7] * 9 + [None]
    input_dir = odd_log(
        "ad_clicks",
        span=2000,
        rows=1800,
        user_id=users,
        ad_id=ads,
        province=["a", "A", None],
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_click_limit_warns_once_when_exceeded_and_resets_at_midnight(live):
    run = live(ad_clicks.start_click_screening, "ad_clicks", max_clicks=3)
    run.push(make_clicks(100, 101, 102, 102))
    assert (run.delivered("passed", "ts"), run.delivered("warnings")) == (
        [(100,), (101,)],
        [],
    )
    run.push(make_clicks(200))
    run.push(make_clicks(86_399, 86_400, 86_400, 86_401))
    run.close()
    assert run.delivered("passed") == make_clicks(100, 101, 102, 86_400, 86_400, 86_401)
    assert run.delivered("warnings", "warned_ts") == [(102,)]
    assert_rows(ad_clicks.read_blacklist(run.job), [(1, 7, date(1970, 1, 1), 102, 3)])


def test_sql_query_filters_json_messages(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The last message is intentionally malformed.
    (tmp_path / "in" / "a.json").write_text(
        '{"channel": "x", "ts": 1}\n{"channel": "X"}\n{"channel": "x"}\n{"chan'
    )
    job = StreamJob(spark, f"{tmp_path}/job")
    lines = watch_lines(spark, f"{tmp_path}/in")
    app_events.start_message_query(
        job, lines, "SELECT ts FROM messages WHERE channel = 'x'"
    ).awaitTermination()
    assert_rows(job.read("selected"), [(1,), (None,)])
