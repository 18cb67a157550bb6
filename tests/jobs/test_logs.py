"""Tests for the log jobs. All log lines are synthetic, and many are intentionally malformed."""

from datetime import UTC, datetime

import pytest

from clickloom.jobs.logs import (
    access_log,
    air_quality,
    queries,
    site_visits,
    sql,
    web_log,
)
from clickloom.jobs.logs.queries import COURSES_DOMAIN
from clickloom.operators.sliding import Windows
from tests.support import assert_matches_sql, assert_rows, data_dir, parametrize_queries

WEB_QUERIES = [
    (queries.hot_urls_stream, sql.HOT_STATIC_FILES),
    (queries.hot_pages, sql.HOT_PAGES),
    (queries.blacklist_filter_stream, sql.LINES_WITHOUT_BOTS),
    (queries.web_log_lateness, sql.LINE_LATENESS),
]
OTHER_QUERIES = [
    (queries.access_log_clean, sql.CLEAN_ACCESS_LOG),
    (queries.top_videos_by_day, sql.VIDEOS_BY_DAY),
    (queries.top_videos_by_city, sql.VIDEOS_BY_CITY),
    (queries.site_pv_uv, sql.SITE_TRAFFIC),
    (queries.site_top_regions, sql.SITE_TOP_REGIONS),
    (queries.site_top_users, sql.SITE_TOP_USERS),
    (queries.air_quality_grades, sql.AIR_QUALITY_SHARES),
]


def make_request_log(ts, url, user="ann", seq=0):
    time = (
        "31/02/2018:10:00:00"
        if ts is None
        else f"{datetime.fromtimestamp(ts, UTC):%d/%m/%Y:%H:%M:%S}"
    )
    return {
        "seq": seq,
        "feed": "web",
        "line": url and f"10.0.0.1 {user} - {time} +0800 GET {url}",
    }


def access(path, day=29, traffic="5", ip="10.1.2.3"):
    return f"2018-08-{day} 10:00:00,{COURSES_DOMAIN}{path},{traffic},{ip}"


@pytest.fixture
def lines(table):
    return lambda *raw_lines: table("seq bigint, line string", enumerate(raw_lines))


@parametrize_queries(WEB_QUERIES + OTHER_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(WEB_QUERIES)
def test_web_jobs_match_sql_on_edge_cases(spark, odd_log, query, expected):
    urls = [
        None,
        "",
        "/nodejs",
        "/A.CSS",
        "/a.css?v=1",
        *(f"/{name}.png" for name in "aaaabcdefgh"),
    ]
    users = ["crawler", "Probe", "", "ann"]
    input_dir = odd_log(
        "raw_lines",
        span=6000,
        finish=lambda row: make_request_log(**row),
        url=urls,
        user=users,
    )
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_ranking_is_emitted_one_second_after_window_end_and_updated_by_late_events(
    live,
):
    run = live(web_log.start_hot_urls, "raw_lines", windows=Windows(600, 300))

    def read_first_window():
        return (
            run.job.read_latest("rankings", ["window_end", "place"])
            .filter("window_end = 1500")
            .drop("window_end")
        )

    run.push([make_request_log(1499, "/a.js"), make_request_log(1500, "/z.js")])
    assert run.delivered("rankings") == []
    run.push([make_request_log(1501, "/z.js")])
    assert_rows(read_first_window(), [(1, "/a.js", 1)])
    run.push([make_request_log(1561, "/z.js")])
    run.push([make_request_log(900, "/b.js"), make_request_log(901, "/b.js")])
    assert_rows(read_first_window(), [(1, "/b.js", 2), (2, "/a.js", 1)])


@pytest.mark.parametrize(
    ("assets", "urls"),
    [("only", ["/a.js"]), ("exclude", ["/nodejs"]), ("all", ["/a.js", "/nodejs"])],
)
def test_url_ranking_applies_static_asset_filter(table, assets, urls):
    log = table(
        "raw_lines", [make_request_log(5, "/a.js"), make_request_log(5, "/nodejs")]
    )
    assert_rows(
        web_log.rank_hot_urls(log, Windows.tumbling(10), assets=assets).select("url"),
        zip(urls),
    )


def test_access_lines_are_validated(lines):
    valid_lines = [
        access("Video/012/x"),
        access("video//", ip=""),
        access("/7") + ",extra",
    ]
    invalid_lines = [
        access("video/x"),
        access("video//1"),
        access("video/1", day=32),
        access("video/1", traffic="1" * 13),
    ]
    invalid_lines += [
        access("video/1").rpartition(",")[0],
        access("video/1").replace("courses", "other"),
        "",
        None,
    ]
    cleaned = access_log.clean_lines(
        lines(*valid_lines, *invalid_lines), COURSES_DOMAIN
    )
    expected_valid = [
        ("Video", 12, "20180829"),
        ("", 0, "20180829"),
        ("", 7, "20180829"),
    ]
    assert_rows(
        cleaned.filter("is_valid").select("cms_type", "cms_id", "log_day"),
        expected_valid,
    )
    assert_rows(
        cleaned.filter("NOT is_valid").drop("seq", "is_valid"),
        [(*[None] * 7, line) for line in invalid_lines],
    )


def test_clean_log_write_overwrites_and_read_prunes_day_partitions(
    spark, lines, tmp_path
):
    log_dir = tmp_path / "log"
    access_log.write_clean_log(
        lines(access("video/1", day=20)), str(log_dir), COURSES_DOMAIN
    )
    access_log.write_clean_log(
        lines(access("video/1"), access("video/2", day=30), "junk"),
        str(log_dir),
        COURSES_DOMAIN,
    )
    assert sorted(path.name for path in log_dir.glob("is_valid=true/*")) == [
        "log_day=20180829",
        "log_day=20180830",
    ]
    for data_file in log_dir.glob("*/*/*.parquet"):
        if data_file.parent.name != "log_day=20180830":
            data_file.write_text("unreadable")
    ranking = access_log.rank_content_by_day(
        access_log.read_clean_log(spark, str(log_dir), day="20180830")
    )
    assert_rows(ranking, [("20180830", 2, 1, 5, 1, 1)])


def test_city_ranking_uses_ip_lookup_table_when_provided(lines, table):
    log = access_log.clean_lines(
        lines(access("video/1"), access("video/2", ip="10.9.9.9")), COURSES_DOMAIN
    )
    ranked = access_log.rank_content_by_city(
        log, table("ip string, city string", [("10.1.2.3", "mihulwick")])
    )
    assert_rows(ranked.select("city", "cms_id"), [("mihulwick", 1), (None, 2)])


def test_empty_fields_count_as_views_but_not_as_visitors(lines):
    log = lines(
        "d,,,north,a,",
        "d,1,1,north,a,x",
        "d,2,1,,a,x",
        "d,3,3,north,,x",
        "d,4,4,north,a",
    )
    assert_rows(
        site_visits.count_site_traffic(site_visits.parse_visits(log), "north"),
        [("a", 3, 2, 1, 1)],
    )


def test_parse_visits_supports_custom_delimiter_and_columns(lines):
    visits = site_visits.parse_visits(
        lines("north\tx\ta", "north\ty\ta", "south"), "\t", ["region", None, "site"]
    )
    assert_rows(
        site_visits.rank_values_per_site(visits, "region"), [("a", 1, "north", 2)]
    )


def test_grade_upper_bounds_are_inclusive(lines):
    values = ["50", "50.01", "500", "501", "-999"]
    log = lines(
        "Site,Date,Value",
        "s,2016-01-01 00:00:00,1,extra",
        *(f"s,2016-01-01 00:00:00,{pm}" for pm in values),
    )
    grades = ["healthy", "moderate", "hazardous", "off_scale", None]
    assert_rows(
        air_quality.compute_grade_shares(air_quality.parse_readings(log)),
        [(2016, grade, 1, 0.2) for grade in grades],
    )
