"""Log analysis queries over the feeds in the ``raw_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.logs import access_log, air_quality, site_visits, web_log
from clickloom.plans.scratch import scratch_folder
from clickloom.sources.tables import read_feed
from clickloom.streaming.backfill import StoredLog, backfill, run_available_now

COURSES_DOMAIN = "http://courses.example/"
HOME_REGION = "velmark"
BOT_USERS = ("crawler", "probe")


def hot_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five most requested static files per ten-minute window, sliding every five seconds."""
    job = backfill(web_log.start_hot_urls, _open_web_log(spark, data_dir))
    return job.read_latest("rankings", ["window_end", "place"])


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested pages per ten-minute sliding window, excluding static files."""
    return web_log.rank_hot_urls(read_feed(spark, data_dir, "web"), assets="exclude")


def blacklist_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web log, filtering out lines from known bots."""
    return run_available_now(
        web_log.start_blacklist_filter,
        _open_web_log(spark, data_dir),
        blacklist=BOT_USERS,
    ).read("passed")


def web_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each web log line and classify it as on time, late, too late or malformed."""
    return web_log.classify_lateness(read_feed(spark, data_dir, "web"))


def access_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed access log partitioned by day, and read it back with invalid lines flagged."""
    return _load_clean_access_log(spark, data_dir).select(
        "seq", "is_valid", *access_log.CLEAN_FIELDS
    )


def top_videos_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's videos by visits and by traffic."""
    return access_log.rank_content_by_day(_load_clean_access_log(spark, data_dir))


def top_videos_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most visited videos per day and city, using the IP prefix as a proxy for the city."""
    return access_log.rank_content_by_city(_load_clean_access_log(spark, data_dir))


def site_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and unique visitors per site."""
    return site_visits.count_site_traffic(_read_visits(spark, data_dir), HOME_REGION)


def site_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three regions with the most visits per site."""
    return site_visits.rank_values_per_site(_read_visits(spark, data_dir), "region")


def site_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users per site."""
    return site_visits.rank_values_per_site(_read_visits(spark, data_dir), "visitor")


def air_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's PM2.5 readings in each grade."""
    return air_quality.compute_grade_shares(
        air_quality.parse_readings(read_feed(spark, data_dir, "air"))
    )


def _open_web_log(spark: SparkSession, data_dir: str) -> StoredLog:
    return StoredLog(
        spark, data_dir, "raw_lines", web_log.line_epoch_seconds(), feed="web"
    )


def _load_clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    output_dir = scratch_folder(spark, "access-log")
    access_log.write_clean_log(
        read_feed(spark, data_dir, "access"), output_dir, COURSES_DOMAIN
    )
    return access_log.read_clean_log(spark, output_dir)


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_visits.parse_visits(read_feed(spark, data_dir, "visits"))
