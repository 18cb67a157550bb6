"""Marketing queries over the ``marketing_events`` and ``ad_clicks`` tables."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.marketing import ad_clicks, app_events
from clickloom.streaming.backfill import StoredLog, backfill


def marketing_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream app event counts, excluding uninstalls, over a one-hour window sliding every ten seconds."""
    return backfill(app_events.start_total, _open_app_event_log(spark, data_dir)).read(
        "counts"
    )


def marketing_by_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event and user counts per channel and behaviour over a one-hour window sliding every ten seconds."""
    return backfill(
        app_events.start_by_channel, _open_app_event_log(spark, data_dir)
    ).read("counts")


def ad_click_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the click stream and return the users who exceeded 100 clicks on one ad in a day."""
    job = backfill(
        ad_clicks.start_click_screening, StoredLog(spark, data_dir, "ad_clicks")
    )
    return ad_clicks.read_blacklist(job)


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of allowed ad clicks per province over a one-hour window sliding every five seconds."""
    return backfill(
        ad_clicks.start_by_province, StoredLog(spark, data_dir, "ad_clicks")
    ).read("counts")


def _open_app_event_log(spark: SparkSession, data_dir: str) -> StoredLog:
    return StoredLog(
        spark, data_dir, "marketing_events", app_events.event_epoch_seconds()
    )
