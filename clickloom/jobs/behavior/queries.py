"""Queries that run the behaviour jobs on the stored ``user_behavior`` table."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.behavior import categories, events, items, visitors
from clickloom.operators.sampling import bernoulli_sample
from clickloom.plans.layout import partition_profile
from clickloom.plans.scratch import scratch_folder
from clickloom.sources.tables import read_table
from clickloom.streaming.backfill import StoredLog, backfill

TABLE = "user_behavior"


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by views per one-hour window, sliding every five minutes."""
    return items.rank_hot_items(read_table(spark, data_dir, TABLE))


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the top three items by views per one-hour window, sliding every five minutes."""
    return backfill(items.start_hot_items, StoredLog(spark, data_dir, TABLE)).read(
        "rankings"
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly page views with exact and bitmap-estimated unique visitor counts."""
    return visitors.count_traffic(read_table(spark, data_dir, TABLE))


def page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly page view counts."""
    return backfill(visitors.start_page_views, StoredLog(spark, data_dir, TABLE)).read(
        "counts"
    )


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exact hourly unique visitor counts."""
    return backfill(
        visitors.start_unique_visitors, StoredLog(spark, data_dir, TABLE)
    ).read("counts")


def bitmap_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a running estimate of hourly unique visitors using bounded state."""
    job = backfill(visitors.start_bitmap_visitors, StoredLog(spark, data_dir, TABLE))
    return job.read_latest("counts", ["window_end"])


def category_visitors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors for each category, per day and overall."""
    return visitors.estimate_category_visitors(read_table(spark, data_dir, TABLE))


def category_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category and day, filling missing combinations with zero."""
    return categories.count_daily_purchases(read_table(spark, data_dir, TABLE))


def category_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and mean of daily peak-hour views for each category."""
    return categories.summarize_daily_view_peaks(read_table(spark, data_dir, TABLE))


def item_ranking_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by purchases, then by views."""
    return items.rank_all_items(read_table(spark, data_dir, TABLE))


def zip_item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the item ranking by views with the item ranking by purchases."""
    return items.pair_item_rankings(read_table(spark, data_dir, TABLE))


def behavior_totals_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases and report the input, incomplete and exported row counts."""
    output_path = scratch_folder(spark, "purchases")
    return events.export_purchases(
        read_table(spark, data_dir, TABLE), output_path, initial_count=10
    )


def behavior_dedupe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated snapshot of the log, then count its events, users and user-item pairs."""
    snapshot_path = scratch_folder(spark, "behavior-snapshot")
    events.write_snapshot(read_table(spark, data_dir, TABLE), snapshot_path)
    return events.summarize_snapshot(spark, snapshot_path)


def behavior_bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 40% Bernoulli sample of the log."""
    return bernoulli_sample(
        read_table(spark, data_dir, TABLE), by=["seq"], fraction=0.4, seed=1
    )


def behavior_repartition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew when the log is repartitioned by item into 16 partitions."""
    return partition_profile(read_table(spark, data_dir, TABLE), 16, ["item_id"])
