"""Daily metrics per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, count_if, explode, lit

from clickloom.functions.columns import all_not_null
from clickloom.functions.times import DAY, HOUR, floor_to, utc_date
from clickloom.jobs.behavior.events import BUY, VIEW, select_events, is_behavior
from clickloom.plans.scratch import materialize


def count_daily_purchases(events: DataFrame) -> DataFrame:
    """Return ``category_id, event_date, n_buys`` for every category and UTC day in the log, filling gaps with 0."""
    grouped = events.groupBy("category_id", utc_date("ts").alias("event_date"))
    daily_counts = materialize(grouped.agg(count_if(is_behavior(BUY)).alias("n_buys")))
    # Safe to collect into one array: the number of distinct dates is bounded regardless of event volume.
    dates = daily_counts.agg(collect_set("event_date")).scalar()
    zero_counts = (
        daily_counts.select("category_id")
        .distinct()
        .select("category_id", explode(dates), lit(0))
    )
    dense_counts = daily_counts.union(zero_counts).filter(
        all_not_null("category_id", "event_date")
    )
    return dense_counts.groupBy("category_id", "event_date").agg(
        F.sum("n_buys").alias("n_buys")
    )


def summarize_daily_view_peaks(events: DataFrame) -> DataFrame:
    """Find the peak hourly view count of each UTC day, then return the count, sum and mean of peaks per category."""
    views = select_events(events, VIEW, "category_id", "ts")
    hourly_counts = views.groupBy(
        "category_id", floor_to("ts", HOUR).alias("hour")
    ).count()
    daily_peaks = hourly_counts.groupBy("category_id", floor_to("hour", DAY)).agg(
        F.max("count").alias("peak")
    )
    return daily_peaks.groupBy("category_id").agg(
        count("*").alias("n_days"),
        F.sum("peak").alias("peak_sum"),
        avg("peak").alias("peak_mean"),
    )
