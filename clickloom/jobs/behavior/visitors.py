"""Page views and unique visitors, counted exactly or estimated with bitmaps or HyperLogLog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR, utc_date
from clickloom.jobs.behavior.events import VIEW, select_events, is_behavior
from clickloom.operators.sliding import Windows
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import (
    start_updating_report,
    tumbling_aggregates,
    tumbling_distinct_counts,
)

# Size of the visitor bitmap, and the multiplier of the hash that maps a user id to a bit index.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61


def count_traffic(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Return ``window_end, pv, uv, bitmap_uv``, the batch equivalent of the three streaming counts below."""
    views = events.filter(is_behavior(VIEW) & isnotnull("ts"))
    counts_by_user = views.groupBy(
        Windows.tumbling(size).pane_end("ts").alias("window_end"), "user_id"
    ).count()
    counts_by_bit = counts_by_user.groupBy("window_end", user_bit().alias("bit")).agg(
        F.sum("count").alias("pv"), count("user_id").alias("uv")
    )
    return counts_by_bit.groupBy("window_end").agg(
        F.sum("pv").alias("pv"),
        F.sum("uv").alias("uv"),
        count("bit").alias("bitmap_uv"),
    )


def start_page_views(
    job: StreamJob, events: DataFrame, size: int = HOUR
) -> StreamingQuery:
    """Write page view counts (``window_end, pv``) to ``counts`` once event time passes a window's end."""
    views = select_events(events, VIEW, "ts")
    counts = tumbling_aggregates(job, views, [], size, count("*").alias("pv"))
    return job.start_output("counts", counts)


def start_unique_visitors(
    job: StreamJob, events: DataFrame, size: int = HOUR
) -> StreamingQuery:
    """Write exact unique visitor counts (``window_end, uv``) to ``counts`` when a window closes."""
    views = select_events(events, VIEW, "user_id", "ts")
    counts = tumbling_distinct_counts(job, views, "user_id", size)
    return job.start_output("counts", counts.withColumnRenamed("n_distinct", "uv"))


def start_bitmap_visitors(
    job: StreamJob, events: DataFrame, size: int = HOUR, bits: int = BITMAP_BITS
) -> StreamingQuery:
    """Update ``window_end, uv`` in ``counts`` as views arrive, where ``uv`` is the number of set bits in a bitmap.

    State holds no user ids, only the bitmap's non-zero 64-bit words, partitioned across tasks. Users whose hashes
    collide are counted once, so the estimate is a lower bound.
    """
    bit_masks = (
        select_events(events, VIEW, "user_id", "ts")
        .select("ts", user_bit(bits).alias("bit"))
        .selectExpr("ts", "bit div 64 AS word", "shiftleft(1L, int(bit % 64)) AS mask")
    )

    def sum_bit_counts(bitmap_words: DataFrame, windows: Windows) -> DataFrame:
        affected_panes = bitmap_words.filter(col("pane_end") > windows.after)
        return affected_panes.groupBy(col("pane_end").alias("window_end")).agg(
            F.sum("n").alias("uv")
        )

    bit_count_expr = "bit_count(bit_or(mask)) AS n"
    return start_updating_report(
        job,
        "counts",
        bit_masks,
        ["word"],
        Windows.tumbling(size),
        sum_bit_counts,
        bit_count_expr,
        wait=None,
    )


def user_bit(bits: int = BITMAP_BITS) -> Column:
    """Return a user's bitmap index, a polynomial hash of ``user_id`` as a decimal string.

    The hash is unrolled, starting from the last character, so it stays within whole-stage codegen.
    """
    max_id_length = len(str(-(2**63)))
    terms = (
        f"ascii(substring(string(user_id), {-power - 1}, 1)) * {pow(HASH_MULTIPLIER, power, bits)}L"
        for power in range(max_id_length)
    )
    return expr(f"({' + '.join(terms)}) % {bits}")


def estimate_category_visitors(
    events: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Count views and estimate unique visitors per category and UTC day. Category totals have a null ``visit_date``.

    Each estimate uses a HyperLogLog sketch of a few kilobytes regardless of cardinality, with a standard error of at
    most ``relative_error``. Unlike with ``hll_sketch_agg``, the estimate does not depend on row order.
    """
    views = select_events(events, VIEW, "user_id", "category_id", "ts").withColumn(
        "visit_date", utc_date("ts")
    )
    grouped = views.groupingSets(
        [["category_id", "visit_date"], ["category_id"]], "category_id", "visit_date"
    )
    approx_visitors = approx_count_distinct("user_id", relative_error)
    return grouped.agg(count("*").alias("views"), approx_visitors.alias("visitors"))
