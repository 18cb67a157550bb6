"""Activity metrics for the app's marketing channels. Event times are in milliseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR, floor_div
from clickloom.operators.sliding import (
    Windows,
    pane_counts,
    sliding_counts,
    sliding_distinct_counts,
)
from clickloom.sources.catalog import query_views
from clickloom.sources.files import parse_json_lines
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import start_sliding_report

MARKETING_WINDOWS = Windows(size=HOUR, slide=10)
MESSAGE_SCHEMA = "user_id string, behavior string, channel string, ts bigint"

_CHANNEL_KEYS = ["channel", "behavior"]


def event_epoch_seconds() -> Column:
    return floor_div("ts", 1000)


def count_total(events: DataFrame, windows: Windows = MARKETING_WINDOWS) -> DataFrame:
    """Count events per window as ``window_start, window_end, n_events``, excluding uninstalls."""
    return _build_total_report(
        pane_counts(_select_activity_events(events), [], windows), windows
    )


def start_total(
    job: StreamJob, events: DataFrame, windows: Windows = MARKETING_WINDOWS
) -> StreamingQuery:
    """Stream :func:`count_total`, emitting each window to ``counts`` when event time passes its end."""
    return start_sliding_report(
        job, "counts", _select_activity_events(events), [], windows, _build_total_report
    )


def count_by_channel(
    events: DataFrame, windows: Windows = MARKETING_WINDOWS
) -> DataFrame:
    """Count events and exact distinct users per window, channel and behaviour, excluding uninstalls."""
    return _build_channel_report(
        pane_counts(
            _select_activity_events(events), [*_CHANNEL_KEYS, "user_id"], windows
        ),
        windows,
    )


def start_by_channel(
    job: StreamJob, events: DataFrame, windows: Windows = MARKETING_WINDOWS
) -> StreamingQuery:
    """Stream :func:`count_by_channel`, emitting each window to ``counts`` when event time passes its end."""
    keys = [*_CHANNEL_KEYS, "user_id"]
    return start_sliding_report(
        job,
        "counts",
        _select_activity_events(events),
        keys,
        windows,
        _build_channel_report,
    )


def start_message_query(
    job: StreamJob, lines: DataFrame, sql: str, schema: str = MESSAGE_SCHEMA
) -> StreamingQuery:
    """Parse a stream of JSON lines into the ``messages`` view and append the results of ``sql`` to ``selected``."""
    results = query_views(job.spark, sql, messages=parse_json_lines(lines, schema))
    return job.start_output("selected", results)


def _select_activity_events(events: DataFrame) -> DataFrame:
    is_activity_event = isnotnull("ts") & ~col("behavior").eqNullSafe("UNINSTALL")
    return events.filter(is_activity_event).select(
        *_CHANNEL_KEYS, "user_id", event_epoch_seconds().alias("ts")
    )


def _build_total_report(panes: DataFrame, windows: Windows) -> DataFrame:
    return _with_window_start(sliding_counts(panes, [], windows), windows)


def _build_channel_report(panes: DataFrame, windows: Windows) -> DataFrame:
    counts = sliding_distinct_counts(panes, _CHANNEL_KEYS, "user_id", windows)
    return _with_window_start(counts, windows).withColumnRenamed(
        "n_distinct", "n_users"
    )


def _with_window_start(counts: DataFrame, windows: Windows) -> DataFrame:
    window_start = col("window_end") - windows.size
    return counts.select(window_start.alias("window_start"), "*").withColumnRenamed(
        "n", "n_events"
    )
