"""Sliding-window word counts. Both jobs write ``window_end, word, n`` to ``counts`` as windows close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, explode, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import all_not_null
from clickloom.functions.text import words
from clickloom.functions.times import parse_time
from clickloom.operators.sliding import Windows, sliding_counts
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import start_sliding_report

RECENT_WINDOWS = Windows(size=15, slide=5)


def action_seconds() -> Column:
    return parse_time("action_time")


def start_recent_search_words(
    job: StreamJob, actions: DataFrame, windows: Windows = RECENT_WINDOWS
) -> StreamingQuery:
    """Count search words in event-time windows."""
    searches = actions.select(
        action_seconds().alias("ts"), col("search_keywords").alias("line")
    )
    return _start_counts(job, searches, windows)


def start_recently_arrived_words(
    job: StreamJob, lines: DataFrame, windows: Windows = RECENT_WINDOWS
) -> StreamingQuery:
    """Count words by processing time (the micro-batch timestamp), for lines that have no event time."""
    return _start_counts(
        job,
        lines.select(unix_seconds(current_timestamp()).alias("ts"), "line"),
        windows,
    )


def _start_counts(job: StreamJob, lines: DataFrame, windows: Windows) -> StreamingQuery:
    word_events = lines.filter(all_not_null("line", "ts")).select(
        "ts", explode(words("line", " ")).alias("word")
    )
    return start_sliding_report(
        job,
        "counts",
        word_events,
        ["word"],
        windows,
        lambda panes, closed: sliding_counts(panes, ["word"], closed),
    )
