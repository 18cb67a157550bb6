"""Event-time windows on streams. The ``ts`` column holds the event time in epoch seconds.

Spark's state store only holds tumbling windows. These are the panes from which sliding windows are built on emission.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.sliding import UNBOUNDED_TIME, Windows
from clickloom.operators.user_functions import WindowFunction, apply_to_windows
from clickloom.streaming.clock import EVENT_TIME
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream, with_lookback_events

# Computes results for the given windows from panes, using the functions in ``clickloom.operators.sliding``.
Report = Callable[[DataFrame, Windows], DataFrame]


def tumbling_aggregates(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    size: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate events by tumbling window and key, returning a stream of ``window_end, keys, aggregates``."""
    return (
        _group_by_window(job, events, keys, size, job.delay)
        .agg(*aggregates)
        .drop("window")
    )


def tumbling_distinct_counts(
    job: StreamJob, events: DataFrame, column: str, size: int
) -> DataFrame:
    """Return exact distinct counts of ``column`` per tumbling window, as a stream of ``window_end, n_distinct``.

    Unlike ``dropDuplicates``, the first aggregation combines a hot key's events map-side, before the shuffle.
    """
    value_counts = _group_by_window(job, events, [column], size, job.delay).count()
    return (
        value_counts.groupBy("window", "window_end")
        .agg(count("*").alias("n_distinct"))
        .drop("window")
    )


def start_sliding_report(
    job: StreamJob,
    output_name: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    report_fn: Report,
    agg_expr: str = "count(*) AS n",
) -> StreamingQuery:
    """Emit each window once, when the watermark passes its end. ``agg_expr`` is the per-pane aggregate."""

    def process_batch(batch: MicroBatch) -> None:
        panes = batch.computed()
        if _last_closed_window_end(batch.until, windows) > _last_closed_window_end(
            batch.since, windows
        ):
            emit_closed_windows(batch, output_name, panes, windows, report_fn)

    return job.start(
        _aggregate_panes(job, events, keys, windows, agg_expr, job.delay), process_batch
    )


def emit_closed_windows(
    batch: MicroBatch,
    output_name: str,
    new_panes: DataFrame,
    windows: Windows,
    report_fn: Report,
) -> None:
    """Emit the windows that ``batch`` closes, and retain the panes that later windows still need."""
    panes = batch.with_carried("panes", new_panes)
    closed = windows.ending_in(
        _last_closed_window_end(batch.since, windows),
        _last_closed_window_end(batch.until, windows),
    )
    batch.deliver(output_name, report_fn(panes, closed))
    batch.carry("panes", panes.filter(_is_in_open_window(windows, batch.until)))


def start_updating_report(
    job: StreamJob,
    output_name: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    report_fn: Report,
    agg_expr: str = "count(*) AS n",
    *,
    wait: int | None,
    lateness: int = 0,
) -> StreamingQuery:
    """Emit early results for each window, and emit updates as more of its events arrive.

    A window is first emitted ``wait`` seconds of event time after its end or, if ``wait`` is ``None``, on its first
    event. Late events update it for another ``lateness`` seconds, or for the job's watermark delay if that is longer.
    The per-pane ``agg_expr`` must be aliased ``n`` and must never decrease as events are added.
    """
    # A window must still accept events for its first pane, which ended almost a full window earlier.
    delay = max(job.delay, windows.size - windows.slide + (wait or 0) + lateness + 1)
    pane_table = job.keyed_table("panes", ["pane_end", *keys])

    def get_emit_cutoff(watermark: int) -> int:
        return UNBOUNDED_TIME if wait is None else watermark + delay - wait

    def process_batch(batch: MicroBatch) -> None:
        updated_panes = batch.cached(batch.rows)
        min_pane_end = updated_panes.agg(F.min("pane_end")).first()[0]
        after = get_emit_cutoff(batch.since)
        until = get_emit_cutoff(batch.until)
        if min_pane_end is not None:
            after = min(after, min_pane_end - 1)
        pane_table.update(
            updated_panes, batch.id, keep=_is_in_open_window(windows, batch.since)
        )
        # The final batch always emits, so that even an empty stream produces an output.
        if after < until or batch.until == UNBOUNDED_TIME:
            panes = pane_table.current(before=batch.id + 1).filter(
                col("pane_end") > after - windows.size
            )
            batch.deliver(
                output_name, report_fn(panes, windows.ending_in(after, until))
            )

    return job.start(
        _aggregate_panes(job, events, keys, windows, agg_expr, delay),
        process_batch,
        mode="update",
    )


def start_window_function(
    job: StreamJob,
    output_name: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    window_fn: WindowFunction,
    result_schema: str,
) -> StreamingQuery:
    """Run ``apply_to_windows`` on a stream. Each window is emitted once, when the watermark passes its end."""

    def process_batch(batch: MicroBatch, new_events: DataFrame) -> None:
        recent_events = with_lookback_events(batch, new_events, windows.size)
        closed = windows.ending_in(batch.since, batch.until)
        batch.deliver(
            output_name,
            apply_to_windows(recent_events, keys, closed, window_fn, result_schema),
        )

    return start_ordered_stream(job, process_batch, events)


def _aggregate_panes(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    agg_expr: str,
    delay: int,
) -> DataFrame:
    panes = _group_by_window(job, events, keys, windows.slide, delay).agg(
        expr(agg_expr)
    )
    return panes.drop("window").withColumnRenamed("window_end", "pane_end")


def _group_by_window(
    job: StreamJob, events: DataFrame, keys: Sequence[str], size: int, delay: int
) -> GroupedData:
    """Group watermarked events by tumbling window and key.

    Spark uses ``window`` to finalize a group; ``window_end`` stays correct even outside the clock's range.
    """
    window_end = Windows.tumbling(size).pane_end("ts").alias("window_end")
    return job.clock.watermarked(events, delay).groupBy(
        window(EVENT_TIME, f"{size} seconds"), window_end, *keys
    )


def _last_closed_window_end(watermark: int, windows: Windows) -> int:
    """Return the latest window end closed by ``watermark``. Pre-1970 windows close with the clock's first pane."""
    end = watermark - watermark % windows.slide
    return end if end > 0 else -UNBOUNDED_TIME


def _is_in_open_window(windows: Windows, watermark: int) -> Column:
    return (
        col("pane_end")
        > _last_closed_window_end(watermark, windows) - windows.size + windows.slide
    )
