"""Run order-dependent batch logic on a stream of out-of-order events.

Events are buffered in Spark's state store until the watermark passes their one-second window. Each micro-batch
therefore receives exactly the events of one event-time interval, and can reuse the batch job's DataFrame function
with a small amount of state from earlier intervals. Buffered rows are partitioned by all their columns, so unlike
with per-key state, no single task has to process every event of a hot key such as a busy user or sensor.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.lists import explode_copies
from clickloom.streaming.clock import EVENT_TIME
from clickloom.streaming.job import MicroBatch, StreamJob

BatchHandler = Callable[[MicroBatch, DataFrame], None]


def start_ordered_stream(
    job: StreamJob, handler: BatchHandler, *streams: DataFrame, counted: bool = False
) -> StreamingQuery:
    """Call ``handler(batch, events)`` with the events whose ``ts`` ranges from ``batch.since`` up to ``batch.until``.

    Multiple streams are unioned by column name, and the watermark follows the slowest. If ``counted`` is true,
    duplicate events are collapsed into one row, with their count in ``copies``.
    """
    merged_df, *other_dfs = (
        job.clock.watermarked(stream, job.delay) for stream in streams
    )
    for other_df in other_dfs:
        merged_df = merged_df.unionByName(other_df, allowMissingColumns=True)
    columns = [name for name in merged_df.columns if name != EVENT_TIME]
    event_counts = merged_df.groupBy(window(EVENT_TIME, "1 second"), *columns).agg(
        count("*").alias("copies")
    )

    def process_batch(batch: MicroBatch) -> None:
        events = batch.computed()
        if batch.until > batch.since:
            handler(batch, events if counted else explode_copies(events))

    return job.start(event_counts.drop("window"), process_batch)


def with_lookback_events(
    batch: MicroBatch, events: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return the batch's events together with those from the preceding ``lookback_seconds``."""
    recent_events = batch.with_carried("recent", events)
    batch.carry(
        "recent", recent_events.filter(col("ts") >= batch.until - lookback_seconds)
    )
    return recent_events
