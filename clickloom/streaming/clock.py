"""Event-time watermarking and end-of-stream signaling.

The watermark lags the latest event, so the final windows and timers of a bounded stream would never fire.
Closing the clock emits a far-future sentinel event that advances the watermark and flushes them all.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.functions.columns import ColumnOrName
from clickloom.sources.storage import StoragePath

EVENT_TIME = "event_time"

# Spark's watermark starts at the Unix epoch, and invalid values can overflow a timestamp. Times are clamped to
# these bounds for late-data detection only; results are always computed from the original time.
FIRST_SECOND = 1
LAST_SECOND = 253_402_300_799
_CLOSING_SECOND = 4 * LAST_SECOND


def clamp_seconds(seconds: ColumnOrName) -> Column:
    return least(greatest(seconds, lit(FIRST_SECOND)), lit(LAST_SECOND))


class EventClock:
    """Event-time clock for one streaming job. The end-of-stream sentinel is a marker file in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def watermarked(
        self, events_df: DataFrame, delay: int, time_col: str = "ts"
    ) -> DataFrame:
        """Add an ``event_time`` column with a watermark ``delay`` seconds behind the latest event."""
        sentinel_df = self.spark.readStream.text(f"{self.folder}/*").select(
            lit(_CLOSING_SECOND).alias(EVENT_TIME)
        )
        df = events_df.withColumn(EVENT_TIME, clamp_seconds(time_col)).unionByName(
            sentinel_df, allowMissingColumns=True
        )
        is_event = unix_seconds(EVENT_TIME) <= LAST_SECOND
        # Make every column depend on the event time. This prevents predicate pushdown below the watermark, which
        # would drop the sentinel, and keeps the state schema the same in batches with and without the sentinel.
        return (
            df.withColumn(EVENT_TIME, timestamp_seconds(EVENT_TIME))
            .withWatermark(EVENT_TIME, f"{delay} seconds")
            .filter(is_event)
            .withColumns({name: when(is_event, df[name]) for name in events_df.columns})
        )

    def is_closed(self) -> bool:
        return self._tick_file().exists()

    def close(self) -> None:
        """Permanently mark the end of the stream. Any event that arrives after the next micro-batch is late."""
        if not self.is_closed():
            self._tick_file().write_text("closed")

    def _tick_file(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/closed")
