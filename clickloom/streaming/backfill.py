"""Run a streaming job to completion over stored logs without dropping late rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import ColumnOrName
from clickloom.plans.scratch import scratch_folder
from clickloom.sources.files import watch_folder, write_partitioned
from clickloom.sources.storage import StoragePath
from clickloom.sources.tables import SCHEMAS, filter_feed, read_table, table_path
from clickloom.streaming.clock import clamp_seconds
from clickloom.streaming.job import StreamJob

BATCH_BYTES_SETTING = "spark.clickloom.backfill.batchBytes"
BATCH_BYTES_PER_CORE = 64 * 1024**2
MIN_SLICE_BYTES = 4096


@dataclass(frozen=True)
class StoredLog:
    """A stored table to replay. ``seconds`` is its event-time column; ``feed`` selects one feed of raw lines."""

    spark: SparkSession
    data_dir: str
    table: str
    seconds: ColumnOrName = "ts"
    feed: str | None = None

    def size(self) -> int:
        return StoragePath(self.spark, table_path(self.data_dir, self.table)).size()

    def read(self) -> DataFrame:
        return self._chosen(read_table(self.spark, self.data_dir, self.table))

    def stream(self) -> DataFrame:
        """Stream the table in place, in file arrival order."""
        # By default Spark skips files that are a week older than the newest it has seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=batch_bytes(self.spark)
        )
        # The file source requires a folder or a glob, and this glob also matches a single file.
        folder, _, name = table_path(self.data_dir, self.table).rpartition("/")
        return self._chosen(
            reader.schema(SCHEMAS[self.table]).parquet(f"{folder}/{{{name}}}")
        )

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df if self.feed is None else filter_feed(df, self.feed)


def batch_bytes(spark: SparkSession) -> int:
    """Return the input bytes per micro-batch: ``BATCH_BYTES_SETTING`` if set, otherwise 64 MB per core."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def backfill(
    start_query: Callable[..., StreamingQuery], *logs: StoredLog, **options: object
) -> StreamJob:
    """Run ``start_query(job, *streams, **options)`` until all windows and timers are flushed, and return the job.

    The logs are first copied into event-time slices, and the job reads one slice per micro-batch. Regardless of file
    order, no row is late, results are emitted as event time advances, and Spark's state holds only about one slice.
    """
    spark = logs[0].spark
    folder = scratch_folder(spark, "slices")
    pending_slices = _write_slices(logs, folder)

    def publish_next_slice() -> None:
        """Move the next slice into the source folders. Runs between batches, so a partial slice is never read."""
        if pending_slices:
            slice_id = min(pending_slices)
            for log_idx in pending_slices.pop(slice_id):
                StoragePath(spark, f"{folder}/{log_idx}/slice={slice_id}").move(
                    f"{folder}/due-{log_idx}/{slice_id}"
                )
        if not pending_slices:
            # The end-of-stream sentinel takes effect only after the batch that reads it.
            job.clock.close()

    job = _new_job(
        start_query, spark, delay=0, interval=0, after_batch=publish_next_slice
    )
    publish_next_slice()
    streams = [
        watch_folder(spark, f"{folder}/due-{idx}/*", log.read().schema)
        for idx, log in enumerate(logs)
    ]
    if late_count := job.run(
        lambda: start_query(job, *streams, **options), until_idle=True
    ):
        raise RuntimeError(
            f"{late_count} rows were late: the logs' seconds are not the event time that the job uses"
        )
    StoragePath(spark, folder).remove()
    return job


def run_available_now(
    start_query: Callable[..., StreamingQuery], *logs: StoredLog, **options: object
) -> StreamJob:
    """Like :func:`backfill`, but read the logs in place. For jobs that do not depend on the watermark."""
    job = _new_job(start_query, logs[0].spark)
    start_query(job, *(log.stream() for log in logs), **options).awaitTermination()
    return job


def _write_slices(logs: Sequence[StoredLog], folder: str) -> dict[int, list[int]]:
    """Write each log partitioned by slice, and map each slice ID to the indices of the logs with rows in it."""
    spark = logs[0].spark
    timestamped_dfs = [
        log.read().withColumn("slice", clamp_seconds(log.seconds)) for log in logs
    ]
    num_slices = 2 + sum(log.size() for log in logs) // max(
        batch_bytes(spark), MIN_SLICE_BYTES
    )
    times_df = reduce(DataFrame.union, (df.select("slice") for df in timestamped_dfs))
    quantiles = times_df.approxQuantile(
        "slice", [i / num_slices for i in range(1, num_slices)], 0.05 / num_slices
    )
    boundaries = sorted({math.ceil(quantile) for quantile in quantiles})

    logs_by_slice = {}
    for log_idx, df in enumerate(timestamped_dfs):
        write_partitioned(
            df.withColumn("slice", _slice_number(col("slice"), boundaries)),
            f"{folder}/{log_idx}",
            ["slice"],
        )
        for name in StoragePath(spark, f"{folder}/{log_idx}").names():
            if name.startswith("slice="):
                logs_by_slice.setdefault(int(name.removeprefix("slice=")), []).append(
                    log_idx
                )
    return logs_by_slice


def _slice_number(ts: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression for ``offset`` plus the number of sorted ``boundaries`` at or before ``ts``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_half = _slice_number(ts, boundaries[mid + 1 :], offset + mid + 1)
    return when(
        ts < boundaries[mid], _slice_number(ts, boundaries[:mid], offset)
    ).otherwise(upper_half)


def _new_job(
    start_query: Callable, spark: SparkSession, **options: object
) -> StreamJob:
    # Batch size scales with the core count, so a single wave of tasks can hold its state.
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    folder = scratch_folder(spark, start_query.__name__.removeprefix("start_"))
    return StreamJob(spark, folder, partitions=num_partitions, **options)
