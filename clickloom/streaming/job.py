"""Run a checkpointed streaming query with named, idempotent outputs."""

import json
import threading
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, closing
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from clickloom.functions.times import MINUTE
from clickloom.operators.ranking import last_per_key
from clickloom.operators.sliding import UNBOUNDED_TIME
from clickloom.plans.scratch import cached
from clickloom.session import bind_to_session, get_unset_defaults, session_settings
from clickloom.sources.storage import StoragePath
from clickloom.sources.tables import from_rows
from clickloom.streaming.clock import FIRST_SECOND, LAST_SECOND, EventClock
from clickloom.streaming.keyed import KeyedTable
from clickloom.streaming.snapshots import SnapshotStore

DEFAULT_DELAY = 10 * MINUTE

# Called with one micro-batch of an output and its batch ID. A batch may be replayed after a failure.
Sink = Callable[[DataFrame, int], None]

# Required for correctness: the watermark follows the slowest input, and windows close even without new data.
_REQUIRED_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state on disk instead of the heap, upload only changes on commit, and skip the per-write lookup for metrics.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk a plain rename is atomic, and Spark's default checkpoint manager spawns a process per file.
_MOUNTED_DISK_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob:
    """Configures and runs one streaming query. Restarting with the same ``folder`` resumes from its checkpoint.

    ``delay`` is the watermark delay in seconds. With a trigger ``interval``, in seconds, the query runs until stopped;
    otherwise it processes the available data and terminates. Each output is stored as Parquet under ``folder``, unless
    ``sinks`` provides a custom sink for it. ``after_batch`` is called after each batch is processed, before the query
    polls for more input.

    ``partitions`` is the number of state partitions. It defaults to the session's shuffle partitions if set, otherwise
    to one per core. Every partition commits files in every batch, and Spark fixes the count on the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        delay: int = DEFAULT_DELAY,
        interval: int | None = None,
        sinks: Mapping[str, Sink] | None = None,
        partitions: int | None = None,
        after_batch: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.folder = folder
        self.delay = delay
        self.interval = interval
        self.partitions = (
            partitions
            or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        self.clock = EventClock(spark, f"{folder}/clock")
        self.checkpoint = f"{folder}/checkpoint"
        self.sinks = dict(sinks or {})
        self._schemas: dict[str, StructType] = {}
        self._after_batch = after_batch
        self._snapshots: dict[str, SnapshotStore] = {}
        self._keyed_tables: dict[str, KeyedTable] = {}

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[["MicroBatch"], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. A batch commits only after the call and its writes finish."""

        def run_batch(rows: DataFrame, batch_id: int) -> None:
            with closing(MicroBatch(self, batch_id, rows)) as batch:
                process_batch(batch)
            self._after_batch()

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval} seconds")
        with session_settings(self.spark, self._settings()):
            return writer.foreachBatch(run_batch).start()

    def run(
        self, start_query: Callable[[], StreamingQuery], until_idle: bool = False
    ) -> int:
        """Start the query and await termination. With ``until_idle``, stop it once all available input is processed.

        Returns the number of late rows dropped across all batches, counted after partial aggregation.
        """
        listener = _LateRowCounter()
        self.spark.streams.addListener(listener)
        try:
            query = start_query()
            if until_idle:
                query.processAllAvailable()
                query.stop()
            query.awaitTermination()
            return listener.total(query.runId)
        finally:
            self.spark.streams.removeListener(listener)

    def run_to_end(self, start_query: Callable[[], StreamingQuery]) -> int:
        """Process all input, close the clock and flush pending state. Return the number of late rows dropped."""
        late_count = self.run(start_query)
        self.clock.close()
        return late_count + self.run(start_query)

    def start_output(
        self, output: str, stream_df: DataFrame, mode: str = "append"
    ) -> StreamingQuery:
        """Write a stream to ``output`` unchanged."""
        self.declare(output, stream_df.schema)
        return self.start(
            stream_df, lambda batch: batch.deliver(output, batch.rows), mode
        )

    def start_routes(
        self, stream_df: DataFrame, **conditions: Column
    ) -> StreamingQuery:
        """Route a stream to multiple outputs. Each keyword maps an output name to its filter condition."""
        self._schemas |= dict.fromkeys(conditions, stream_df.schema)
        return self.start(
            stream_df, lambda batch: batch.route(batch.rows, **conditions)
        )

    def declare(self, output: str, schema: StructType) -> None:
        """Register an output's schema so it reads as empty before its first write."""
        self._schemas[output] = schema

    def deliver(self, output: str, rows: DataFrame, batch_id: int) -> None:
        if output in self.sinks:
            self.sinks[output](rows, batch_id)
        else:
            self._schemas[output] = rows.schema
            rows.write.parquet(
                f"{self._output_folder(output)}/batch_id={batch_id}", mode="overwrite"
            )

    def history(self, output: str) -> DataFrame:
        """Read all rows of a stored output, each with the ``batch_id`` that wrote it."""
        folder = self._output_folder(output)
        if output not in self._schemas:
            return self.spark.read.parquet(folder)
        schema = StructType([*self._schemas[output]]).add("batch_id", "long")
        if not StoragePath(self.spark, folder).exists():
            return from_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def read(self, output: str, *other_outputs: str) -> DataFrame:
        """Read and union one or more stored outputs."""
        df = self.history(output).drop("batch_id")
        return df.unionByName(self.read(*other_outputs)) if other_outputs else df

    def read_latest(self, output: str, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key from an output where later batches update earlier ones."""
        return last_per_key(self.history(output), keys, ["batch_id"]).drop("batch_id")

    def snapshots(self, name: str) -> SnapshotStore:
        return self._snapshots.setdefault(
            name, SnapshotStore(self.spark, f"{self.folder}/carried/{name}")
        )

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return self._keyed_tables.setdefault(
            name, KeyedTable(self.spark, f"{self.folder}/keyed/{name}", keys)
        )

    def watermark(self, batch_id: int) -> int:
        """Return a batch's watermark in epoch seconds, or ``UNBOUNDED_TIME`` once the clock is closed.

        ``foreachBatch`` does not expose it, but Spark writes it to the checkpoint's offset log before the batch starts.
        """
        if batch_id < 0:
            return -UNBOUNDED_TIME
        log_entry = StoragePath(
            self.spark, f"{self.checkpoint}/offsets/{batch_id}"
        ).read_text()
        seconds = json.loads(log_entry.splitlines()[1])["batchWatermarkMs"] // 1000
        if seconds <= FIRST_SECOND:
            return -UNBOUNDED_TIME
        return UNBOUNDED_TIME if seconds > LAST_SECOND else seconds

    def _output_folder(self, output: str) -> str:
        return f"{self.folder}/outputs/{output}"

    def _settings(self) -> dict[str, str]:
        on_mounted_disk = StoragePath(self.spark, self.folder).uri().startswith("file:")
        defaults = _STATE_SETTINGS | (
            _MOUNTED_DISK_CHECKPOINT_SETTINGS if on_mounted_disk else {}
        )
        return (
            get_unset_defaults(self.spark, defaults)
            | _REQUIRED_SETTINGS
            | {_SHUFFLE_PARTITIONS_SETTING: str(self.partitions)}
        )


class MicroBatch:
    """One micro-batch of a streaming job: its rows, the event-time range it finalizes, and its outputs.

    Writes to storage run concurrently in background threads and complete before the batch ends.
    """

    def __init__(self, job: StreamJob, batch_id: int, rows: DataFrame):
        self.job = job
        self.id = batch_id
        # The streaming query's own session disables adaptive query execution, and with it skew handling.
        self.rows = bind_to_session(rows, job.spark)
        self._caches = ExitStack()
        self._pool = ThreadPoolExecutor()
        self._writes: list[Future] = []

    def close(self) -> None:
        """Wait for all writes, unpersist cached DataFrames, and propagate any write failure."""
        with self._caches, self._pool:
            for future in self._writes:
                future.result()

    @cached_property
    def since(self) -> int:
        """The previous batch's watermark in epoch seconds. All earlier events had arrived by that batch."""
        return self.job.watermark(self.id - 1)

    @cached_property
    def until(self) -> int:
        """This batch's watermark in epoch seconds. All earlier events have arrived."""
        return self.job.watermark(self.id)

    def settles(self, ts: Column) -> Column:
        """Return whether this is the first batch whose watermark has passed ``ts``, in epoch seconds."""
        return (ts >= self.since) & (ts < self.until)

    def cached(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch ends."""
        return self._caches.enter_context(cached(rows))

    def computed(self) -> DataFrame:
        """Cache, materialize and return the batch's rows.

        Spark commits state only after the batch is fully evaluated, so this is needed even if the rows are unused.
        """
        self.cached(self.rows).count()
        return self.rows

    def deliver(self, output: str, rows: DataFrame) -> None:
        if output in self.job.sinks:
            self.job.deliver(output, rows, self.id)
        else:
            self._write(self.job.deliver, output, rows, self.id)

    def route(self, rows: DataFrame, **conditions: Column) -> None:
        """Cache ``rows`` and route them to outputs. Each keyword maps an output name to its filter condition."""
        self.cached(rows)
        for output, condition in conditions.items():
            self.deliver(output, rows.filter(condition))

    def carried(self, name: str) -> DataFrame | None:
        """Return the latest snapshot saved under ``name`` by an earlier batch, or ``None``."""
        return self.job.snapshots(name).latest(before=self.id)

    def with_carried(self, name: str, rows: DataFrame) -> DataFrame:
        snapshot_df = self.carried(name)
        return (
            rows
            if snapshot_df is None
            else rows.unionByName(snapshot_df, allowMissingColumns=True)
        )

    def carry(self, name: str, rows: DataFrame) -> None:
        """Replace the snapshot that later batches read. Skipped once the clock is closed, as no batches follow."""
        if self.until < UNBOUNDED_TIME:
            self._write(self.job.snapshots(name).save, rows, self.id)

    def with_remembered(
        self, table: KeyedTable, rows: DataFrame, due: Column | None = None
    ) -> DataFrame:
        """Union ``rows`` with the state that earlier batches stored for their keys and for keys that may be ``due``."""
        state_df = table.look_up(rows, self.id, due)
        return (
            rows
            if state_df is None
            else rows.unionByName(state_df, allowMissingColumns=True)
        )

    def remember(
        self, table: KeyedTable, updates_df: DataFrame, keep: Column | None = None
    ) -> None:
        """Upsert one state row per changed key. Unlike :meth:`carry`, this leaves all other keys unchanged."""
        if self.until < UNBOUNDED_TIME:
            self._write(table.update, updates_df, self.id, keep)

    def _write(self, write_fn: Callable, *args: object) -> None:
        self._writes.append(
            self._pool.submit(
                inheritable_thread_target(self.job.spark)(write_fn), *args
            )
        )


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the running micro-batch to finish and commit, then stop the query."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(0.05)
    query.stop()


class _LateRowCounter(StreamingQueryListener):
    """Counts dropped late rows per run. The query itself retains progress only for its most recent batches."""

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def total(self, run_id: str) -> int:
        """Return a run's late row count, waiting for its termination event so that every batch is included."""
        with self._changed:
            if not self._changed.wait_for(lambda: run_id in self._ended, 10 * MINUTE):
                raise TimeoutError("Spark did not report the end of the query")
        return self._dropped[run_id]

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        self._dropped[str(progress.runId)] += sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()
