"""Tests for streaming infrastructure: event time, retries, snapshots, backfills and keyed sinks."""

import json
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickloom.operators.sliding import Windows, pane_counts, sliding_counts
from clickloom.sources.files import watch_folder
from clickloom.sources.tables import SCHEMAS, read_table
from clickloom.sources.topics import PARTITIONED_SCHEMA, stream_partitions
from clickloom.streaming.archive import read_archived_messages, start_archive
from clickloom.streaming.backfill import BATCH_BYTES_SETTING, StoredLog, backfill
from clickloom.streaming.documents import arrow_file_system, bulk_request
from clickloom.streaming.job import StreamJob, stop_gracefully
from clickloom.streaming.keyed import KeyedTable
from clickloom.streaming.ordered import start_ordered_stream
from clickloom.streaming.snapshots import SnapshotStore
from clickloom.streaming.windows import (
    start_updating_report,
    start_sliding_report,
    tumbling_aggregates,
)
from tests.support import (
    assert_rows,
    append_to_table,
    collect_sorted_rows,
    count_rows_per_file,
)

TABLE = "receipts"
WINDOWS = Windows(20, 10)


def at(*timestamps):
    return [{"seq": ts, "ts": ts} for ts in timestamps]


def count_report(panes, windows):
    return sliding_counts(panes, [], windows)


def start_sliding(job, events):
    return start_sliding_report(job, "out", events, [], WINDOWS, count_report)


def start_revised(job, events):
    return start_updating_report(job, "out", events, [], WINDOWS, count_report, wait=1)


def start_tumbling(job, events):
    return job.start_output(
        "out", tumbling_aggregates(job, events, [], 10, F.count("*").alias("n"))
    )


parametrize_window_types = pytest.mark.parametrize(
    ("start", "windows"),
    [
        (start_sliding, WINDOWS),
        (start_revised, WINDOWS),
        (start_tumbling, Windows.tumbling(10)),
    ],
)


def test_ordered_stream_emits_events_as_watermark_advances(live):
    def start(job, events):
        return start_ordered_stream(
            job, lambda batch, df: batch.deliver("out", df), events
        )

    run = live(start, TABLE, delay=5)
    run.push(at(100, 104, 105, 105, 110))
    assert run.delivered("out", "ts") == [(100,), (104,)]
    run.push(at(106, 103))
    run.close()
    # 103 arrived behind the watermark and is dropped. The state store preserves duplicates and nulls.
    assert run.delivered("out", "ts", "channel") == [
        (ts, None) for ts in (100, 104, 105, 105, 106, 110)
    ]


@parametrize_window_types
def test_backfill_keeps_late_events_and_extreme_timestamps(
    spark, setting, monkeypatch, tmp_path, start, windows
):
    setting(BATCH_BYTES_SETTING, 1)
    monkeypatch.setattr("clickloom.streaming.backfill.MIN_SLICE_BYTES", 1500)
    for timestamps in (
        [500_000, 500_011],
        [-35, -25, -1, 0, 500_005],
        [-26, 7, 10**15, 10**15 + 10],
    ):
        append_to_table(tmp_path, TABLE, at(*timestamps))
    expected = count_report(
        pane_counts(read_table(spark, tmp_path, TABLE), [], windows), windows
    )
    assert_rows(
        backfill(start, StoredLog(spark, tmp_path, TABLE)).read_latest(
            "out", ["window_end"]
        ),
        expected,
    )


def test_backfill_of_unsorted_files_emits_incrementally_with_bounded_state(
    spark, setting, tmp_path
):
    setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    for file_index in range(4):
        append_to_table(
            tmp_path, TABLE, at(*range(10_000 + file_index * 100, 410_000, 400))
        )
    log = StoredLog(spark, tmp_path, TABLE)
    queries = []
    setting(BATCH_BYTES_SETTING, log.size() // 2)

    def start(job, events):
        queries.append(
            start_ordered_stream(
                job, lambda batch, df: batch.deliver("out", df), events
            )
        )
        return queries[0]

    history = backfill(start, log).history("out")
    assert_rows(history.drop("batch_id"), log.read())
    assert (
        max(
            count
            for _, count in collect_sorted_rows(history.groupBy("batch_id").count())
        )
        < 1200
    )
    assert (
        0
        < max(
            progress.stateOperators[0].numRowsTotal
            for progress in queries[0].recentProgress
        )
        < 1200
    )


def test_late_rows_are_counted_across_all_batches(spark, setting, tmp_path):
    setting("spark.sql.streaming.numRecentProgressUpdates", 2)
    for ts in (1000, 2000, 5, 3000):
        append_to_table(tmp_path, TABLE, at(ts))
    events = watch_folder(
        spark, f"{tmp_path}/{TABLE}.parquet", SCHEMAS[TABLE], files_per_batch=1
    )
    job = StreamJob(spark, f"{tmp_path}/job", delay=0)
    assert job.run(lambda: start_tumbling(job, events)) == 1


@parametrize_window_types
def test_backfill_of_an_empty_log(spark, tmp_path, start, windows):
    append_to_table(tmp_path, TABLE, [])
    result = backfill(start, StoredLog(spark, tmp_path, TABLE)).read("out")
    assert result.isEmpty() and result.columns == ["window_end", "n"]


def test_batch_retry_after_completed_writes_is_idempotent(live, monkeypatch):
    run = live(start_sliding, TABLE)
    run.push(at(100, 115))
    original_save = SnapshotStore.save

    def save_and_fail(*args):
        original_save(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SnapshotStore, "save", save_and_fail)
        run.push(at(125))
    run.resume()
    run.close()
    assert run.delivered("out") == [(110, 1), (120, 2), (130, 2), (140, 1)]


def test_batch_recovers_from_executor_loss(spark, live, monkeypatch):
    original_deliver = StreamJob.deliver

    def deliver_after_executor_loss(*args):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_deliver(*args)

    monkeypatch.setattr(StreamJob, "deliver", deliver_after_executor_loss)
    run = live(start_sliding, TABLE)
    run.push(at(100, 115))
    run.push(at(125))
    run.close()
    assert run.delivered("out") == [(110, 1), (120, 2), (130, 2), (140, 1)]


def test_graceful_stop_waits_for_custom_sink_to_finish_batch(spark, tmp_path):
    received, started = [], threading.Event()

    def slow_sink(batch_df, batch_id):
        started.set()
        time.sleep(1)
        received.extend(collect_sorted_rows(batch_df))

    append_to_table(tmp_path, TABLE, at(1, 2))
    job = StreamJob(spark, f"{tmp_path}/job", interval=0, sinks={"out": slow_sink})
    query = job.start_output(
        "out",
        watch_folder(spark, f"{tmp_path}/{TABLE}.parquet", SCHEMAS[TABLE]).select("ts"),
    )
    assert started.wait(60)
    stop_gracefully(query)
    assert received == [(1,), (2,)] and not query.isActive
    assert Path(job.checkpoint, "commits", "0").exists()


def test_snapshot_store_skips_incomplete_versions_and_prunes_only_its_own(
    spark, tmp_path
):
    SnapshotStore(spark, str(tmp_path)).save(spark.range(1), 1)
    snapshots = SnapshotStore(spark, str(tmp_path))
    for batch_id in (2, 3, 10):
        snapshots.save(spark.range(batch_id), batch_id)
    (tmp_path / "version-11").mkdir()
    assert (snapshots.latest().count(), snapshots.latest(before=10).count()) == (10, 3)
    assert snapshots.latest(before=1) is None
    assert sorted(int(path.name.rpartition("-")[2]) for path in tmp_path.iterdir()) == [
        1,
        3,
        10,
        11,
    ]


def test_keyed_table_compacts_small_upserts_and_handles_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.streaming.keyed.MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert table.current() is None and table.look_up(spark.range(1)) is None
    table.update(spark.range(100_000).withColumn("value", lit(0)), 0)
    for version in (1, 2, 3, 3, 5, 6, 6, 7):
        table.update(
            spark.range(version % 2, version % 2 + 1).withColumn("value", lit(version)),
            version,
        )
    (tmp_path / "versions-8-8").mkdir()

    reopened = KeyedTable(spark, str(tmp_path), ["id"])
    assert_rows(reopened.look_up(spark.range(-1, 3)), [(0, 6), (1, 7), (2, 0)])
    assert_rows(
        reopened.look_up(spark.range(0), before=7, due=col("value") > 0),
        [(0, 6), (1, 5)],
    )
    assert reopened.current().count() == 100_000 and reopened.last_version() == 7
    assert (tmp_path / "versions-0-0").exists() and sum(
        count_rows_per_file(tmp_path).values()
    ) < 100_010


def test_archive_respects_rate_limit_and_resumes_from_partition_offsets(
    spark, table, tmp_path, monkeypatch
):
    def archive_messages(*messages):
        table(PARTITIONED_SCHEMA, messages).write.parquet(
            f"{tmp_path}/topics", mode="append"
        )
        job = StreamJob(spark, f"{tmp_path}/job")
        stream = stream_partitions(spark, f"{tmp_path}/topics", ["a", "A"])
        start_archive(
            job, stream, {("a", 0): 1}, max_per_partition=2
        ).awaitTermination()
        return read_archived_messages(job)

    def fail_save(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SnapshotStore, "save", fail_save)
        archive_messages(
            *(("a", 0, offset, "same") for offset in range(4)),
            ("a", 1, 0, None),
            ("other", 0, 0, ""),
        )
    replayed = [
        ("a", 0, 1, "same", 1, 3),
        ("a", 0, 2, "same", 1, 3),
        ("a", 0, 3, "same", 3, 4),
        ("a", 1, 0, None, 0, 1),
    ]
    assert_rows(
        archive_messages(("a", 1, 1, ""), ("A", 0, 0, "")),
        [*replayed, ("a", 1, 1, "", 1, 2), ("A", 0, 0, "", 0, 1)],
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        archive_messages(("a", 1, 0, "again"))


class FileBackedKeyValueClient:
    """Fake key-value client that stores each field in a file so that it is visible to all tasks."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def hmget(self, name, fields):
        paths = (self.folder / f"{name}.{field}" for field in fields)
        return [path.read_bytes() if path.exists() else None for path in paths]

    def hset(self, name, mapping):
        for field, record in mapping.items():
            (self.folder / f"{name}.{field}").write_text(record)

    def close(self):
        pass


def test_arrow_file_system_resolves_hadoop_object_store_uris():
    # The bucket is fake. Specifying a region avoids a network request.
    filesystem, path = arrow_file_system(
        "s3a://key:secret@bucket/index?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "bucket/index")


def test_bulk_request_has_an_action_line_before_each_document():
    lines = [
        json.loads(line)
        for line in bulk_request("readings", {"7": '{"a": "1"}'}).splitlines()
    ]
    assert lines == [{"index": {"_index": "readings", "_id": "7"}}, {"a": "1"}]
