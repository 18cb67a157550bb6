"""Tests for file sources, the catalog, databases, report stores and topics."""

import json
import uuid

import pytest

from clickloom.sources import files
from clickloom.sources.catalog import Warehouse, query_views, shared_view
from clickloom.sources.streams import open_lines, open_log
from clickloom.sources.tables import from_rows
from clickloom.sources.topics import MESSAGE_SCHEMA, FolderTopic, KafkaTopic
from clickloom.streaming.job import StreamJob
from tests.support import assert_rows

EDGE_CASE_ROWS = [
    (1, 'say "hi", \\ ok'),
    (2, "  padded "),
    (2**62, "é 限量"),
    (None, None),
    (5, "two\nlines"),
]
SCHEMA = "id bigint, text string"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"shop_{uuid.uuid4().hex}", f"{tmp_path}/warehouse")


def test_from_rows_applies_declared_schema(spark):
    assert_rows(from_rows(spark, EDGE_CASE_ROWS, SCHEMA), EDGE_CASE_ROWS)
    empty_df = from_rows(spark, [], SCHEMA)
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("id", "bigint"),
        ("text", "string"),
    ]


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_csv_round_trip(spark, table, tmp_path, schema):
    files.write_csv(table(SCHEMA, EDGE_CASE_ROWS), f"{tmp_path}/out")
    assert_rows(
        files.read_csv(spark, f"{tmp_path}/out/*.csv", schema, multiline=True),
        EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_json_round_trip(spark, table, tmp_path, schema):
    table(SCHEMA, EDGE_CASE_ROWS).write.json(f"{tmp_path}/out")
    assert_rows(files.read_json_lines(spark, f"{tmp_path}/out", schema), EDGE_CASE_ROWS)
    assert_rows(
        files.parse_json_lines(files.read_lines(spark, f"{tmp_path}/out"), SCHEMA),
        EDGE_CASE_ROWS,
    )


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(ValueError, match="notes.csv"):
        files.write_csv(spark.range(1), str(tmp_path), replace=True)
    with pytest.raises(ValueError, match="notes.csv"):
        files.write_partitioned(
            spark.range(1).selectExpr("id", "id AS day"),
            str(tmp_path),
            ["day"],
            replace=True,
        )
    assert (tmp_path / "notes.csv").exists()


def test_parse_delimited_tolerates_malformed_lines(table):
    lines = table("line string", [(" 1 | a |extra",), ("one|b",), ("3",), (None,)])
    assert_rows(
        files.parse_delimited(lines, SCHEMA, "|"),
        [(1, "a"), (None, "b"), (3, None), (None, None)],
    )


def test_query_views_shadow_session_views_without_replacing_them(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    sql = "WITH doubled AS (SELECT id * 2 AS id FROM numbers) SELECT sum(id) FROM doubled -- a note"
    assert_rows(query_views(spark, sql, numbers=spark.range(4)), [(12,)])
    assert spark.table("numbers").count() == 1


def test_shared_view_is_visible_across_sessions(spark):
    with shared_view(spark.range(3), "shared_numbers") as view_name:
        assert_rows(
            spark.newSession().sql(f"SELECT * FROM {view_name}"), spark.range(3)
        )
    assert not spark.catalog.tableExists(view_name)


def test_warehouse_tables_are_recreated_loaded_and_replaced(warehouse, tmp_path):
    (tmp_path / "export.tsv").write_text("1\ta,b\n\t\n")
    for _ in range(2):
        warehouse.recreate("loaded", SCHEMA)
        warehouse.load_delimited("loaded", f"{tmp_path}/export.tsv")
        warehouse.replace("copy", warehouse.table("loaded"))
    assert_rows(warehouse.table("copy"), [(1, "a,b"), (None, None)])


def test_publishing_a_batch_is_idempotent(spark, table, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", segment_size=10)
    assert topic.read(spark).isEmpty()
    for _ in range(2):
        topic.publish(table(MESSAGE_SCHEMA, [(0, "a"), (1, "a")]), batch_id=0)
    assert_rows(topic.read(spark), [(0, "a"), (1, "a")])
    with pytest.raises(ValueError, match="whole segments"):
        topic.stream(spark, max_per_batch=9)


def test_kafka_options_and_records(table):
    topic = KafkaTopic("broker.example:9092", "readings", partitions=2)
    assert topic.read_options(None, None)["startingOffsets"] == "earliest"
    options = topic.read_options(7, 500)
    assert json.loads(options["startingOffsets"]) == {"readings": {"0": 7, "1": 7}}
    assert options["maxOffsetsPerTrigger"] == "500"
    assert json.loads(topic.read_options({1: 3}, None)["assign"]) == {"readings": [1]}
    assert_rows(
        topic.records(table(MESSAGE_SCHEMA, [(4, "{}")])), [("readings", "4", "{}")]
    )


def test_open_lines_supports_socket_source(spark):
    lines = open_lines(spark, "socket://feed.example:9999")
    assert lines.isStreaming and lines.columns == ["seq", "line"]


def test_message_offsets_are_unique_across_kafka_partitions(table):
    records = table(
        "partition int, offset bigint, value binary",
        [(0, 8, b"c"), (1, 7, b"b"), (0, 7, b"a")],
    )
    offsets, lines = zip(*sorted(KafkaTopic.messages(records).collect()))
    assert len(set(offsets)) == 3 and lines == ("a", "b", "c")


def test_lines_are_ordered_by_file_and_position_regardless_of_input_splits(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 300)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lines = [str(i % 50) for i in range(600)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.1").write_text("\n".join(lines[500:]))
    (tmp_path / "in" / "a").write_text("\n".join(lines[:500]))
    job = StreamJob(spark, f"{tmp_path}/job")
    job.start_output("lines", open_lines(spark, f"{tmp_path}/in")).awaitTermination()
    positions, actual_lines = zip(*sorted(job.read("lines").collect()))
    assert list(actual_lines) == lines and len(set(positions)) == 600


def test_open_log_preserves_existing_sequence_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text('{"seq": 41, "ts": 5}')
    job = StreamJob(spark, f"{tmp_path}/job")
    receipts = open_log(spark, f"{tmp_path}/in", "receipts", "json", True)
    job.start_output("receipts", receipts).awaitTermination()
    assert_rows(job.read("receipts"), [(41, None, None, 5)])
