"""Open streaming sources from the addresses accepted by the CLI."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, current_timestamp, lpad, unix_micros

from clickloom.sources.files import (
    parse_delimited,
    parse_json_lines,
    watch_folder,
    watch_lines,
)
from clickloom.sources.tables import SCHEMAS
from clickloom.sources.topics import open_topic, socket_lines

_LINE_PARSERS = {"csv": parse_delimited, "json": parse_json_lines}
FORMATS = ("parquet", *_LINE_PARSERS)


def open_lines(spark: SparkSession, address: str) -> DataFrame:
    """Stream ``seq, line`` from ``kafka://servers/topic``, ``socket://host:port`` or a folder of text files.

    ``seq`` is unique per line and increases in arrival order. For Kafka it is a number derived from the offset and
    partition. For other sources it is a string that sorts by file name or socket micro-batch, then by line number.
    """
    if address.startswith("kafka://"):
        return open_topic(address).stream(spark).withColumnRenamed("offset", "seq")
    if address.startswith("socket://"):
        host, port = address.removeprefix("socket://").split(":")
        batch_timestamp = unix_micros(current_timestamp()).cast("string")
        lines_df = _number_lines(
            socket_lines(spark, host, int(port)).select(
                batch_timestamp.alias("stretch"), "line"
            )
        )
    else:
        lines_df = watch_numbered_lines(spark, address)
    return lines_df.select(
        concat_ws(" ", "stretch", lpad("line_no", 12, "0")).alias("seq"), "line"
    )


def open_log(
    spark: SparkSession,
    address: str,
    table: str,
    record_format: str,
    has_seq: bool = False,
) -> DataFrame:
    """Stream a table's rows from a folder of Parquet files or from a line-based source.

    Lines contain every column except ``seq``, which :func:`open_lines` generates. Set ``has_seq`` if they include it.
    """
    if record_format == "parquet":
        if address.startswith(("kafka://", "socket://")):
            raise ValueError(
                f"{address} delivers lines, so their format must be {' or '.join(_LINE_PARSERS)}"
            )
        return watch_folder(spark, address, SCHEMAS[table])
    parse = _LINE_PARSERS[record_format]
    lines_df = open_lines(spark, address)
    if has_seq:
        return parse(lines_df.drop("seq"), SCHEMAS[table])
    return parse(lines_df, SCHEMAS[table].removeprefix("seq bigint,"))


def watch_numbered_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``stretch, line, line_no`` from text files.

    ``stretch`` identifies the file split read by one task, and ``line_no`` is the zero-based line number within it.
    Sorting by both orders the rows by file name, then by line.
    """
    split_id = concat_ws(
        " ", "_metadata.file_path", lpad("_metadata.file_block_start", 15, "0")
    )
    lines_df = watch_lines(spark, folder, files_per_batch=files_per_batch)
    return _number_lines(lines_df.select(split_id.alias("stretch"), "line"))


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a zero-based ``line_no`` within each input split.

    Spark does not support row numbers on streams, so this relies on a task reading each split in full and in order.
    """

    def add_line_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = {}
        for batch in batches:
            line_numbers = [np.arange(0)]
            for split_id, num_lines in (
                entry.values()
                for entry in pc.value_counts(batch["stretch"]).to_pylist()
            ):
                line_numbers.append(line_counts.get(split_id, 0) + np.arange(num_lines))
                line_counts[split_id] = line_numbers[-1][-1] + 1
            yield batch.append_column("line_no", pa.array(np.concatenate(line_numbers)))

    return lines_df.mapInArrow(
        add_line_numbers, "stretch string, line string, line_no bigint"
    )
