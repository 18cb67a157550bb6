"""Kafka and file-backed message topics. Messages have the schema ``offset bigint, line string``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.sources.files import watch_folder
from clickloom.sources.storage import StoragePath
from clickloom.sources.tables import from_rows

MESSAGE_SCHEMA = "offset bigint, line string"
PARTITIONED_SCHEMA = (
    "topic string, partition_no int, message_offset bigint, line string"
)
# Maximum supported number of partitions per Kafka topic.
MAX_PARTITIONS = 100_000

# A (topic name, partition number) pair.
Partition = tuple[str, int]


class Topic(Protocol):
    def stream(
        self,
        spark: SparkSession,
        start_offset: int | None = None,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages from ``start_offset`` (default: earliest), at most ``max_per_batch`` per micro-batch."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of at most ``segment_size`` messages each.

    Publishing is idempotent: republishing a batch overwrites it.
    """

    folder: str
    segment_size: int = 100_000

    def stream(
        self,
        spark: SparkSession,
        start_offset: int | None = None,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        if max_per_batch is not None and max_per_batch < self.segment_size:
            raise ValueError(
                f"a batch takes whole segments, so at least {self.segment_size} messages"
            )
        max_segments = (
            None if max_per_batch is None else max_per_batch // self.segment_size
        )
        messages_df = watch_folder(
            spark, self._batch("*"), MESSAGE_SCHEMA, files_per_batch=max_segments
        )
        return (
            messages_df
            if start_offset is None
            else messages_df.filter(col("offset") >= start_offset)
        )

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        writer = messages_df.select("offset", "line").write.option(
            "maxRecordsPerFile", self.segment_size
        )
        writer.parquet(self._batch(batch_id), mode="overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        if not StoragePath(spark, self.folder).exists():
            return from_rows(spark, [], MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def _batch(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch-{batch_id}"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Delivery is at-least-once, keyed by source offset.

    Kafka offsets are per partition, so a message's ``offset`` is computed as ``Kafka offset * MAX_PARTITIONS +
    partition`` to make it unique across the topic. Start offsets are native Kafka offsets.

    ``partitions`` is used only when starting from a single offset, because Kafka requires one for every partition.
    """

    servers: str
    name: str
    partitions: int = 1

    def stream(
        self,
        spark: SparkSession,
        start_offset: int | Mapping[int, int] | None = None,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.read_options(start_offset, max_per_batch)
        )
        return self.messages(reader.load())

    @staticmethod
    def messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to ``MESSAGE_SCHEMA``."""
        return records_df.selectExpr(
            f"offset * {MAX_PARTITIONS} + partition AS offset", "string(value) AS line"
        )

    def read_options(
        self, start_offset: int | Mapping[int, int] | None, max_per_batch: int | None
    ) -> dict[str, str]:
        """Build source options that subscribe to the topic, or assign specific partitions if offsets are given."""
        options = {"kafka.bootstrap.servers": self.servers}
        if start_offset is None:
            options |= {"subscribe": self.name, "startingOffsets": "earliest"}
        else:
            if isinstance(start_offset, int):
                start_offset = dict.fromkeys(range(self.partitions), start_offset)
            options["assign"] = json.dumps({self.name: sorted(start_offset)})
            options["startingOffsets"] = json.dumps({self.name: dict(start_offset)})
        if max_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return options

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        self.records(messages_df).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def records(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the ``topic, key, value`` schema expected by the Kafka sink."""
        return messages_df.select(
            lit(self.name).alias("topic"),
            col("offset").cast("string").alias("key"),
            col("line").alias("value"),
        )


def open_topic(address: str, segment_size: int = FolderTopic.segment_size) -> Topic:
    """Return the topic for a ``kafka://servers/name`` address or a folder path."""
    if address.startswith("kafka://"):
        return KafkaTopic(*address.removeprefix("kafka://").split("/", 1))
    return FolderTopic(address, segment_size)


def stream_partitions(
    spark: SparkSession, address: str, topics: Sequence[str] = ()
) -> DataFrame:
    """Stream the given topics (default: all) with ``PARTITIONED_SCHEMA``.

    ``address`` is either ``kafka://servers`` or a folder where Parquet files arrive in offset order.
    """
    if not address.startswith("kafka://"):
        messages_df = watch_folder(spark, address, PARTITIONED_SCHEMA)
        return messages_df.filter(col("topic").isin(*topics)) if topics else messages_df
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", address.removeprefix("kafka://")
    )
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
    )
    records_df = reader.options(**subscription, startingOffsets="earliest").load()
    return records_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS message_offset",
        "string(value) AS line",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` from a TCP socket. For testing only: lines cannot be replayed after a failure."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
        .toDF("line")
    )
