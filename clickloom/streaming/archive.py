"""Archive messages from partitioned topics and log the offset ranges of each output batch."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.operators.joins import join_lookup
from clickloom.plans.scratch import cached
from clickloom.sources.tables import from_rows
from clickloom.sources.topics import PARTITIONED_SCHEMA, Partition
from clickloom.streaming.job import MicroBatch, StreamJob

MAX_PER_PARTITION = 1_000_000
RANGE_SCHEMA = "topic string, partition_no int, from_offset bigint, until_offset bigint"
_OFFSET_SCHEMA = "topic string, partition_no int, next_offset bigint"
_PARTITION = ["topic", "partition_no"]


def start_archive(
    job: StreamJob,
    messages_df: DataFrame,
    start_offsets: Mapping[Partition, int] | None = None,
    max_per_partition: int = MAX_PER_PARTITION,
) -> StreamingQuery:
    """Write ``PARTITIONED_SCHEMA`` messages to the ``messages`` output and their offset ranges to ``ranges``.

    Each partition begins at its start offset (default: 0). An output batch covers at most ``max_per_partition``
    offsets per partition, so a larger micro-batch is split into several. Offsets are committed after all of them are
    written. A message below its partition's committed offset fails the job, because it would fall into a range that
    is already logged.
    """
    initial_offsets = dict(start_offsets or {})

    def offsets_to_df(offsets: Mapping[Partition, int]) -> DataFrame:
        return from_rows(
            job.spark, [(*tp, offset) for tp, offset in offsets.items()], _OFFSET_SCHEMA
        )

    # Everything collected or broadcast here has only one row per topic partition.
    def process_batch(batch: MicroBatch) -> None:
        committed = batch.carried("offsets")
        committed = [] if committed is None else committed.collect()
        offsets = initial_offsets | {
            (row.topic, row.partition_no): row.next_offset for row in committed
        }
        output_batch_id = max((row.deliveries for row in committed), default=0)

        joined_df = batch.rows.join(
            broadcast(offsets_to_df(initial_offsets)), _PARTITION, "left"
        )
        with cached(
            joined_df.filter("message_offset >= coalesce(next_offset, 0)").drop(
                "next_offset"
            )
        ) as df:
            spans = (
                df.groupBy(_PARTITION)
                .agg(F.min("message_offset"), F.max("message_offset") + 1)
                .collect()
            )
            if out_of_order := [
                span[:2] for span in spans if span[2] < offsets.setdefault(span[:2], 0)
            ]:
                raise ValueError(f"messages of {out_of_order} came out of order")
            end_offsets = {span[:2]: span[3] for span in spans}
            max_lag = max(
                (end - offsets[tp] for tp, end in end_offsets.items()), default=0
            )
            for _ in range(math.ceil(max_lag / max_per_partition)):
                until_offsets = {
                    tp: min(end, offsets[tp] + max_per_partition)
                    for tp, end in end_offsets.items()
                }
                offset_ranges = [
                    (*tp, offsets[tp], end)
                    for tp, end in until_offsets.items()
                    if end > offsets[tp]
                ]
                _deliver_batch(
                    job,
                    df,
                    from_rows(job.spark, offset_ranges, RANGE_SCHEMA),
                    output_batch_id,
                )
                offsets, output_batch_id = offsets | until_offsets, output_batch_id + 1
        batch.carry(
            "offsets",
            offsets_to_df(offsets).withColumn("deliveries", lit(output_batch_id)),
        )

    job.declare("messages", StructType.fromDDL(PARTITIONED_SCHEMA))
    job.declare("ranges", StructType.fromDDL(RANGE_SCHEMA))
    return job.start(messages_df, process_batch)


def read_archived_messages(job: StreamJob) -> DataFrame:
    """Return all archived messages, each joined to the offset range logged for its partition and output batch."""
    return join_lookup(
        job.history("messages"), job.history("ranges"), [*_PARTITION, "batch_id"]
    ).drop("batch_id")


def _deliver_batch(
    job: StreamJob, messages_df: DataFrame, ranges_df: DataFrame, batch_id: int
) -> None:
    joined_df = messages_df.join(broadcast(ranges_df), _PARTITION)
    in_range_df = joined_df.filter(
        "message_offset >= from_offset AND message_offset < until_offset"
    )
    job.deliver("messages", in_range_df.select(messages_df.columns), batch_id)
    job.deliver("ranges", ranges_df, batch_id)
