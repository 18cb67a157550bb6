"""Helpers for controlling and inspecting DataFrame partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from clickloom.plans.scratch import materialize


def repartition_by_keys(
    df: DataFrame, num_partitions: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Shuffle into exactly ``num_partitions`` partitions, by hash of ``keys`` or round-robin if there are none."""
    return df.repartition(num_partitions, *keys)


def coalesce_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce into at most ``num_partitions`` partitions without a shuffle. Co-located rows stay co-located."""
    return df.coalesce(num_partitions)


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition up to the default parallelism before expensive per-row work. No-op if there are enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_keys(df, parallelism, keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return ``partition_no, partition_rows`` for each non-empty partition under the current partitioning."""
    partition_ids = df.select(spark_partition_id().alias("partition_no"))
    return partition_ids.groupBy("partition_no").agg(count("*").alias("partition_rows"))


def partition_profile(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Return each key's partition under :func:`repartition_by_keys`: ``keys, n_rows, partition_no, partition_rows``.

    Only one count row per key is repartitioned, and it hashes to the same partition as the key's original rows.
    Profiling a skewed layout is therefore not affected by the skew.
    """
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    partitioned = materialize(
        repartition_by_keys(counts, num_partitions, keys).withColumn(
            "partition_no", spark_partition_id()
        )
    )
    sizes = partitioned.groupBy("partition_no").agg(
        F.sum("n_rows").alias("partition_rows")
    )
    # Safe to broadcast: ``sizes`` has at most ``num_partitions`` rows.
    profile = partitioned.join(broadcast(sizes), "partition_no")
    return profile.select(*keys, "n_rows", "partition_no", "partition_rows")
