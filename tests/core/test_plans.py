"""Tests for shared scratch directories, materialization, caching and partitioning."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from clickloom.plans import layout, scratch
from clickloom.session import get_unset_defaults, session_settings
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


def make_stub_session(master, checkpoint_dir):
    """Build a minimal SparkSession stub for resolving the shared directory."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_stub_session("yarn", None))


def test_shared_root_is_reused_in_local_mode():
    session = make_stub_session("local[2]", None)
    assert scratch.shared_root(session) == scratch.shared_root(session)


def test_materialize_truncates_lineage(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert "Range" not in get_executed_plan(materialized_df)
    assert_rows(materialized_df, spark.range(5))


def test_cached_unpersists_on_error(spark):
    df = spark.range(123)
    with pytest.raises(KeyError), scratch.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_defaults_respect_explicit_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(
        spark, get_unset_defaults(spark, {configured_key: "99", unset_key: "7"})
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("2", "7")
    assert spark.conf.get(unset_key, None) is None


def test_partition_profile_matches_actual_distribution(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN nullif(id % 50, 1) ELSE id END AS key"
    )
    partitioned_df = layout.repartition_by_keys(df, 16, ["key"])
    profile = layout.partition_profile(df, 16, ["key"])
    row_counts = (
        partitioned_df.withColumn("partition_no", spark_partition_id())
        .groupBy("key", "partition_no")
        .count()
    )
    assert_rows(profile.select("key", "partition_no", "n_rows"), row_counts)
    assert_rows(
        profile.select("partition_no", "partition_rows").distinct(),
        layout.partition_sizes(partitioned_df),
    )


def test_coalesce_partitions_avoids_shuffle(spark):
    coalesced_df = layout.coalesce_partitions(spark.range(0, 80, numPartitions=8), 2)
    assert "Exchange" not in get_executed_plan(coalesced_df)
    assert collect_sorted_rows(layout.partition_sizes(coalesced_df)) == [
        (0, 40),
        (1, 40),
    ]


def test_ensure_min_parallelism_repartitions_only_when_needed(spark):
    assert "Exchange" in get_executed_plan(
        layout.ensure_min_parallelism(spark.range(0, 9, numPartitions=1), "id")
    )
    assert "Exchange" not in get_executed_plan(
        layout.ensure_min_parallelism(spark.range(0, 99, numPartitions=16), "id")
    )
