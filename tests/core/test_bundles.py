"""Tests for bundling and unbundling rows."""

import pytest
from pyspark.sql.functions import array_size, lit

from clickloom.operators.bundles import BUNDLE_COLUMN, bundle_rows, unbundle_rows
from tests.support import assert_rows

SCHEMA = "key string, ts bigint, note string, value double"
EDGE_CASE_ROWS = [("a", 1, "x", 0.5)] * 2 + [
    ("a", 1, None, None),
    ("A", 1, "é", 2.0),
    ("", 2, "", 1.0),
    (None,) * 4,
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "keys", [["ts"], ["key", "ts"], ["key", "ts", "note", "value"]]
)
def test_bundle_round_trip_preserves_rows(table, keys, rows):
    input_df = table(SCHEMA, rows).coalesce(1)
    assert_rows(
        unbundle_rows(bundle_rows(input_df, keys)).select(input_df.columns), rows
    )


def test_hot_key_is_split_into_bundles_of_bounded_size(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    df = spark.range(1000, numPartitions=1).withColumn("key", lit("hot"))
    assert_rows(
        bundle_rows(df, ["key"]).select(array_size(BUNDLE_COLUMN)), [(100,)] * 10
    )
