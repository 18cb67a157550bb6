"""Tests for the Python user-defined function (UDF) extension points."""

import statistics
import uuid
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from clickloom.operators import user_functions
from clickloom.operators.sliding import Windows
from clickloom.operators.user_functions import Aggregate
from clickloom.sources.catalog import query_views
from tests.support import assert_rows

DISTINCT_VALUES = Aggregate(
    start=frozenset,
    add=lambda acc, value: acc | {value},
    merge=frozenset.union,
    finish=len,
    result_type="int",
)


@pytest.fixture
def numbers(spark):
    return spark.range(0, 60, numPartitions=3).selectExpr(
        "id", "nullif(id % 2, 1) AS key", "id % 10 AS value"
    )


@pytest.fixture
def resource(tmp_path):
    """Return a context manager factory that writes a marker file on every open and close."""

    @contextmanager
    def open_tracked_resource():
        (tmp_path / f"{uuid.uuid4()}.opened").touch()
        try:
            yield 100
        finally:
            (tmp_path / f"{uuid.uuid4()}.closed").touch()

    return open_tracked_resource


def count_opens_and_closes(marker_dir):
    return len(list(marker_dir.glob("*.opened"))), len(
        list(marker_dir.glob("*.closed"))
    )


def test_scalar_udf_works_in_sql_and_dataframe_api(spark, table):
    add_udf = user_functions.register_scalar(
        spark, "add_exactly", lambda a, b: None if a is None else a + b, "bigint"
    )
    df = table("x bigint", [(2**60,), (None,)])
    expected = [(2**60 + 1,), (None,)]
    assert_rows(df.select(add_udf("x", lit(1))), expected)
    assert_rows(
        query_views(spark, "SELECT add_exactly(x, 1) FROM numbers", numbers=df),
        expected,
    )


@pytest.mark.parametrize("open_states", [1, 1000])
def test_aggregate_merges_partial_states_across_tasks(
    numbers, monkeypatch, setting, open_states
):
    monkeypatch.setattr(user_functions, "MAX_OPEN_STATES", open_states)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_rows(
        user_functions.aggregate_with(numbers, ["key"], "value", DISTINCT_VALUES, "n"),
        [(0, 5), (None, 5)],
    )
    assert_rows(
        user_functions.aggregate_with(numbers, [], "value", DISTINCT_VALUES, "n"),
        [(10,)],
    )


def test_sql_aggregate_supports_single_and_two_stage_aggregation(spark, numbers):
    user_functions.register_aggregate(spark, "variety", DISTINCT_VALUES)
    salted = (
        "SELECT key, variety_partial(value) AS state FROM numbers GROUP BY key, id % 7"
    )
    for sql in (
        "SELECT key, variety(value) FROM numbers",
        f"SELECT key, variety_merge(state) FROM ({salted})",
    ):
        assert_rows(
            query_views(spark, f"{sql} GROUP BY key", numbers=numbers),
            [(0, 5), (None, 5)],
        )


def test_table_function_opens_its_resource_once_per_partition(
    spark, numbers, resource, tmp_path
):
    def count_up(base, number, modulus):
        return ((base + offset,) for offset in range(number % modulus))

    user_functions.register_table_function(
        spark, "count_up", count_up, "n int", resource
    )
    result = query_views(
        spark,
        "SELECT id, n FROM numbers, LATERAL inline(count_up(id, 3))",
        numbers=numbers,
    )
    assert_rows(
        result,
        [
            (row_id, 100 + offset)
            for row_id in range(60)
            for offset in range(row_id % 3)
        ],
    )
    assert count_opens_and_closes(tmp_path) == (3, 3)


def test_map_partitions_opens_its_resource_once_per_partition(
    numbers, resource, setting, tmp_path
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def add_base(base, batch):
        return pa.record_batch(
            {"n": [base + value for value in batch["id"].to_pylist()]}
        )

    assert_rows(
        user_functions.map_partitions(numbers, add_base, "n bigint", resource),
        [(n,) for n in range(100, 160)],
    )
    assert count_opens_and_closes(tmp_path) == (3, 3)


def test_resource_is_closed_after_a_failure(numbers, resource, tmp_path):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        user_functions.for_each_partition(
            numbers.coalesce(1), lambda base, batch: base / 0, resource
        )
    assert count_opens_and_closes(tmp_path) == (1, 1)


def test_window_function_receives_unaggregated_rows_in_order(table):
    def summarize(key, start, end, rows):
        return {
            "median": statistics.median(rows["value"].to_pylist()),
            "last": str(rows.to_pylist()[-1]),
        }

    events = table(
        "seq int, ts bigint, value double",
        [(4, 6, 9), (3, 6, 1), (9, 4, 1), (9, 4, 1), (8, 4, 1)],
    )
    earlier_row = "{'seq': 9, 'ts': 4, 'value': 1.0}"
    later_row = "{'seq': 4, 'ts': 6, 'value': 9.0}"
    assert_rows(
        user_functions.apply_to_windows(
            events, [], Windows(10, 5), summarize, "median double, last string"
        ),
        [(-5, 5, 1.0, earlier_row), (0, 10, 1.0, later_row), (5, 15, 5.0, later_row)],
    )


def test_window_function_receives_key_bounds_and_rows_with_counts(table):
    def summarize(key, start, end, rows):
        return {
            "text": f"{key} {start}..{end}",
            "total": sum(row["value"] * row["copies"] for row in rows.to_pylist()),
        }

    values = [("a", 9, 1), ("a", 9, 1), ("a", 9, 5), ("a", 10, 2), (None, -1, 3)]
    events = table("key string, ts bigint, value int", values)
    assert_rows(
        user_functions.apply_to_windows(
            events, ["key"], 10, summarize, "text string, total int", counted=True
        ),
        [
            ("a", 0, 10, "('a',) 0..10", 7),
            ("a", 10, 20, "('a',) 10..20", 2),
            (None, -10, 0, "(None,) -10..0", 3),
        ],
    )
