"""Extension points for user-defined Python code: scalar, aggregate, table, partition and window functions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from clickloom.operators.sliding import Windows

# A task flushes its partial aggregation states at this threshold to bound memory usage.
MAX_OPEN_STATES = 100_000

# Takes (key, window_start, window_end, rows) and returns a mapping of output column names to values.
WindowFunction = Callable[[tuple, int, int, pa.RecordBatch], Mapping[str, Any]]


def register_scalar(
    spark: SparkSession, name: str, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Register a scalar Python function as the SQL UDF ``name``, and return the UDF for use on columns.

    Values are transferred in Arrow batches; nulls map to ``None``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def evaluate_batch(*arguments: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in _iter_rows(arguments)], arrow_type)

    return spark.udf.register(name, arrow_udf(evaluate_batch, result_type))


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate. Its state is any picklable value, and ``add`` also receives nulls, as ``None``."""

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str


def aggregate_with(
    df: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate, name: str
) -> DataFrame:
    """Apply a user-defined aggregate to ``value_col``, returning ``keys, name``. Only partial states are shuffled."""
    return (
        partial_states(df, keys, value_col, aggregate)
        .groupBy(*keys)
        .agg(_build_merge_udf(aggregate)("state").alias(name))
    )


def partial_states(
    df: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate
) -> DataFrame:
    """Partially aggregate each partition by key without a shuffle, returning mergeable ``keys, state`` rows."""
    input_df = df.select(*keys, col(value_col).alias("_value"))
    state_schema = df.select(*keys, lit(None).cast("binary").alias("state")).schema
    arrow_schema = to_arrow_schema(state_schema)

    def serialize_states(states: dict) -> pa.RecordBatch:
        pickled = [cloudpickle.dumps(state) for state in states.values()]
        return pa.record_batch([*zip(*states), pickled], schema=arrow_schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for row in _iter_rows(batch.columns):
                key = row[:-1]
                states[key] = aggregate.add(
                    states[key] if key in states else aggregate.start(), row[-1]
                )
            if len(states) >= MAX_OPEN_STATES:
                yield serialize_states(states)
                states = {}
        if states:
            yield serialize_states(states)

    return input_df.mapInArrow(aggregate_partition, state_schema)


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Register an aggregate as the SQL function ``name(value)``.

    Spark shuffles all values of a group to one task to evaluate it. For large groups, use ``name_merge(state)`` on
    the result of :func:`partial_states` or of ``name_partial(value)`` over finer-grained groups.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(aggregate.result_type))

    def build_state(values: pa.Array) -> Any:
        return reduce(aggregate.add, values.to_pylist(), aggregate.start())

    def aggregate_complete(values: pa.Array) -> pa.Scalar:
        return pa.scalar(aggregate.finish(build_state(values)), arrow_type)

    def aggregate_partial(values: pa.Array) -> bytes:
        return cloudpickle.dumps(build_state(values))

    spark.udf.register(name, arrow_udf(aggregate_complete, aggregate.result_type))
    spark.udf.register(f"{name}_partial", arrow_udf(aggregate_partial, "binary"))
    spark.udf.register(f"{name}_merge", _build_merge_udf(aggregate))


def _build_merge_udf(aggregate: Aggregate) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(aggregate.result_type))

    def merge(states: pa.Array) -> pa.Scalar:
        merged = reduce(
            aggregate.merge,
            map(cloudpickle.loads, states.to_pylist()),
            aggregate.start(),
        )
        return pa.scalar(aggregate.finish(merged), arrow_type)

    return arrow_udf(merge, aggregate.result_type)


def register_table_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    resource: Callable[[], AbstractContextManager] = nullcontext,
) -> None:
    """Register a table function for use in SQL, as in ``FROM t, LATERAL inline(name(t.column))``.

    The ``resource()`` context is entered once per partition and exited afterwards, even on failure. ``function``
    receives the value it yields, followed by the SQL arguments. Output rows are returned as an array so that many
    calls can share an Arrow batch; a Python UDTF sends one batch per call.
    """
    result_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    def evaluate_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        with resource() as handle:
            for batch in batches:
                # Spark does not wrap a single argument in a tuple.
                input_rows = _iter_rows(batch if isinstance(batch, tuple) else [batch])
                yield pa.array(
                    [list(function(handle, *arguments)) for arguments in input_rows],
                    arrow_type,
                )

    spark.udf.register(name, arrow_udf(evaluate_partition, result_type))


def map_partitions(
    df: DataFrame,
    function: Callable[[Any, pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
    resource: Callable[[], AbstractContextManager] = nullcontext,
) -> DataFrame:
    """Map Arrow batches with a resource, such as a connection, that is opened once per partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with resource() as handle:
            for batch in batches:
                if (mapped := function(handle, batch)) is not None:
                    yield mapped

    return df.mapInArrow(map_partition, schema)


def for_each_partition(
    df: DataFrame,
    action: Callable[[Any, pa.RecordBatch], object],
    resource: Callable[[], AbstractContextManager] = nullcontext,
) -> None:
    """Run ``action`` on every Arrow batch for its side effects. It must be idempotent, as tasks may be retried."""

    def run_action(handle: Any, batch: pa.RecordBatch) -> None:
        action(handle, batch)

    map_partitions(df, run_action, df.schema, resource).write.format("noop").save(
        mode="append"
    )


def apply_to_windows(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows | int,
    function: WindowFunction,
    result_schema: str,
    counted: bool = False,
) -> DataFrame:
    """Apply ``function`` per key and non-empty window, returning ``keys, window_start, window_end`` and its output.

    An integer ``windows`` is a tumbling window size. The function receives all of a window's events with all their
    columns, sorted by ``ts`` and then by the columns from left to right, so they must fit in one task's memory. With
    ``counted``, identical events are deduplicated to save memory, and their count is provided in ``copies``.
    """
    windows = windows if isinstance(windows, Windows) else Windows.tumbling(windows)
    if counted:
        events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    first_end = windows.pane_end("ts")
    end = col("window_end")
    ends = sequence(
        first_end, first_end + (windows.size - windows.slide), lit(windows.slide)
    )
    windowed = events.withColumn("window_end", explode(ends)).where(
        (end > windows.after) & (end <= windows.until)
    )
    windowed = windowed.withColumn("window_start", end - windows.size)
    group_cols = [*keys, "window_start", "window_end"]
    schema = StructType(
        [*windowed.select(*group_cols).schema, *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def evaluate_batch(_: None, batch: pa.RecordBatch) -> pa.RecordBatch:
        results = batch.select(group_cols).to_pylist()
        for result, rows in zip(results, batch["rows"]):
            *key, window_start, window_end = result.values()
            result |= function(
                tuple(key),
                window_start,
                window_end,
                pa.RecordBatch.from_struct_array(rows.values),
            )
        return pa.RecordBatch.from_pylist(results, arrow_schema)

    # Send many windows to Python in one batch; a grouped map would incur one transfer per window.
    sorted_rows = sort_array(
        collect_list(struct("ts", struct(*events.columns).alias("row")))
    )["row"]
    return map_partitions(
        windowed.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(sorted_rows.alias("rows")),
        evaluate_batch,
        schema,
    )


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))
