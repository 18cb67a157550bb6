"""Window functions that stay parallel when the partition key is skewed or absent.

Each matches the built-in function over ``PARTITION BY keys ORDER BY order`` and also uses a single shuffle,
but processes the chunks from :mod:`clickloom.plans.chunks` and combines the results. ``order`` lists
expressions sorted ascending, nulls first; negate a numeric expression to sort descending.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from clickloom.functions.columns import ColumnOrName
from clickloom.plans.chunks import (
    CHUNK,
    CHUNK_COLUMNS,
    IS_CHUNK_END,
    NEXT_CHUNK,
    with_chunks,
)
from clickloom.plans.scratch import materialize

Order = Sequence[ColumnOrName]


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Order, **values: ColumnOrName
) -> DataFrame:
    """Add a column per keyword argument with its value from the key's previous row (``lag``)."""
    return _with_adjacent_row(df, keys, order, values, ahead=False)


def with_next(
    df: DataFrame, keys: Sequence[str], order: Order, **values: ColumnOrName
) -> DataFrame:
    """Add a column per keyword argument with its value from the key's next row (``lead``)."""
    return _with_adjacent_row(df, keys, order, values, ahead=True)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, first: int = 1
) -> DataFrame:
    """Add a bigint ``row_number`` column starting at ``first``."""
    numbered_df = with_running_sum(df, keys, order, name, lit(1))
    return numbered_df.withColumn(name, col(name) + (first - 1))


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, value: ColumnOrName
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    return _with_running_aggregate(
        df, keys, order, name, F.sum(value), sum, _null_safe_add
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, value: ColumnOrName
) -> DataFrame:
    return _with_running_aggregate(df, keys, order, name, F.max(value), max, greatest)


def with_running_min(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, value: ColumnOrName
) -> DataFrame:
    return _with_running_aggregate(df, keys, order, name, F.min(value), min, least)


def with_moving_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    value: str,
    preceding: int = 1,
) -> DataFrame:
    """Add the sum of ``value`` over the current row and the ``preceding`` rows before it.

    Each preceding row costs a shuffle, so keep ``preceding`` small.
    """
    summed_df = df.withColumn(name, col(value))
    for i in range(preceding):
        lagged_df = with_previous(
            materialize(summed_df) if i else summed_df, keys, order, _earlier=name
        )
        summed_df = lagged_df.withColumn(
            name, _null_safe_add(col("_earlier"), col(value))
        ).drop("_earlier")
    return summed_df


def change_points(
    df: DataFrame, keys: Sequence[str], order: Order, column: str
) -> DataFrame:
    """Return the row before each change in ``column``, with the new value as ``next_<column>``.

    Transitions to or from null do not count as changes.
    """
    next_col = f"next_{column}"
    return with_next(df, keys, order, **{next_col: column}).filter(
        col(column) != col(next_col)
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, ColumnOrName],
    ahead: bool,
) -> DataFrame:
    """Apply ``lead`` (if ``ahead``) or ``lag`` across chunk boundaries.

    Each chunk's last row is replicated into the next chunk. Only the copy in the same chunk as the requested
    adjacent row is kept.
    """
    is_chunk_end = col(IS_CHUNK_END)
    target_chunks = when(is_chunk_end, array(CHUNK, NEXT_CHUNK)).otherwise(array(CHUNK))
    output_chunk = when(is_chunk_end & lit(ahead), col(NEXT_CHUNK)).otherwise(
        col(CHUNK)
    )
    window = Window.partitionBy(*keys, "_home").orderBy(*order)
    offset_fn = lead if ahead else lag
    return (
        with_chunks(df, keys, order)
        .withColumn("_home", explode(target_chunks))
        .withColumn("_stays", col("_home") == output_chunk)
        .withColumns(
            {name: offset_fn(value).over(window) for name, value in values.items()}
        )
        .filter("_stays")
        .drop("_home", "_stays", *CHUNK_COLUMNS)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    aggregate: Column,
    merge_values: Callable[[list], Any],
    merge_columns: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate within each chunk and merge it with the aggregate of the key's preceding chunks."""
    chunked_df = with_chunks(df, keys, order)
    totals_df = (
        chunked_df.filter(isnotnull(NEXT_CHUNK))
        .groupBy(NEXT_CHUNK, CHUNK)
        .agg(aggregate.alias("total"))
    )
    # Safe to collect: there is one row per chunk boundary, and the number of boundaries is capped.
    prefix_totals = {}
    for next_chunk, chunk, total in sorted(
        totals_df.collect(), key=lambda row: row[NEXT_CHUNK]
    ):
        non_null_values = [
            value for value in (prefix_totals.get(chunk), total) if value is not None
        ]
        prefix_totals[next_chunk] = (
            merge_values(non_null_values) if non_null_values else None
        )
    prefix_array = lit(
        [prefix_totals.get(chunk) for chunk in range(max(prefix_totals, default=0) + 1)]
    )
    prefix_total = get(prefix_array, CHUNK).cast(totals_df.schema["total"].dataType)

    cumulative_window = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = chunked_df.withColumn(name, aggregate.over(cumulative_window))
    return running_df.withColumn(name, merge_columns(prefix_total, col(name))).drop(
        *CHUNK_COLUMNS
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
