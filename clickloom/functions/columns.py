"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    named_struct,
    shiftrightunsigned,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are no conditions."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def is_finite(column: ColumnOrName) -> Column:
    """Return true unless the value is null, infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def bucketize(
    column: ColumnOrName, upper_bounds: Mapping[str, float], above: str
) -> Column:
    """Return the label of the first bucket with value <= upper bound, else ``above``. Nulls stay null."""
    column = as_column(column)
    labels = [when(column <= bound, label) for label, bound in upper_bounds.items()]
    return coalesce(*labels, when(column.isNotNull(), above))


def unit_hash(columns: Sequence[ColumnOrName], seed: int) -> Column:
    """Hash the seed and columns to a pseudo-random number in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def explode_rows(
    column_names: Sequence[str], rows: Iterable[Sequence[object]]
) -> Column:
    """Explode each input row into the given rows, whose values are columns or Python literals."""
    structs = [
        named_struct(
            *(
                lit(arg)
                for field in zip(column_names, row, strict=True)
                for arg in field
            )
        )
        for row in rows
    ]
    return inline(array(*structs))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Predicate pushdown inlines a column's expression at every reference in a filter, but does not inline generators.
    """
    return df.withColumn(name, explode(array(expr)))
