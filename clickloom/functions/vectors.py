"""Arithmetic on ``array<double>`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    greatest,
    lit,
    size,
    struct,
    zip_with,
)

from clickloom.functions.columns import ColumnOrName


def is_valid_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Return true where the array has exactly ``dimension`` values, all finite. Null elements propagate as null."""
    return (size(vector) == dimension) & ~arrays_overlap(
        vector, lit([math.nan, math.inf, -math.inf])
    )


def total(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def manhattan_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(zip_with(left, right, lambda a, b: F.abs(a - b)))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def count_both_positive(left: ColumnOrName, right: ColumnOrName) -> Column:
    return size(
        array_remove(zip_with(left, right, lambda a, b: (a > 0) & (b > 0)), False)
    )


def argmax(vector: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def max_prefix_sum(vector: ColumnOrName) -> Column:
    """Return the maximum sum over all non-empty prefixes."""

    def accumulate(acc: Column, value: Column) -> Column:
        prefix_sum = acc["prefix"] + value
        return struct(
            prefix_sum.alias("prefix"), greatest(acc["best"], prefix_sum).alias("best")
        )

    initial_value = struct(
        lit(0.0).alias("prefix"), lit(None).cast("double").alias("best")
    )
    return aggregate(vector, initial_value, accumulate, lambda acc: acc["best"])
