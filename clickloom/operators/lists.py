"""Ordered string aggregation by key, and set operations on rows with duplicates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    when,
)

from clickloom.functions.columns import explode_rows
from clickloom.plans.chunks import CHUNK, with_chunks
from clickloom.plans.scratch import materialize


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    separator: str,
) -> DataFrame:
    """Return ``keys, text, n``, concatenating all ``n`` non-null values per key, sorted by ``order`` and then value.

    No single task receives all rows of a hot key. Duplicates are counted before the shuffle, the key's chunks are
    sorted and concatenated in parallel, and only the resulting strings are merged.
    """
    sort_columns = [*order, value_col]
    counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, *sort_columns)
        .agg(count("*").alias("n"))
    )
    item = col(value_col).cast("string")
    repeated = concat(
        item, repeat(concat(lit(separator), item), (col("n") - 1).cast("int"))
    )
    runs_df = with_chunks(materialize(counts_df), keys, sort_columns).withColumn(
        "text", repeated
    )

    def build_concat_aggs(*sort_by: str) -> list[Column]:
        sorted_texts = sort_array(collect_list(struct(*sort_by, "text")))["text"]
        return [
            array_join(sorted_texts, separator).alias("text"),
            F.sum("n").alias("n"),
        ]

    # Partial aggregation does not reduce the size of collected lists, so shuffle the rows before aggregating.
    chunks_df = (
        runs_df.repartition(*keys, CHUNK)
        .groupBy(*keys, CHUNK)
        .agg(*build_concat_aggs(*sort_columns))
    )
    return chunks_df.groupBy(*keys).agg(*build_concat_aggs(CHUNK))


def concat_values_by_key(
    inputs: Mapping[str, DataFrame], key: str, separator: str = ","
) -> DataFrame:
    """Return one row per key in any input, with a column per input that concatenates its values in ascending order.

    Each input has two columns, the key and a value. A key missing from an input gets an empty string in that column.
    """
    tagged_dfs = (
        df.toDF(key, "_value").withColumn("_side", lit(i))
        for i, df in enumerate(inputs.values())
    )
    concatenated_df = concat_in_order(
        reduce(DataFrame.union, tagged_dfs), [key, "_side"], [], "_value", separator
    )
    pivot_cols = (
        F.max(when(col("_side") == i, col("text")).otherwise("")).alias(name)
        for i, name in enumerate(inputs)
    )
    return concatenated_df.groupBy(key).agg(*pivot_cols)


def set_operations(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute three set operations in one shuffle, returning each row's count as ``operation, columns, copies``.

    ``union`` keeps every row of both sides. ``intersect`` keeps distinct rows present on both sides. ``subtract`` keeps
    left rows with no match on the right, including duplicates, which differs from both ``subtract`` and ``exceptAll``
    in Spark. Comparisons are null-safe.
    """
    tagged_df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    counts_df = tagged_df.groupBy(*left.columns).agg(
        count_if("_left").alias("_in_left"), count_if(~col("_left")).alias("_in_right")
    )
    left_count = col("_in_left")
    right_count = col("_in_right")
    operation_counts = [
        ("union", left_count + right_count),
        ("intersect", least(left_count, right_count, lit(1))),
        ("subtract", when(right_count == 0, left_count)),
    ]
    result_df = counts_df.select(
        *left.columns, explode_rows(["operation", "copies"], operation_counts)
    )
    return result_df.filter("copies > 0").select("operation", *left.columns, "copies")


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return counts_df.withColumn("copies", copies).drop("copies")
