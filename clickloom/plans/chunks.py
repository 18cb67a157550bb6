"""Range partitioning of large ordered groups into chunks that can be processed in parallel.

A window function shuffles all rows of a key to one task, which fails for hot keys (a crawler session, an account
under attack) or a global ranking. Sampling identifies the oversized keys and their chunk boundaries. The boundaries
are embedded in the plan as literals, so chunk assignment is deterministic across task retries.

With the boundaries ``(bot, 10)`` and ``(bot, 20)``::

    key  order  chunk  next chunk  ends chunk
    ann      7      0
    bot      3      0           1
    bot     10      0           1         yes
    bot     20      1           2         yes
    bot     31      2
"""

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType

from clickloom.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    with_column_evaluated_once,
)

# Chunk ID: 0 for the first or only chunk of each key, otherwise unique across all keys.
CHUNK = "_chunk"
# ID of the key's next chunk, or null in its last chunk.
NEXT_CHUNK = "_next_chunk"
# True on the last row of every chunk except the key's final chunk.
IS_CHUNK_END = "_ends_chunk"
CHUNK_COLUMNS = (CHUNK, NEXT_CHUNK, IS_CHUNK_END)

ROWS_PER_CHUNK = 4_000_000
MAX_CHUNKS = 10_000
SAMPLES_PER_CHUNK = 20

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the ``CHUNK_COLUMNS``. ``order`` lists ascending sort expressions; tied rows stay in the same chunk.

    This scans the key and order columns twice, so materialize the input if it is expensive to compute.
    """
    sort_cols = [
        as_column(column).alias(f"part{i}") for i, column in enumerate([*keys, *order])
    ]
    sort_keys = df.select(*sort_cols)
    boundaries = _find_chunk_boundaries(sort_keys, len(keys))
    if not boundaries:
        return with_single_chunk(df)

    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(sort_keys.schema), _LOSSLESS_JSON
    )
    indexed = _with_boundary_index(
        df.withColumn("_sort_key", struct(*sort_cols)), boundary_array, len(boundaries)
    )
    boundary_index = col("_cuts_below")

    def in_same_group(boundary: Column) -> Column:
        key_matches = (
            boundary[f"part{i}"].eqNullSafe(col(key)) for i, key in enumerate(keys)
        )
        return boundary.isNotNull() & all_of(key_matches)

    lower_bound = get(boundary_array, boundary_index - 1)
    upper_bound = get(boundary_array, boundary_index)
    return indexed.withColumns(
        {
            CHUNK: when(in_same_group(lower_bound), boundary_index).otherwise(0),
            NEXT_CHUNK: when(in_same_group(upper_bound), boundary_index + 1),
            IS_CHUNK_END: upper_bound.eqNullSafe(col("_sort_key")),
        }
    ).drop("_sort_key", "_cuts_below")


def with_single_chunk(df: DataFrame) -> DataFrame:
    """Add the ``CHUNK_COLUMNS`` without splitting any key."""
    return df.withColumns(
        {CHUNK: lit(0), NEXT_CHUNK: lit(None).cast("int"), IS_CHUNK_END: lit(False)}
    )


def _with_boundary_index(
    df: DataFrame, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add the number of sorted ``boundaries`` less than ``_sort_key``, using a binary search in generated code."""
    boundary_index = col("_cuts_below")
    indexed = df.withColumn("_cuts_below", lit(0))
    for power in reversed(range(boundary_count.bit_length())):
        exceeds_boundary = get(boundaries, boundary_index + (2**power - 1)) < col(
            "_sort_key"
        )
        indexed = indexed.withColumn(
            "_cuts_below",
            boundary_index + when(exceeds_boundary, 2**power).otherwise(0),
        )
    # Block predicate pushdown: a filter expression would double in size at each search step.
    return with_column_evaluated_once(indexed, "_cuts_below", boundary_index)


def _find_chunk_boundaries(sort_keys: DataFrame, key_count: int) -> list[str]:
    """Return the chunks' inclusive upper bounds as JSON, in ascending order. Keys smaller than a chunk have none."""
    row_count = sort_keys.count()
    if row_count <= SAMPLES_PER_CHUNK:
        return []
    parallelism = sort_keys.sparkSession.sparkContext.defaultParallelism
    chunk_count = min(
        MAX_CHUNKS, max(2 * parallelism, math.ceil(row_count / ROWS_PER_CHUNK))
    )
    sample_size = chunk_count * SAMPLES_PER_CHUNK
    sampled = sort_keys.sample(min(1.0, sample_size / row_count), seed=0)
    rows = (
        sampled.select("*", to_json(struct("*"), _LOSSLESS_JSON))
        .orderBy(*sampled.columns)
        .take(2 * sample_size)
    )

    boundaries = []
    for _, group in groupby(rows, key=lambda row: row[:key_count]):
        boundaries += [row[-1] for row in group][
            SAMPLES_PER_CHUNK - 1 :: SAMPLES_PER_CHUNK
        ]
    return list(dict.fromkeys(boundaries))
