"""Fold each key's rows in order with a user-defined Python function."""

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from clickloom.plans.chunks import CHUNK, NEXT_CHUNK, with_single_chunk, with_chunks

STATE_COLUMN = "state"

Step = Callable[[Any, Any], tuple]


@dataclass(frozen=True)
class Fold:
    """An ordered fold in which ``step(state, row)`` returns the next state as a tuple matching ``state_schema``.

    Both arguments are named tuples, and the state is ``None`` before a key's first row.

    By default, one task processes all rows of a key sequentially. To fold a hot key in parallel, also provide
    ``summary``, the aliased SQL aggregates that summarize a chunk of rows, and ``leap(state, chunk_summary)``,
    which returns the state after that whole chunk.
    """

    state_schema: str
    step: Step
    summary: Sequence[str] = ()
    leap: Step | None = None


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Fold,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``state``, the fold's state after each row. ``initial_df`` supplies initial states as ``keys, state``."""
    null_state = lit(None).cast(f"struct<{fold.state_schema}>").alias(STATE_COLUMN)
    initial_df = (
        df.select(*keys, null_state).limit(0)
        if initial_df is None
        else initial_df.select(*keys, STATE_COLUMN)
    )
    seeds_df = initial_df.withColumn(CHUNK, lit(0))
    if fold.leap is None:
        chunked_df = with_single_chunk(df)
    else:
        chunked_df = with_chunks(df, keys, order)
        non_final_chunks = chunked_df.filter(isnotnull(NEXT_CHUNK)).groupBy(
            *keys, col(NEXT_CHUNK).alias(CHUNK)
        )
        chunk_states_df = _scan(
            non_final_chunks.agg(*map(expr, fold.summary)),
            initial_df,
            keys,
            [CHUNK],
            fold.leap,
        )
        seeds_df = seeds_df.unionByName(chunk_states_df.select(*seeds_df.columns))
    return _scan(
        chunked_df.select(*df.columns, CHUNK),
        seeds_df,
        [*keys, CHUNK],
        order,
        fold.step,
    ).drop(CHUNK)


def _scan(
    df: DataFrame,
    seeds_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step,
) -> DataFrame:
    """Compute each group's running state, starting from its seed state.

    Spark sorts each group with its seed row first, so Python holds only one Arrow batch and one state at a time.
    """
    columns = [*keys, *(name for name in df.columns if name not in keys)]
    sorted_df = (
        df.select(*columns)
        .unionByName(seeds_df, allowMissingColumns=True)
        .repartition(*keys)
        .sortWithinPartitions(*keys, isnull(STATE_COLUMN), *order)
    )
    key_count = len(keys)
    state_fields = sorted_df.schema[STATE_COLUMN].dataType.names

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", columns, rename=True)._make
        make_state = namedtuple("State", state_fields)._make
        current_key = state = None
        for batch in batches:
            *values, seeds = (column.to_pylist() for column in batch.columns)
            states = []
            for row, seed in zip(map(make_row, zip(*values)), seeds):
                if row[:key_count] != current_key:
                    current_key, state = row[:key_count], None
                if seed is None:
                    state = make_state(step(state, row))
                    states.append(tuple(state))
                else:
                    state = make_state(seed.values())
            *data_columns, null_states = batch.filter(
                batch[STATE_COLUMN].is_null()
            ).columns
            yield pa.record_batch(
                [*data_columns, pa.array(states, null_states.type)], schema=batch.schema
            )

    return sorted_df.mapInArrow(scan_partition, sorted_df.schema).select(
        *df.columns, STATE_COLUMN
    )
