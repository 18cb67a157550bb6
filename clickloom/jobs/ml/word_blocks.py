"""Join a corpus to a vocabulary of any size without shuffling a row per word occurrence.

Rows are batched into blocks within their input partitions. Each block is dictionary-encoded: it stores its distinct
titles and words once, and its rows as compressed indices into those dictionaries. Only the word dictionaries are
joined to the vocabulary, so even the most frequent word contributes just one row per block.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from clickloom.jobs.ml.arrays import compress_array, to_single_row_list_array
from clickloom.operators.joins import join_lookup

ROWS_PER_BLOCK = 2_000_000


def to_blocks(rows: DataFrame) -> DataFrame:
    """Encode rows of ``title, word`` and any numeric columns into blocks.

    ``titles`` and ``words`` are a block's dictionaries, and ``uses`` is the row count per word. Each input column
    becomes a compressed binary column of the same name, with ``title`` and ``word`` stored as dictionary indices.
    Materialise the result to keep its ``block`` ids stable.
    """
    array_fields = f"titles array<{dict(rows.dtypes)['title']}>, words array<string>, uses array<bigint>"
    schema = ", ".join([array_fields, *(f"{name} binary" for name in rows.columns)])
    rebatch = partial(_rebatch_by_title, limit=ROWS_PER_BLOCK)
    blocks = rows.mapInArrow(lambda batches: map(_encode, rebatch(batches)), schema)
    return blocks.withColumn("block", monotonically_increasing_id())


def map_blocks(
    blocks: DataFrame,
    vocabulary: DataFrame,
    block_fn: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``block_fn`` with each block's column values and the vocabulary rows for its words.

    The vocabulary rows are sorted by an added ``position`` column, the word's index in the block's dictionary.
    Out-of-vocabulary words have no row.
    """
    block_words = blocks.select(
        col("block").alias("used_in"), posexplode("words").alias("position", "word")
    )
    matched_words = join_lookup(block_words, vocabulary, ["word"])

    def process_block(block: pa.Table, words: pa.Table) -> pa.Table:
        return block_fn(
            {name: block[name][0] for name in block.column_names},
            words.sort_by("position"),
        )

    # Compressed blocks are small but expensive to process, so byte size must not determine the partition count.
    num_partitions = max(
        4 * blocks.sparkSession.sparkContext.defaultParallelism, blocks.count()
    )
    grouped_blocks = (
        blocks.drop("words", "uses")
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    return grouped_blocks.cogroup(
        matched_words.repartition(num_partitions, "used_in").groupBy("used_in")
    ).applyInArrow(process_block, schema)


def _rebatch_by_title(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``limit`` rows, splitting only at title boundaries."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= limit:
            boundary = pc.index(
                pc.not_equal(batch["title"], buffer[-1]["title"][-1]).fill_null(True),
                True,
            ).as_py()
            if boundary >= 0:
                yield pa.Table.from_batches([*buffer, batch.slice(0, boundary)])
                buffer = []
                buffered_rows = 0
                batch = batch.slice(boundary)
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _encode(rows: pa.Table) -> pa.RecordBatch:
    titles, words = (
        rows[name].combine_chunks().dictionary_encode("encode")
        for name in ("title", "word")
    )
    arrays = {
        "titles": titles.dictionary,
        "words": words.dictionary,
        "uses": pa.array(np.bincount(words.indices)),
    }
    columns = dict(
        zip(rows.column_names, rows.columns), title=titles.indices, word=words.indices
    )
    array_columns = {
        name: to_single_row_list_array(values) for name, values in arrays.items()
    }
    return pa.record_batch(
        array_columns
        | {name: [compress_array(values)] for name, values in columns.items()}
    )
