"""Bundle rows from the same batch so they share one streaming state entry.

The state store reads, writes and deletes each entry individually, so per-entry overhead matters far more than size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, struct

BUNDLE_COLUMN = "_bundle"


def bundle_rows(
    df: DataFrame, keys: Sequence[str], bundle_col: str = BUNDLE_COLUMN
) -> DataFrame:
    """Group rows by ``keys`` and collect the other columns into ``bundle_col``, an array of structs.

    Rows are grouped only within an Arrow batch, so a key may have many bundles. Unlike ``collect_list``, this needs
    no shuffle or state, and bundles stay small even for hot keys. Supports streaming DataFrames.
    """
    keys = list(keys)
    packed_df = df.select(*keys, struct(*df.drop(*keys).columns).alias(bundle_col))

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Arrow's list aggregation does not support structs, so aggregate row indices instead.
            index_table = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))],
                [*keys, bundle_col],
            )
            groups = index_table.group_by(keys, use_threads=False).aggregate(
                [(bundle_col, "list")]
            )
            row_indices = groups[f"{bundle_col}_list"].combine_chunks()
            bundles = pa.ListArray.from_arrays(
                row_indices.offsets, batch[bundle_col].take(row_indices.values)
            )
            yield from groups.select(keys).append_column(
                bundle_col, bundles
            ).to_batches()

    return packed_df.mapInArrow(
        bundle_batches, packed_df.withColumn(bundle_col, array(bundle_col)).schema
    )


def unbundle_rows(df: DataFrame, bundle_col: str = BUNDLE_COLUMN) -> DataFrame:
    """Explode the output of :func:`bundle_rows` back into the original rows."""
    return (
        df.withColumn(bundle_col, explode(bundle_col))
        .select("*", f"{bundle_col}.*")
        .drop(bundle_col)
    )
