"""Executor-side helpers that process Arrow batches of strings and lists as flat NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from clickloom.functions.columns import ColumnOrName
from clickloom.session import apply_default_settings

# Keep Arrow batches small: a task may run several Python UDFs, each holding a few copies of a batch of texts or IDs.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Intermediate arrays are many times larger than the input text, so each batch is processed in slices.
SLICE_BYTES = 1 << 19
ROW_BYTES = 128
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that workers can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to row slices of the sanitized text and any extra columns.

    Sets ``SMALL_BATCH_SETTINGS`` on the active session unless it already configures an Arrow batch size. The
    setting persists after the call.
    """
    apply_default_settings(SparkSession.active(), SMALL_BATCH_SETTINGS)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in slices(pc.binary_length(columns[0]))
        ]
        # Python workers are reused across tasks and would otherwise retain memory from intermediate arrays.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def slices(sizes: pa.Array) -> list[slice]:
    """Split rows into contiguous slices whose ``sizes`` total about ``SLICE_BYTES``. Oversized rows are not split."""
    slice_ids = (
        np.cumsum(sizes.fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64)
        // SLICE_BYTES
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of each text and the concatenated bytes of all texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(texts) + 1
    ]
    return np.diff(bounds), np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def unflatten_lists(
    row_ids: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Invert :func:`flatten_lists`. ``row_ids`` must be sorted ascending and less than ``n_rows``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def row_sums(row_ids: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum the scalar or vector values for each of ``n_rows`` rows. ``row_ids`` must be sorted ascending."""
    sums = np.zeros((n_rows, *values.shape[1:]), values.dtype)
    starts = run_starts(row_ids)
    sums[row_ids[starts]] = np.add.reduceat(values, starts)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_row_features(
    row_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, feature and count of each distinct pair, sorted ascending. Features must be below 2**32."""
    pairs = np.sort(row_ids.astype(np.int64) << 32 | features)
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(29))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to feature indices below ``2**bits`` using their most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the row index and 64-bit hash of each lowercased word, in order."""
    return hash_tokens(pc.utf8_split_whitespace(texts))


def hash_tokens(token_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each lowercased, non-empty token."""
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    row_ids = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return row_ids[is_nonempty], hashes[encoded.indices.to_numpy()[is_nonempty]]


def intersection_sizes(
    left: pa.Array, right: pa.Array, columns: int = 2048
) -> np.ndarray:
    """Return the intersection size of every left/right pair of sets, given as lists without duplicates.

    Multiplies two indicator matrices over the elements common to both sides, in chunks of ``columns`` elements.
    """
    flattened = [flatten_lists(left), flatten_lists(right)]
    left_values, right_values = (np.sort(values) for _, values in flattened)
    common = np.intersect1d(
        left_values[run_starts(left_values)],
        right_values[run_starts(right_values)],
        True,
    )

    def iter_indicators(
        row_ids: np.ndarray, values: np.ndarray, n_rows: int
    ) -> Iterator[np.ndarray]:
        order = np.argsort(values)
        row_ids, values = row_ids[order], values[order]
        for start in range(0, len(common), columns):
            chunk = common[start : start + columns]
            span = slice(
                np.searchsorted(values, chunk[0]),
                np.searchsorted(values, chunk[-1], "right"),
            )
            col_ids = np.searchsorted(chunk, values[span])
            in_chunk = chunk[col_ids] == values[span]
            matrix = np.zeros((n_rows, len(chunk)), np.float32)
            matrix[row_ids[span][in_chunk], col_ids[in_chunk]] = 1
            yield matrix

    counts = np.zeros((len(left), len(right)))
    for left_part, right_part in zip(
        iter_indicators(*flattened[0], len(left)),
        iter_indicators(*flattened[1], len(right)),
    ):
        counts += left_part @ right_part.T
    return counts
