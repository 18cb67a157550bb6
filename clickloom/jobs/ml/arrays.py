"""Executor-side conversions between Arrow arrays, NumPy matrices and compressed bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_single_row_list_array(values: pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def compress_array(values: np.ndarray | pa.Array | pa.ChunkedArray) -> bytes:
    """Losslessly compress a numeric array using Parquet byte stream split encoding and zstd."""
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "use_byte_stream_split": True,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(pa.table({"numbers": values}), sink, compression="zstd", **options)
    return sink.getvalue().to_pybytes()


def decompress_array(compressed: pa.BinaryScalar) -> pa.ChunkedArray:
    return pq.ParquetFile(pa.BufferReader(compressed.as_buffer())).read(
        use_threads=False
    )["numbers"]
