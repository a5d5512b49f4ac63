"""Executor-side conversion of vectors between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.scores import DECIMALS

SCORE_STEP = 10.0**-DECIMALS


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode consecutive slices of ``values`` with the given ``lengths`` as a binary column."""
    offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values.view(np.uint8))]
    )


def from_bytes(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode a non-empty binary column into a flat array of ``dtype``, in row order."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round half away from zero to match ``scores.round_score``; NumPy rounds half to even."""
    scale = 10.0**DECIMALS
    return np.copysign(np.floor(np.abs(scores) * scale + 0.5), scores) / scale
