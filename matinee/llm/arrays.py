"""Utilities for ragged data stored as flat NumPy arrays with offsets, and vectorised conversion to and from Arrow."""

import numpy as np
import pyarrow as pa
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True, split at the given offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def find_positions(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[positions] == values, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes.

    ``sort`` is several times faster than ``argsort``, so the first pass sorts the hashes with their indices packed
    into the low bits. The exact sort then runs on nearly sorted input and has very little to do.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, viewed as ``dtype``. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary column with one row per run, or a single row if ``offsets`` is omitted."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column. Nulls are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list column with one row per run, or a single row if ``offsets`` is omitted."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Like ``to_binary``, but encode non-negative, mostly small integers as varints (seven bits per byte)."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_binary(data, None if offsets is None else byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``to_varints`` into a flat array of integers."""
    data, _ = from_binary(column)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return values
