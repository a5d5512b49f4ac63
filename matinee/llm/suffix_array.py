"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one shard of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from matinee.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def _extract_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of each suffix, padded with zeros."""
    return sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[suffixes]


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before their successor.

    All suffixes starting in a run of equal bytes have the same type, determined by the first byte after the run.
    """
    run_offsets = find_run_offsets(data)
    run_values = data[run_offsets[:-1]]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(run_offsets)
    )


def _sort_suffixes_directly(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    shortest_first = suffixes[::-1]
    prefixes = pa.py_buffer(_extract_prefixes(data, shortest_first, depth).ravel())
    sort_keys = pa.Array.from_buffers(pa.binary(depth), len(suffixes), [None, prefixes])
    return shortest_first[pc.array_sort_indices(sort_keys).to_numpy()]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes.

    Suffixes are bucketed by first byte. S-type suffixes (smaller than their successor, about half of the total) are
    sorted by comparison and placed at the end of their buckets. L-type suffixes are placed by induced sorting: each
    sorts after its successor, so a left-to-right scan reaches the successor first and can write the suffix to the
    next free slot at the head of its bucket.
    """
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(s_type_starts, s_type_counts)] = _sort_suffixes_directly(
        data, np.flatnonzero(is_s_type), depth
    )
    next_free = bucket_offsets[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while next_free[byte] < s_type_starts[byte]:
            sorted_suffixes = suffix_array[cursor : next_free[byte]]
            cursor = next_free[byte]
            induce_from(sorted_suffixes)
        induce_from(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each listed suffix and the previous one, capped at ``depth`` bytes."""
    prefixes = _extract_prefixes(data, suffixes, depth)
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return np.minimum(
        mismatches.argmax(axis=1),
        len(data) - np.maximum(suffixes, np.roll(suffixes, 1)),
    )
