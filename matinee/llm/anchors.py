"""Split texts into segments such that identical byte windows fall in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (a minimiser: Roberts et al., 2004). It
depends only on the window's contents, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from matinee.llm.arrays import find_run_offsets, mix64

_STRIPE_BYTES = 1 << 15
_MAX_SEGMENT_LENGTH = 1024
_HASH_BASE = 0x2545F4914F6CDD1D
_POSITION_MASK = np.uint64(0xFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Every window of every text belongs to exactly one segment."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray
    """Number of positions at which the anchor occurs in the segment; greater than one in repetitive text."""


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor position differs from the previous window's, and their anchor hashes.

    The bytes are hashed in stripes that fit in the CPU cache.
    """
    powers = np.cumprod(np.full(_STRIPE_BYTES + window_size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(_STRIPE_BYTES + window_size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    positions = np.arange(_STRIPE_BYTES + window_size, dtype=np.uint64)
    changes, anchors = [], []
    for stripe_start in range(0, len(data) - window_size + 1, _STRIPE_BYTES):
        stripe = data[stripe_start : stripe_start + _STRIPE_BYTES + window_size]
        prefix_sums = np.zeros(len(stripe) + 1, np.uint64)
        np.cumsum(stripe * powers[: len(stripe)], out=prefix_sums[1:])
        num_hashes = len(stripe) - anchor_size + 1
        hashes = mix64(
            (prefix_sums[anchor_size:] - prefix_sums[:num_hashes])
            * inverse_powers[:num_hashes]
        )
        minimisers = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[:num_hashes],
            window_size - anchor_size + 1,
        )
        changed = np.flatnonzero(
            np.append(stripe_start == 0, minimisers[1:] != minimisers[:-1])
        )
        changes.append(stripe_start + changed)
        anchors.append(hashes[minimisers[changed] & _POSITION_MASK])
    return np.concatenate(changes), np.concatenate(anchors).view(np.int64)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Split concatenated texts into segments. A text's segmentation does not depend on the adjacent texts."""
    if len(data) < window_size:
        return Segments(*[np.empty(0, np.int64)] * 5)
    changes, anchors = _find_anchor_changes(data, window_size, anchor_size)
    starts = np.sort(np.concatenate([changes, offsets]))
    starts, ends = starts[:-1], starts[1:]
    text_ids = np.searchsorted(offsets[:-1], starts, side="right") - 1
    ends = np.minimum(ends, offsets[text_ids + 1] - window_size + 1)
    non_empty = ends > starts
    anchors = anchors[np.searchsorted(changes, starts[non_empty], side="right") - 1]
    text_ids = text_ids[non_empty]
    starts = starts[non_empty] - offsets[text_ids]
    ends = ends[non_empty] - offsets[text_ids]
    run_offsets = find_run_offsets(text_ids, anchors, starts // _MAX_SEGMENT_LENGTH)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return Segments(
        text_ids[first],
        starts[first],
        ends[last] - starts[first],
        anchors[first],
        np.diff(run_offsets),
    )
