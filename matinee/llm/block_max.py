"""Exact top-k search in one shard's posting lists by block-max WAND pruning (Ding and Suel, 2011).

WAND scores a document only if the upper bounds of the query's terms add up to the k-th best score so far, and
block-max takes each bound from the block of the list in which the document falls. Here blocks are ranges of
document numbers (Dimopoulos et al., 2013), so that test is made for all documents in a few array operations
instead of by moving cursors.

The rarer a term, the more it weighs and the more a loose bound costs. So lists that hold one in ``COMMON_EVERY``
documents have blocks of ``BLOCK`` documents, and those that hold one in ``LONG_EVERY`` have blocks of one. The exact
weights of both are read only for documents that pass the test. In shorter lists each posting is its own bound.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from matinee.llm import arrays
from matinee.llm.sharded_search import Hits, best_of

BLOCK = 4
COMMON_EVERY = 4
LONG_EVERY = 16
_BLOCKS_PER_PEAK = 8
_DEPTHS = (4, 12, 36)
_QUERIES_AT_ONCE = 128
_POSTINGS_AT_ONCE = 65536
_POSTINGS_IN_CACHE = 8192
_NO_HITS = np.empty(0, np.int64), np.empty(0)


class BlockMaxLists:
    """Posting lists, given as runs of document numbers and of their weights, which are positive whole numbers.

    Sums are kept in slots: a table with one column per block, so that a block's bound is set for all its documents
    by one assignment. A posting is a single number, with the weight above the slot.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        documents: np.ndarray,
        weights: np.ndarray,
        tie_ranks: np.ndarray,
    ):
        self._tie_ranks = tie_ranks
        blocks = -(-len(tie_ranks) // (BLOCK * _BLOCKS_PER_PEAK)) * _BLOCKS_PER_PEAK
        self._document_in = np.arange(blocks * BLOCK).reshape(blocks, BLOCK).T.ravel()
        self._slot_bits, slots = (
            len(self._document_in).bit_length(),
            np.argsort(self._document_in)[documents],
        )
        self._lists = arrays.to_binary(weights << self._slot_bits | slots, offsets)
        lengths = np.diff(offsets)
        size = max(len(tie_ranks), LONG_EVERY * BLOCK)
        long = np.flatnonzero(lengths * LONG_EVERY >= size)
        long = long[np.argsort(-lengths[long])]
        self._columns = np.full(len(lengths), -1, np.int32)
        self._columns[long] = np.arange(len(long))
        self._short_lengths = np.int32(lengths * (self._columns < 0))
        postings = arrays.ranges(offsets[long], lengths[long])
        self._long_weights = np.zeros((blocks * BLOCK, len(long)))
        self._long_weights[
            slots[postings], np.repeat(np.arange(len(long)), lengths[long])
        ] = weights[postings]
        common = np.count_nonzero(lengths[long] * COMMON_EVERY >= size)
        self._wide_maxima = (
            np.float32(self._long_weights[:, :common])
            .reshape(BLOCK, blocks, common)
            .max(axis=0)
            .T
        )
        self._narrow_maxima = np.float32(self._long_weights[:, common:]).T
        # Bounds need only single precision, once thresholds are lowered by more than its rounding can take away.
        self._allowance = 1 - (len(long) + 6) * 2.0**-23
        self.scored = 0
        """How many documents have been scored in full, over all searches."""

    def search(
        self, queries: Sequence[np.ndarray], k: int, floors: np.ndarray | None = None
    ) -> Iterator[Hits]:
        """For each query of distinct terms, the k documents with the greatest sum of weights.

        Documents below a query's floor, such as its k-th best sum in other shards, may be left out.
        """
        floors = np.ones(len(queries)) if floors is None else np.maximum(floors, 1)
        for first in range(0, len(queries), _QUERIES_AT_ONCE):
            some = slice(first, first + _QUERIES_AT_ONCE)
            terms = np.concatenate(queries[some])
            offsets = arrays.offsets_of(list(map(len, queries[some])))
            asked = np.zeros(
                (len(offsets) - 1, self._long_weights.shape[1] + 1), np.float32
            )
            asked[arrays.owners_of(offsets), self._columns[terms]] = 1
            asked = asked[:, :-1]
            parts = (
                self._short_sums(terms, offsets),
                asked.astype(float),
                self._summed_maxima(asked),
            )
            for short_sums, row, maxima, floor in zip(*parts, floors[some].tolist()):
                yield self._best(short_sums, row, maxima, k, floor)

    def _summed_maxima(self, asked: np.ndarray) -> np.ndarray:
        """For each query and slot, the most that the long lists can add."""
        common = len(self._wide_maxima)
        sums = (asked[:, common:] @ self._narrow_maxima).reshape(len(asked), BLOCK, -1)
        sums += (asked[:, :common] @ self._wide_maxima)[:, None]
        return sums.reshape(len(asked), -1)

    def _short_sums(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each run of terms, what its short lists add to each slot. Lists are fetched for a few runs at a time."""
        lengths = self._short_lengths[terms]
        short = terms[lengths > 0]
        term_offsets = arrays.offsets_of(lengths > 0)[offsets]
        starts = arrays.offsets_of(lengths)[offsets]
        for first, end in pairwise(
            arrays.run_offsets(starts[:-1] // _POSTINGS_AT_ONCE).tolist()
        ):
            fetched = self._lists.take(
                short[term_offsets[first] : term_offsets[end]]
            ).buffers()[2]
            postings = np.frombuffer(fetched or b"", np.uint64)
            for start, stop in pairwise(
                (starts[first : end + 1] - starts[first]).tolist()
            ):
                yield self._summed(postings[start:stop])

    def _summed(self, postings: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._document_in), np.int64)
        for first in range(0, len(postings), _POSTINGS_IN_CACHE):
            some = postings[first : first + _POSTINGS_IN_CACHE]
            slots = some & (1 << self._slot_bits) - 1
            weights = some >> self._slot_bits
            np.add.at(sums, slots.view(np.int64), weights.view(np.int64))
        return sums

    def _best(
        self,
        short_sums: np.ndarray,
        asked: np.ndarray,
        maxima: np.ndarray,
        k: int,
        floor: float,
    ) -> Hits:
        """Score documents by falling bound, which raises the threshold soonest, until no bound reaches it.

        Where the floor leaves only a few, they are scored at once.
        """
        bounds = maxima + short_sums.astype(np.float32)
        threshold = self._allowance * floor
        (best, scores), levels = _NO_HITS, []
        if not (passing := np.count_nonzero(bounds >= threshold)):
            return best, scores
        if passing > _DEPTHS[1] * k:
            peaks = np.sort(bounds.reshape(BLOCK * _BLOCKS_PER_PEAK, -1).max(axis=0))
            levels = [float(peaks[-depth * k :][0]) for depth in _DEPTHS]
        for level in [*levels, 0]:
            slots = (bounds >= max(level, threshold)).nonzero()[0]
            full = short_sums[slots] + self._long_weights.take(slots, axis=0) @ asked
            if (reaching := full >= threshold).any():
                best = np.concatenate([best, self._document_in[slots[reaching]]])
                best, scores = best_of(
                    best, np.concatenate([scores, full[reaching]]), self._tie_ranks, k
                )
            self.scored += len(slots)
            if len(scores) == k:
                threshold = self._allowance * float(scores[-1])
            if level <= threshold:
                break
            bounds[slots] = 0
        return best, scores
