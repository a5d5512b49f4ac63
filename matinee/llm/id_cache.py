"""Token id cache that avoids re-tokenising repeated words in a stream of texts."""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from matinee.llm.arrays import from_binary

CAPACITY = 600_000
_MAX_ENTRY_LENGTH = 256


class TokenIdCache:
    """Caches the output of ``encode`` per word: its token ids as little-endian 32-bit integers.

    When the cache is full, the newer half is evicted. The most frequent words tend to appear early, so they stay cached.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], capacity: int = CAPACITY
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, vocabulary: pa.Array, word_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of texts given as runs of indices into ``vocabulary``."""
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        distinct_words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, distinct_words))
        uncached_indices = [index for index, ids in enumerate(encoded) if ids is None]
        uncached_words = distinct_words[uncached_indices].tolist()
        for index, word, ids in zip(
            uncached_indices, uncached_words, self._encode(uncached_words)
        ):
            encoded[index] = ids
            if len(word) <= _MAX_ENTRY_LENGTH:
                self._known[word] = ids
        ids, word_offsets = from_binary(
            pa.array(encoded, pa.large_binary()).take(word_indices), "<i4"
        )
        return ids, word_offsets[offsets]
