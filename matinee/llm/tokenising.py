"""Batch text encoding with the ``tokenizers`` library."""

from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matinee.llm.arrays import lengths_to_offsets
from matinee.llm.id_cache import TokenIdCache
from matinee.llm.words import split_on_whitespace_and_punctuation

_WORD_CACHE_SIZE = 1_000_000
_WORD_BATCH_SIZE = 256
_PROBE_TEXT = " an,\n\t ode. It's  CAFÉ!? over.,e.g a-b#c/d:e@f"


class BatchTokenizer:
    """A tokenizer loaded from a JSON definition. It adds no special tokens and encodes their strings as plain text.

    If the tokenizer ignores case and whitespace and encodes words independently, each distinct word is encoded once
    and cached, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = TokenIdCache(
            partial(_encode_words, self._tokenizer, _word_end_mask(self._tokenizer)),
            _WORD_CACHE_SIZE,
        )
        words = split_on_whitespace_and_punctuation(pa.array([_PROBE_TEXT]))
        per_word_ids, _ = self._encode_whole(words.vocabulary.take(words.ids))
        self._goes_by_words = np.array_equal(
            per_word_ids, self._encode_whole(pa.array([_PROBE_TEXT]))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._goes_by_words:
            return self._encode_whole(texts)
        words = split_on_whitespace_and_punctuation(texts)
        return self._cache.ids(words.vocabulary, words.ids, words.offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<i4"), lengths_to_offsets(
            list(map(len, id_lists))
        )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the token ids that end a word. It is all false if the model has no end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


def _encode_word_batch(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of words as one string and return the token ids and per-word offsets.

    Word boundaries come from end-of-word markers where possible, which is cheaper than tracking character offsets.
    """
    if all(map(str.isalpha, words)) and word_ends.any():
        ids = np.array(
            tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[
                0
            ].ids,
            "<i4",
        )
        offsets = np.append(0, np.flatnonzero(word_ends[ids]) + 1)
        if len(offsets) == len(words) + 1:
            return ids, offsets
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    char_offsets = lengths_to_offsets([len(word) + 1 for word in words])
    return np.array(encoding.ids, "<i4"), np.searchsorted(
        [start for start, _ in encoding.offsets], char_offsets
    )


def _encode_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, raw_words: list[bytes]
) -> list[bytes]:
    words = list(map(bytes.decode, raw_words))
    encoded = {}
    sorted_words = sorted(words, key=str.isalpha)
    for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = sorted_words[batch_start : batch_start + _WORD_BATCH_SIZE]
        ids, offsets = _encode_word_batch(tokenizer, word_ends, batch)
        id_bytes = ids.tobytes()
        encoded.update(
            zip(
                batch,
                [
                    id_bytes[start:end]
                    for start, end in pairwise((4 * offsets).tolist())
                ],
            )
        )
    return list(map(encoded.get, words))
