"""Vectorised word splitting for batches of texts."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    to_binary,
    find_true_runs,
)

CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in reading order."""

    ids: np.ndarray
    """Vocabulary index of each word."""
    vocabulary: pa.Array
    offsets: np.ndarray
    """Index of each text's first word."""
    starts: np.ndarray
    """Byte offset of each word in the concatenated texts."""
    ends: np.ndarray

    def renamed(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, merging entries that become equal."""
        encoded = replacements.dictionary_encode()
        return self._replace(
            ids=encoded.indices.to_numpy()[self.ids], vocabulary=encoded.dictionary
        )

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        offsets = np.searchsorted(indices, self.offsets)
        return Words(
            self.ids[indices],
            self.vocabulary,
            offsets,
            self.starts[indices],
            self.ends[indices],
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and count of each distinct (text, word) pair, ordered by text."""
        pairs = np.sort(offsets_to_run_ids(self.offsets) << 32 | self.ids)
        run_offsets = find_run_offsets(pairs)
        distinct_pairs = pairs[run_offsets[:-1]]
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, np.diff(run_offsets)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``size`` bytes of ``text`` to bound a kernel's memory use."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        cumulative_bytes = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into chunks using ``iter_chunks``."""
    return (chunk["text"] for chunk in iter_chunks([pa.record_batch({"text": texts})]))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data | (data - np.uint8(65) < 26).view(np.uint8) << 5


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter, mark or number. ``data`` must be valid UTF-8."""
    mask = ((data | 32) - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(code_points)
    is_alnum = np.array(
        [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in distinct],
        bool,
    )
    mask[non_ascii] = np.repeat(
        is_alnum[np.searchsorted(distinct, code_points)],
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return mask


def _build_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray | None = None,
) -> Words:
    starts, ends = find_true_runs(
        word_mask, offsets if split_points is None else np.append(offsets, split_points)
    )
    encoded = (
        to_binary(data[word_mask], lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    data, offsets = from_binary(texts)
    return _build_words(lower_ascii(data), offsets, ~is_whitespace(data))


def split_on_whitespace_and_punctuation(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and before ASCII punctuation that follows a Latin-1 letter.

    A-Z is lowercased, except before a possible combining mark, where upper and lower case compose differently.
    """
    data, offsets = from_binary(texts)
    punctuation = np.flatnonzero(
        (data - np.uint8(ord("!")) < 15) | (data - np.uint8(ord(":")) < 7)
    )
    prev_byte = data[punctuation - 1]
    lead_byte = data[np.maximum(punctuation - 2, 0)]
    after_letter = ((prev_byte | 32) - np.uint8(97) < 26) | (
        (lead_byte == 0xC3) & (prev_byte | 32 != 0xB7)
    )
    lowercased = lower_ascii(data)
    case_sensitive_positions = np.flatnonzero(data[1:] >= 0xCC)
    lowercased[case_sensitive_positions] = data[case_sensitive_positions]
    return _build_words(
        lowercased, offsets, ~is_whitespace(data), punctuation[after_letter]
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and numbers."""
    data, offsets = from_binary(texts)
    words = _build_words(lower_ascii(data), offsets, _is_alphanumeric(data))
    return words.renamed(pc.utf8_lower(words.vocabulary))
