"""Packing of tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each task tokenises and packs its own partition as a stream, so token ids are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matinee.llm import arrays
from matinee.llm.corpus import doc_id, cache_per_worker, text
from matinee.llm.tokenising import BatchTokenizer
from matinee.llm.words import iter_chunks

MAX_OPEN_WINDOWS = 2048
_WINDOWS_PER_BATCH = 256
_PACKED_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class DocumentSegment(NamedTuple):
    """A contiguous range of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def _count_window_tokens(window: list[DocumentSegment]) -> int:
    return sum(len(segment.ids) for segment in window)


def _take_tokens(
    window: list[DocumentSegment], num_tokens: int
) -> list[DocumentSegment]:
    """Remove and return up to ``num_tokens`` tokens from a window, splitting at most one segment."""
    taken = []
    while window and num_tokens:
        segment = window.pop()
        if len(segment.ids) > num_tokens:
            window.append(
                segment._replace(
                    start=segment.start + num_tokens, ids=segment.ids[num_tokens:]
                )
            )
            segment = segment._replace(ids=segment.ids[:num_tokens])
        taken.append(segment)
        num_tokens -= len(segment.ids)
    return taken


def choose_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding a segment minimises the sum of squared counts; 0 opens a new window.

    ``counts[level]`` is the number of open windows with that many tokens. Empty and full windows are not counted.
    Ties go to the fuller window.
    """
    levels = np.append(np.flatnonzero(counts[: len(counts) - size])[::-1], 0)
    removal_delta = np.where(levels > 0, 1 - 2 * counts[levels], 0)
    insertion_delta = np.where(
        levels + size < len(counts) - 1, 1 + 2 * counts[levels + size], 0
    )
    return int(levels[np.argmin(removal_delta + insertion_delta)])


class _OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int):
        self.counts = np.zeros(capacity + 1, np.int32)
        self._capacity, self._size = capacity, 0
        self._by_level: dict[int, list[list[DocumentSegment]]] = defaultdict(list)

    def __len__(self) -> int:
        return self._size

    def pop(self, level: int) -> list[DocumentSegment]:
        if level == 0:
            return []
        self.counts[level] -= 1
        self._size -= 1
        return self._by_level[level].pop()

    def put(self, window: list[DocumentSegment]) -> Iterator[list[DocumentSegment]]:
        """Store a partially filled window, or yield it if it is full."""
        level = _count_window_tokens(window)
        if level == self._capacity:
            yield window
        elif level:
            self.counts[level] += 1
            self._size += 1
            self._by_level[level].append(window)

    def reduce_to(self, size: int) -> Iterator[list[DocumentSegment]]:
        """Fill the fullest windows from the emptiest until at most ``size`` remain open, yielding completed ones."""
        while len(self) > size:
            levels = np.flatnonzero(self.counts)
            fullest = self.pop(int(levels[-1]))
            emptiest = self.pop(int(levels[0]))
            yield from self.put(
                fullest
                + _take_tokens(emptiest, self._capacity - _count_window_tokens(fullest))
            )
            yield from self.put(emptiest)


def pack_stream(
    documents: Iterable[DocumentSegment],
    capacity: int,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> Iterator[list[DocumentSegment]]:
    """Yield the packed sequences for one stream of documents; see ``pack``."""
    windows = _OpenWindows(capacity)
    for document in documents:
        remainder = [document]
        while _count_window_tokens(remainder) >= capacity:
            yield _take_tokens(remainder, capacity)
        for segment in remainder:
            window = windows.pop(choose_fill_level(windows.counts, len(segment.ids)))
            yield from windows.put([*window, segment._replace(ids=segment.ids.copy())])
        yield from windows.reduce_to(max_open_windows)
    yield from windows.reduce_to(1)
    last_window = windows.pop(int(windows.counts.argmax()))
    while last_window:
        yield _take_tokens(
            last_window, 1 << _count_window_tokens(last_window).bit_length() - 1
        )


def _rows(
    windows: list[list[DocumentSegment]], first_sequence_id: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(*chain(*windows))
    window_offsets = arrays.lengths_to_offsets([len(window) for window in windows])
    window_indices = arrays.offsets_to_run_ids(window_offsets)
    token_offsets = arrays.lengths_to_offsets([len(segment_ids) for segment_ids in ids])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.array(starts),
            "length": np.diff(token_offsets),
            "ids": arrays.to_binary(np.concatenate(ids), token_offsets),
            "doc_tokens": np.array(doc_tokens),
            "sequence_id": first_sequence_id + window_indices,
            "offset": token_offsets[:-1]
            - token_offsets[window_offsets[window_indices]],
        }
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Pack the token ids of every row, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    A long document first fills whole sequences. Its remainder goes unsplit into the open window selected by
    ``choose_fill_level``. The emptiest windows are split to fill the fullest only when more than ``max_open_windows``
    are open, and at the end of a task. A task's last window is split into powers of two, so no sequence needs padding.

    Returns one row per segment: doc_id, start (in its document), length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset (in the sequence). A null or empty text yields only ``end_id``, and duplicate rows are each
    packed. Special token strings are treated as ordinary text. The layout depends on the input partitioning but not
    on the row order within a partition, so a retried task produces the same rows.
    """
    if capacity < 1 or max_open_windows < 1:
        raise ValueError(
            "The capacity and the number of open windows must be positive."
        )
    with open(tokenizer_file, encoding="utf-8") as file:
        get_tokenizer = cache_per_worker(docs.sparkSession, BatchTokenizer, file.read())

    def tokenise_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DocumentSegment]:
        for chunk in iter_chunks(batches):
            ids, offsets = get_tokenizer().encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for document_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield DocumentSegment(document_id, end - start, 0, ids[start:end])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_stream(tokenise_documents(batches), capacity, max_open_windows)
        next_sequence_id = TaskContext.get().partitionId() << 32
        while sequence_batch := list(islice(sequences, _WINDOWS_PER_BATCH)):
            yield _rows(sequence_batch, next_sequence_id)
            next_sequence_id += len(sequence_batch)

    return (
        docs.select(doc_id(), text())
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PACKED_SCHEMA)
    )
