"""Test that sequence packing emits each token exactly once, needs no padding and follows the sum-of-squares rule."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matinee.llm import queries
from matinee.llm.arrays import to_lists
from matinee.llm.id_cache import TokenIdCache
from matinee.llm.packing import DocumentSegment, choose_fill_level, pack, pack_stream
from matinee.llm.tables import get_vocabulary_path
from matinee.llm.tokenising import BatchTokenizer
from tests.llm.corpora import sort_rows, corpus, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_gapless_and_unpadded(segments: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert all(
        size == capacity or (size < capacity and size.bit_count() == 1)
        for size in sequence_lengths.values()
    )


def test_choose_fill_level_minimises_sum_of_squares():
    def sum_of_squares_after(counts: np.ndarray, level: int, size: int) -> int:
        updated_counts = (
            counts - (np.arange(13) == level) + (np.arange(13) == level + size)
        )
        return (updated_counts[1:-1] ** 2).sum()

    rng = np.random.default_rng(0)
    for size in rng.integers(1, 12, 500):
        counts = np.pad(rng.integers(0, 4, 11), 1)
        candidate_levels = [
            level for level in range(12 - size, -1, -1) if level == 0 or counts[level]
        ]
        assert choose_fill_level(counts, size) == min(
            candidate_levels,
            key=lambda level: sum_of_squares_after(counts, level, size),
        )


@pytest.mark.parametrize(
    ("low", "high", "open_windows", "cuts"), [(1, 70, 2048, 0.03), (51, 99, 8, 1)]
)
def test_pack_stream_fills_windows_with_few_splits(low, high, open_windows, cuts):
    sizes = np.random.default_rng(1).integers(low, high, 3000).tolist()
    documents = (
        DocumentSegment(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    )
    windows = list(pack_stream(documents, 100, open_windows))
    fill_levels = [sum(len(segment.ids) for segment in window) for window in windows]
    assert (
        sum(fill_levels) == sum(sizes) and fill_levels.count(100) == sum(sizes) // 100
    )
    assert sum(map(len, windows)) <= len(sizes) * (1 + cuts)


@pytest.mark.parametrize("capacity", [100, 4096])
def test_each_edge_case_token_appears_in_exactly_one_segment(spark, ids_of, capacity):
    segments = pack(
        corpus(spark, make_edge_case_rows()),
        get_vocabulary_path("word_bpe_49k.json"),
        2,
        capacity,
    ).collect()
    assert_gapless_and_unpadded(segments, capacity)
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, *entry)
        for segment in segments
        for entry in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    documents = [(doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in documents
        for entry in enumerate(ids)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_for_word_and_byte_level_bpe(name):
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    rng = random.Random(0)
    edge_case_chars = "asSJéÉ×÷Σİ1.,'=!\" \n\x0b\x85\x1c\u0301\u030c\u0338"
    texts = [
        "".join(rng.choices(edge_case_chars, k=size % 30)) for size in range(5000)
    ] + [generate_text(0, 5000)]
    actual = to_lists(*BatchTokenizer(reference.to_str()).encode(pa.array(texts)))
    assert actual.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_is_independent_of_row_order(spark):
    input_dfs = (
        corpus(spark, rows, partitions=1)
        for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1])
    )
    forward, backward = (
        sort_rows(pack(docs, get_vocabulary_path("word_bpe_49k.json"), 2))
        for docs in input_dfs
    )
    assert forward == backward


def test_cache_returns_correct_ids_when_full():
    cache = TokenIdCache(
        lambda words: [np.int32([int(word)] * 2).tobytes() for word in words],
        capacity=4,
    )
    for start in range(0, 30, 3):
        vocabulary = pa.array(map(str, range(start, start + 6)))
        ids, offsets = cache.ids(vocabulary, np.array([5, 0, 5]), np.array([0, 0, 3]))
        assert (ids - start).tolist() == [5, 5, 0, 0, 5, 5] and offsets.tolist() == [
            0,
            0,
            6,
        ]


def test_query_reports_checksum_for_each_segment(spark, data_root, ids_of):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    ids_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in rows}
    segments = queries.packed_sequences(spark, f"{data_root}/sf0.001").collect()
    assert_gapless_and_unpadded(segments, 4096)
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    assert all(
        segment.ids_crc32
        == zlib.crc32(ids_by_doc[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )
