"""Test the array helpers and word splitters against pure Python implementations."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import arrays
from matinee.llm.corpus import sample_by_hash
from matinee.llm.words import iter_chunks, split_on_whitespace, split_terms

text_lists = st.lists(st.none() | st.text() | st.text("aB é\t\n.-1"), max_size=8)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


def listed(words) -> list[list[str]]:
    return arrays.to_lists(words.vocabulary.take(words.ids), words.offsets).to_pylist()


@property_test_settings
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    assert (
        arrays.from_varints(arrays.to_varints(np.array(numbers, np.int64))).tolist()
        == numbers
    )


@property_test_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_argsort_hashes_is_stable(numbers):
    order = arrays.argsort_hashes(np.array(numbers, np.uint64))
    assert order.tolist() == sorted(range(len(numbers)), key=numbers.__getitem__)


@property_test_settings
@given(text_lists)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
        for text in texts
    ]
    assert (
        listed(split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:]))
        == expected
    )


@property_test_settings
@given(text_lists)
def test_terms_are_runs_of_letters_marks_and_numbers(texts):
    def reference_terms(text: str) -> list[str]:
        runs = groupby(
            text, key=lambda character: unicodedata.category(character)[0] in "LMN"
        )
        return [pc.utf8_lower("".join(run)).as_py() for is_term, run in runs if is_term]

    assert listed(split_terms(pa.array(texts, pa.string()))) == [
        reference_terms(text or "") for text in texts
    ]


def test_chunks_preserve_all_rows_and_have_bounded_size():
    texts = ["x" * size for size in (10, 900, 5000, 0, 20, 700, 700, 3)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:1], [], texts[1:])
    ]
    parts = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 1000)]
    assert sum(parts, []) == texts
    assert all(sum(map(len, part[:-1])) < 1000 for part in parts)


def test_sample_by_hash_is_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(0, 5000, 1, num_partitions), "id", 50).collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 50 and first == second
