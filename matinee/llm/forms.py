"""Hash terms and their stems, and compute their document frequencies in a corpus.

A stem is a fixed-length prefix of a term and represents all terms with that prefix. A form is a term or a stem.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import text
from matinee.llm.words import iter_chunks, split_terms

_FILTER_WORDS = 1 << 19
_MAX_COUNTED_FORMS = 1 << 20

HashFilter = Callable[[np.ndarray], np.ndarray]


def hash_forms(terms: pa.Array, stem_lengths: Sequence[int]) -> np.ndarray:
    """Return one row of longs per term: the term's hash, followed by its stem's hash for each stem length.

    Each hash sums one pseudorandom value per (byte, position) pair, so a single prefix sum covers all stems.
    """
    data, offsets = arrays.from_binary(terms)
    positions = arrays.concat_ranges(np.ones(len(terms), np.int64), np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        arrays.mix64(arrays.mix64((positions << 8 | data).view(np.uint64))),
        out=prefix_sums[1:],
    )
    char_starts = np.flatnonzero(np.append(data >> 6 != 2, True))
    first_chars = np.searchsorted(char_starts, offsets)
    stem_sums = (
        prefix_sums[char_starts[np.minimum(first_chars[:-1] + length, first_chars[1:])]]
        + np.uint64(1)
        for length in stem_lengths
    )
    return arrays.mix64(
        np.column_stack([prefix_sums[offsets[1:]], *stem_sums])
        - prefix_sums[offsets[:-1], None]
    ).view(np.int64)


def build_form_filter(forms: DataFrame) -> HashFilter:
    """Build an approximate membership filter for the ``form`` column, backed by a 4 MB broadcast bitmap.

    It has no false negatives, but its false positive rate grows as the bitmap fills up. It is only an optimisation
    and must be followed by an exact join.
    """
    word_index = F.shiftright("form", 6).bitwiseAND(_FILTER_WORDS - 1).alias("word")
    bitmap_words = (
        forms.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(form & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast = forms.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda hashes: (
            broadcast.value[(hashes >> 6) & (_FILTER_WORDS - 1)] >> (hashes & 63)
        )
        & 1
        == 1
    )


def extract_forms(
    texts: pa.Array, stem_lengths: Sequence[int], form_filter: HashFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct form hashes in ascending order, and their offsets. Apply ``form_filter`` if given."""
    terms = split_terms(texts)
    hashes = hash_forms(terms.vocabulary, stem_lengths)
    mask = form_filter(hashes) if form_filter else np.ones(hashes.shape, bool)
    form_ids = np.full(hashes.shape, -1)
    forms, form_ids[mask] = np.unique(hashes[mask], return_inverse=True)
    text_ids, term_ids, _ = terms.only(mask.any(axis=1)[terms.ids]).counts()
    pairs = text_ids[:, None] << 32 | form_ids[term_ids]
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[arrays.find_run_offsets(pairs)[:-1]]
    return forms[pairs & 0xFFFFFFFF], np.searchsorted(
        pairs, np.arange(len(texts) + 1) << 32
    )


def document_frequencies(
    docs: DataFrame, stem_lengths: Sequence[int], form_filter: HashFilter | None = None
) -> DataFrame:
    """Count the ``documents`` that contain each ``form`` returned by ``extract_forms``.

    Each task pre-aggregates its counts and flushes them only when it finishes or exceeds ``_MAX_COUNTED_FORMS``.
    """

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = doc_counts = np.empty(0, np.int64)
        for chunk in iter_chunks(batches):
            chunk_forms, chunk_counts = np.unique(
                extract_forms(chunk["text"], stem_lengths, form_filter)[0],
                return_counts=True,
            )
            forms = np.append(forms, chunk_forms)
            doc_counts = np.append(doc_counts, chunk_counts)
            order = np.argsort(forms, kind="stable")
            run_offsets = arrays.find_run_offsets(forms[order])
            forms = forms[order[run_offsets[:-1]]]
            doc_counts = arrays.sum_runs(doc_counts[order], run_offsets)
            if len(forms) > _MAX_COUNTED_FORMS:
                yield pa.record_batch({"form": forms, "documents": doc_counts})
                forms = doc_counts = np.empty(0, np.int64)
        yield pa.record_batch({"form": forms, "documents": doc_counts})

    partial_counts = docs.select(text()).mapInArrow(
        count_forms, "form long, documents long"
    )
    return partial_counts.groupBy("form").agg(F.sum("documents").alias("documents"))
