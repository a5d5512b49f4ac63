"""Test the n-gram language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.language_model import fit_weights, score_texts
from tests.llm.corpora import sort_rows, corpus, make_edge_case_rows, generate_text


def events(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def count_ngrams(texts: list[str | None]) -> Counter:
    ngrams = [ngram for text in texts for event in events(text) for ngram in event]
    return Counter(ngrams) + Counter((*ngram[:-1], "any") for ngram in ngrams)


def compute_bucket_and_estimates(
    event: list[tuple], counts: Counter, held_out_counts: Counter
) -> tuple[int, list[float]]:
    context_counts = [
        counts[*ngram[:-1], "any"] - held_out_counts[*ngram[:-1], "any"]
        for ngram in event
    ]
    nonzero_counts = [1, *filter(None, context_counts)]
    estimates = [
        (counts[ngram] - held_out_counts[ngram]) / max(context_count, 1)
        for ngram, context_count in zip(event, context_counts)
    ]
    return (
        64 * (len(nonzero_counts) - 1) + int(math.log2(nonzero_counts[-1])),
        estimates,
    )


def reference_scores(rows: list[tuple], is_training) -> list[tuple]:
    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    counts = count_ngrams(training_texts)
    histogram = Counter()
    num_tokens = counts[("any",)]
    vocab_size = len({ngram for ngram in counts if len(ngram) == 1} - {("any",)}) + 1
    for text in training_texts:
        doc_counts = count_ngrams([text])
        for bucket, estimates in (
            compute_bucket_and_estimates(event, counts, doc_counts)
            for event in events(text)
        ):
            histogram[
                bucket,
                1 / vocab_size,
                *(p and 2.0 ** round(math.log2(p)) for p in estimates),
            ] += 1
    bins = np.array(list(histogram)).reshape(-1, 5).T
    weights = fit_weights(
        bins[0].astype(int), bins[1:], np.array(list(histogram.values()))
    )
    results = []
    for doc_id, text in rows:
        unigram_counts = [counts[event[0]] for event in events(text)]
        base_score = sum(
            math.log10((count + 0.1) / (num_tokens + 0.1 * vocab_size))
            for count in unigram_counts
        )
        token_estimates = (
            compute_bucket_and_estimates(event, counts, Counter())
            for event in events(text)
        )
        score = sum(
            math.log10(weights[:, bucket] @ [1 / vocab_size, *estimates])
            for bucket, estimates in token_estimates
        )
        results.append(
            (
                doc_id,
                is_training(doc_id),
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                num_tokens,
                base_score,
                score,
            )
        )
    return sort_rows(results)


def assert_scores_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual],
        [row[5:] for row in expected],
        rtol=1e-7,
        atol=1e-12,
    )


@pytest.mark.parametrize("block_bytes", [3000, 1 << 22])
def test_edge_cases_match_reference_model_at_any_block_size(spark, block_bytes):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i % 25, 80) + generate_text(i, 30)) for i in range(60)
    ]
    actual = sort_rows(
        score_texts(
            corpus(spark, rows), F.col("doc_id") % 4 != 0, block_bytes=block_bytes
        )
    )
    assert_scores_close(
        actual,
        reference_scores(rows, lambda doc_id: doc_id is not None and doc_id % 4 != 0),
    )


def test_empty_training_set_gives_zero_log_probability(spark):
    actual = sort_rows(
        score_texts(corpus(spark, [(1, "two words"), (2, None)]), F.lit(False))
    )
    assert actual == [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[1 / 3, 1 / 3, 1 / 3], [0.9, 0.1, 0], [0, 0.1, 0.9]])
    weights = fit_weights(
        np.full(3, 130),
        components,
        1e9 * (np.array([0.2, 0.5, 0.3]) @ components),
        steps=5000,
    )
    np.testing.assert_allclose(weights[:, 130], [0.2, 0.5, 0.3], atol=1e-3)
    np.testing.assert_allclose(weights[:, 70], [0.5, 0.5, 0])


def test_context_improves_held_out_score_when_word_order_matches_training(spark):
    def make_sequence_text(start: int, step: int) -> str:
        return " ".join(f"w{(start + step * position) % 31}" for position in range(50))

    rows = [(doc_id, make_sequence_text(doc_id, 1)) for doc_id in range(40)] + [
        (-1, make_sequence_text(5, 1)),
        (-2, make_sequence_text(5, 7)),
    ]
    scores = {
        row.doc_id: row
        for row in score_texts(corpus(spark, rows), F.col("doc_id") >= 0).collect()
    }
    assert (
        scores[-1].score
        > scores[-1].base_score / 5
        > scores[-2].base_score
        > scores[-2].score
    )


def test_query_matches_reference_model_on_sample_data(spark, data_root):
    rows = sort_rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
            "doc_id", "text"
        )
    )
    actual = queries.language_model_scores(spark, f"{data_root}/sf0.001").withColumn(
        "held_out", ~F.col("held_out")
    )
    assert_scores_close(
        sort_rows(actual),
        reference_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
        ),
    )
