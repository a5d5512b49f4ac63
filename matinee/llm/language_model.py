"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights depend on a bucket: the longest context seen in training, and the log2 bin of its frequency.

The weights are learned from leave-one-out counts: each training document is held out in turn and predicted from
the counts of the others. Its tokens are aggregated by bucket and by the log2 bin of each estimate, so the histogram
covers all training text but grows only polylogarithmically. Expectation-maximisation runs on that histogram.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import sum_runs
from matinee.llm.corpus import stored
from matinee.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    NgramCounts,
    TrainingTotals,
    count_ngrams,
)

MAX_ORDER = 5
_NUM_LOG2_BUCKETS = 64
_UNSEEN_BUCKET = _NUM_LOG2_BUCKETS - 1


def _estimate_probabilities(
    block: TokenBlock,
    counts: list[np.ndarray],
    total_tokens: np.ndarray,
    num_documents: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimate per order, which is 0 after an unseen context.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram at the previous position.
    """
    max_seen_order = np.zeros(len(total_tokens), np.int16)
    context_frequency = np.ones(len(total_tokens))
    estimates = []
    for n, count in enumerate(counts):
        context_count = (
            block.previous(counts[n - 1], num_documents) if n else total_tokens
        )
        is_seen = context_count > 0
        max_seen_order += is_seen
        np.copyto(context_frequency, context_count, where=is_seen)
        estimates.append(count / np.maximum(context_count, 1))
    return (
        max_seen_order * _NUM_LOG2_BUCKETS
        + np.frexp(context_frequency)[1].astype(np.int64)
        - 1,
        estimates,
    )


def _aggregate_held_out_counts(
    ngram_counts: NgramCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, quantised estimates (uniform first) and token count of each held-out histogram cell."""
    totals = ngram_counts.totals

    def build_histogram(block: TokenBlock, ngram_totals: list[np.ndarray]) -> pa.Table:
        counts = [
            block.counts(n, values, without_own=True)
            for n, values in enumerate(ngram_totals, 1)
        ]
        other_doc_tokens = (totals.tokens - np.diff(block.offsets) * block.training)[
            block.owners
        ]
        cells, estimates = _estimate_probabilities(
            block, counts, other_doc_tokens, totals.documents - 1
        )
        for estimate in estimates:
            cells = cells * _NUM_LOG2_BUCKETS + np.where(
                estimate > 0, -np.frexp(estimate * 0.5**0.5)[1], _UNSEEN_BUCKET
            )
        cells, token_counts = np.unique(
            cells[block.training[block.owners]], return_counts=True
        )
        return pa.table({"cell": cells, "tokens": token_counts})

    block_histograms = ngram_counts.map_blocks(
        build_histogram, "cell long, tokens long"
    )
    histogram = (
        stored(block_histograms.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
        .toArrow()
        .sort_by("cell")
    )
    shape = (
        (ngram_counts.order + 1) * _NUM_LOG2_BUCKETS,
        *[_NUM_LOG2_BUCKETS] * ngram_counts.order,
    )
    buckets, *log2_bins = np.unravel_index(histogram["cell"].to_numpy(), shape)
    uniform = np.full(len(buckets), 1 / (totals.distinct_tokens + 1))
    estimates = np.array(
        [
            uniform,
            *(
                np.where(log2_bin == _UNSEEN_BUCKET, 0, 0.5**log2_bin)
                for log2_bin in log2_bins
            ),
        ]
    )
    return buckets, estimates, histogram["tokens"].to_numpy()


def fit_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Fit the mixture weights, by component and bucket, that maximise the held-out likelihood.

    Components whose context is unseen in a bucket get zero weight. The others get a pseudocount of one, so no
    token has zero probability and a bucket without held-out tokens has uniform weights.
    """
    num_components = len(estimates)
    pseudocounts = (
        np.arange(num_components)[:, None]
        <= np.arange(num_components * _NUM_LOG2_BUCKETS) // _NUM_LOG2_BUCKETS
    ).astype(float)
    weights = pseudocounts / pseudocounts.sum(axis=0)
    for _ in range(steps):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = pseudocounts + [
            np.bincount(buckets, responsibility, pseudocounts.shape[1])
            for responsibility in responsibilities
        ]
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights


def _score_block(
    block: TokenBlock,
    ngram_totals: list[np.ndarray],
    totals: TrainingTotals,
    weights: np.ndarray,
    smoothing: float,
) -> pa.Table:
    counts = [
        block.counts(n, values, without_own=False)
        for n, values in enumerate(ngram_totals, 1)
    ]
    buckets, estimates = _estimate_probabilities(
        block, counts, np.full(len(block.owners), totals.tokens), totals.documents
    )
    mixture_probs = weights[0][buckets] / (totals.distinct_tokens + 1)
    for weight, estimate in zip(weights[1:], estimates):
        mixture_probs += weight[buckets] * estimate
    baseline_probs = (counts[0] + smoothing) / (
        totals.tokens + smoothing * (totals.distinct_tokens + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": sum_runs(counts[0] > 0, block.offsets),
            "train_tokens": np.full(len(block.training), totals.tokens),
            "base_score": sum_runs(np.log10(baseline_probs), block.offsets),
            "score": sum_runs(np.log10(mixture_probs), block.offsets),
        }
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``training`` is true, and score every row with it.

    Text is split on ASCII whitespace, A-Z is lowercased and one end token is appended; a null or empty text has only
    that token. All out-of-vocabulary words share one extra vocabulary entry, so without any training rows every
    text has probability 1. Duplicate rows are counted each time they occur.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, ``score`` (the log10
    probability of the text) and ``base_score`` (the same under a baseline unigram model with ``smoothing`` added to
    every count). ``block_bytes`` sets how much text a task holds in memory at once and does not affect the result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    ngram_counts = count_ngrams(docs, training, order, block_bytes)
    totals = ngram_counts.totals
    weights = fit_weights(*_aggregate_held_out_counts(ngram_counts))
    return ngram_counts.map_blocks(
        lambda block, ngram_totals: _score_block(
            block, ngram_totals, totals, weights, smoothing
        ),
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
