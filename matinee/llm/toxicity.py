"""Toxicity classification from a set of confirmed toxic documents, with no confirmed negatives.

Terms and stems that are much more frequent in the confirmed documents than in the whole corpus are selected as
features (``cues``). Their weights are fitted by non-negative positive-unlabelled (PU) learning, with the corpus
itself as the unlabelled data.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.additive_model import sigmoid
from matinee.llm.corpus import sample_by_hash, doc_id, stored, text
from matinee.llm.forms import document_frequencies, build_form_filter, extract_forms
from matinee.llm.positive_unlabelled import (
    SparseExamples,
    UnlabelledData,
    fit_non_negative,
)
from matinee.llm.words import iter_text_chunks
from matinee.session import parallelism
from matinee.sources.scratch import scratch_scope

MAX_CONFIRMED = 20_000
_COLLECTED_NUMBERS = 4_000_000
_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_MINHASHES = 4
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_MIN_PRECISION = 0.7
_MIN_PRIOR = 1e-6


class ToxicityModel(NamedTuple):
    """The sorted feature hashes (``cues``) and their weights, with the intercept as the last weight."""

    cues: np.ndarray
    weights: np.ndarray


def _extract_features(texts: pa.Array, feature_hashes: np.ndarray) -> pa.Array:
    """Return the sorted indices of the features present in each text."""
    feature_lists = []
    for chunk in iter_text_chunks(texts):
        forms, offsets = extract_forms(
            chunk,
            _STEM_LENGTHS,
            lambda hashes: arrays.find_positions(feature_hashes, hashes) >= 0,
        )
        feature_lists.append(
            arrays.to_lists(
                np.searchsorted(feature_hashes, forms).astype(np.int32), offsets
            )
        )
    return pa.concat_arrays(feature_lists)


def _to_examples(
    feature_lists: pa.Array, counts: np.ndarray | None = None
) -> SparseExamples:
    indices, offsets = arrays.from_lists(feature_lists)
    return SparseExamples(
        arrays.offsets_to_run_ids(offsets),
        indices.to_numpy(),
        len(feature_lists),
        counts,
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64(doc_id(), text()).alias("key"), text())


def _sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample the texts of at most ``size`` documents. Rows with the same id and text count as one document."""
    keyed_texts = _select_keyed_texts(docs)
    return keyed_texts.join(
        F.broadcast(sample_by_hash(keyed_texts.select("key").distinct(), "key", size)),
        "key",
    )


def _build_feature_lists(
    keyed_texts: DataFrame, feature_hashes: np.ndarray
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, feature_hashes)

    return keyed_texts.select(
        "key", extract_features_udf("text").alias("cues")
    ).distinct()


def _collect_examples(sample: DataFrame, feature_hashes: np.ndarray) -> SparseExamples:
    return _to_examples(
        _build_feature_lists(sample, feature_hashes)
        .toArrow()
        .sort_by("key")["cues"]
        .combine_chunks()
    )


class _DistributedUnlabelledData(NamedTuple):
    """``UnlabelledData`` backed by a DataFrame of distinct feature lists (``cues``) and their counts (``copies``)."""

    tally: DataFrame
    count: int

    def as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(weights) + 1)
            for batch in filter(len, batches):
                examples = _to_examples(batch["cues"], batch["copies"].to_numpy())
                sums += (
                    np.append(*examples.as_negatives(weights)) * examples.copies.sum()
                )
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

        partial_sums = self.tally.mapInArrow(sum_partition, "place long, part double")
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("place")
        )
        means = totals["total"].to_numpy() / self.count
        return means[0], means[1:]


def _build_unlabelled_data(
    docs: DataFrame, feature_hashes: np.ndarray
) -> UnlabelledData:
    """Count all documents by feature list. A result too large to collect is rescanned in every training step."""
    counts = stored(
        _build_feature_lists(_select_keyed_texts(docs), feature_hashes)
        .groupBy("cues")
        .agg(F.count("*").alias("copies"))
    )
    n_docs, n_values = counts.agg(F.sum("copies"), F.sum(F.size("cues") + 1)).first()
    if (n_values or 0) > _COLLECTED_NUMBERS:
        return _DistributedUnlabelledData(
            stored(counts.repartition(parallelism(docs.sparkSession))), n_docs
        )
    table = counts.coalesce(1).sortWithinPartitions("cues").toArrow()
    return _to_examples(table["cues"].combine_chunks(), table["copies"].to_numpy())


def _deduplicate_by_minhash(confirmed: DataFrame) -> DataFrame:
    """Drop near-duplicates: documents that share any of their smallest shingle hashes with a lower-keyed document."""
    words = F.col("words")
    shingles = F.arrays_zip(
        *(F.slice(words, start, F.size(words)) for start in (1, 2, 3))
    )
    minhashes = F.slice(
        F.sort_array(F.transform(shingles, lambda shingle: F.xxhash64(shingle))),
        1,
        _NUM_MINHASHES,
    )
    keyed_texts = confirmed.select(F.xxhash64("text").alias("key"), "text").distinct()
    tokenised = keyed_texts.withColumn("words", F.split("text", " "))
    sketches = stored(tokenised.select("key", F.explode_outer(minhashes).alias("hash")))
    min_keys = sketches.groupBy("hash").agg(F.min("key").alias("first"))
    return keyed_texts.join(
        sketches.join(min_keys, "hash").filter("key != first"), "key", "left_anti"
    )


def _select_features(confirmed: DataFrame, docs: DataFrame, prior: float) -> np.ndarray:
    """Return the sorted hashes of the forms that meet the estimated precision and log-likelihood ratio thresholds.

    The Poisson log-likelihood ratio compares a form's count in the confirmed documents with its corpus rate. It is
    scaled to the deduplicated count; otherwise every rare word in a heavily duplicated document would be selected.
    """
    deduplicated_counts = document_frequencies(
        _deduplicate_by_minhash(confirmed), _STEM_LENGTHS
    ).filter("documents > 1")
    deduplicated_counts = stored(
        deduplicated_counts.withColumnRenamed("documents", "originals")
    )
    candidate_filter = build_form_filter(deduplicated_counts)
    confirmed_counts = document_frequencies(
        confirmed, _STEM_LENGTHS, candidate_filter
    ).withColumnRenamed("documents", "seen")
    lift = (
        F.col("seen") / F.col("documents") * (docs.count() / max(confirmed.count(), 1))
    )
    log_likelihood_ratio = F.col("originals") * (F.log(lift) - 1 + 1 / lift)
    selected = (
        deduplicated_counts.join(confirmed_counts, "form")
        .join(document_frequencies(docs, _STEM_LENGTHS, candidate_filter), "form")
        .filter(
            (prior * lift >= _MIN_PRECISION)
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .select("form")
    )
    return np.sort(selected.toArrow()["form"].to_numpy())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = MAX_CONFIRMED,
) -> ToxicityModel:
    """Fit a toxicity model, using documents with any ``toxic`` = 1 row in ``labels`` as the confirmed positives.

    ``prior`` is the toxic fraction of the corpus and defaults to that of the labelled documents; labels of 0 are
    used only for this estimate. Null and unmatched labels are ignored, and with no confirmed documents nothing is
    classified as toxic. Feature frequencies are computed over the whole corpus. The classifier is fitted on at most
    ``max_confirmed`` positives, with all documents as the unlabelled data. Rows with the same id and text count as
    one document.
    """
    docs = docs.select(doc_id(), text())
    known_labels = (
        labels.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    with scratch_scope(docs.sparkSession):
        known_labels = stored(
            known_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        if prior is None:
            prior = known_labels.agg(F.avg("toxic")).first()[0] or 0.0
        prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
        sampled_labels = sample_by_hash(
            known_labels.filter("toxic = 1"), "doc_id", max_confirmed
        )
        confirmed = stored(
            docs.join(F.broadcast(sampled_labels), "doc_id", "left_semi")
        )
        feature_hashes = _select_features(confirmed, docs, prior)
        positives = _collect_examples(
            _sample_texts(confirmed, max_confirmed), feature_hashes
        )
        return ToxicityModel(
            feature_hashes,
            fit_non_negative(
                positives,
                _build_unlabelled_data(docs, feature_hashes),
                len(feature_hashes),
                prior,
            ),
        )


def _build_score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _to_examples(_extract_features(texts, model.cues)).log_odds(
                    model.weights
                )
            )
        )

    return toxicity(text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id and ``score`` from 0 to 1. Texts with no features (e.g. null or empty) score lowest."""
    return docs.select(doc_id(), _build_score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows with a toxicity score of ``threshold`` or higher."""
    return docs.filter(_build_score_column(model) < threshold)
