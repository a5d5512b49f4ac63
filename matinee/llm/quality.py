"""Document quality classification using an additive model over surface-level text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from matinee.llm.corpus import sample_by_hash, doc_id, text
from matinee.llm.words import split_on_whitespace, iter_text_chunks

MAX_EXAMPLES = 30_000

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
    "line_breaks": "\n",
}


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.sum_runs(flags, offsets) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's keys that duplicate an earlier key in the same text."""
    packed_keys = np.sort(
        arrays.offsets_to_run_ids(offsets).view(np.uint64) << 44
        | arrays.mix64(keys.astype(np.uint64)) >> 20
    )
    return _flagged_fraction(
        np.diff(packed_keys, prepend=~packed_keys[:1]) == 0, offsets
    )


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return features by name, in the order of the model's tables. None needs a word list; all are 0 for empty text."""
    data, offsets = arrays.from_binary(texts)
    byte_classes = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_classes[list(chars.encode())] = class_id
    byte_classes = byte_classes[data]
    words = split_on_whitespace(texts)
    word_lengths = words.ends - words.starts
    n_words = np.diff(words.offsets)
    prev_word_ids = np.roll(words.ids, 1).astype(np.int64)
    prev_word_ids[words.offsets[:-1][n_words > 0]] = -1
    row_indices, _, counts = words.counts()
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, row_indices, counts)
    lines, line_offsets = arrays.from_lists(pc.split_pattern(texts, "\n"))
    has_end_punct = pc.is_in(
        pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines), -1),
        pa.array(list('.?!"。')),
    )
    return {
        name: _flagged_fraction(byte_classes == class_id, offsets)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    } | {
        "words": n_words,
        "word_length": _flagged_fraction(word_lengths, words.offsets),
        "short_words": _flagged_fraction(word_lengths <= 3, words.offsets),
        "long_words": _flagged_fraction(word_lengths >= 15, words.offsets),
        "stutter": _flagged_fraction(words.ids == prev_word_ids, words.offsets),
        "commonest_word": max_word_counts / np.maximum(n_words, 1),
        "distinct_words": np.bincount(row_indices, minlength=len(texts))
        / np.maximum(n_words, 1),
        "repeated_word_pairs": _duplicate_fraction(
            prev_word_ids << 32 | words.ids, words.offsets
        ),
        "repeated_lines": _duplicate_fraction(arrays.hash_strings(lines), line_offsets),
        "finished_lines": _flagged_fraction(
            has_end_punct.to_numpy(zero_copy_only=False), line_offsets
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack(list(extract_text_features(chunk).values()))
            for chunk in iter_text_chunks(texts)
        ]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (1 high, 0 low) on at most ``max_examples`` labelled documents.

    Null and unmatched labels are ignored, and multiple labels for one id are averaged. Examples are deduplicated
    by id. With no training examples, the model scores every text 0.5.
    """
    n_features = _build_feature_matrix(pa.array([""])).shape[1]

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_lists(
            _build_feature_matrix(texts).ravel(), np.arange(len(texts) + 1) * n_features
        )

    doc_labels = (
        labels.groupBy(doc_id())
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    doc_labels = doc_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    examples = (
        docs.select(doc_id(), text())
        .join(F.broadcast(sample_by_hash(doc_labels, "doc_id", max_examples)), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's doc_id and ``score``, the probability of high quality. Null text is treated as empty."""

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return docs.select(doc_id(), predict_quality(text()).alias("score"))
