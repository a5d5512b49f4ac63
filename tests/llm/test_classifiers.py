"""Test the quality and toxicity classifiers by their held-out accuracy."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries, toxicity
from matinee.llm.additive_model import BoostingSettings, fit_additive_model
from matinee.llm.corpus import is_in_fold
from matinee.llm.positive_unlabelled import (
    SparseExamples,
    fit_non_negative,
    negative_risk,
)
from matinee.llm.quality import fit_quality, score_quality, extract_text_features
from matinee.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    sort_rows,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["blorg", "fnarp", "gribble", "zorch", "quux", "wumpus"]
EDGE_CASE_LABELS = [(None, 1), (3, None), (1, 0), (1, 0), (999_999, 1)]


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)

    def compute_accuracy(num_pairs: int) -> float:
        model = fit_additive_model(
            features[:3000], labels[:3000] * 1.0, BoostingSettings(pairs=num_pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * num_pairs
        return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    assert compute_accuracy(0) < 0.6 and compute_accuracy(1) > 0.95


def test_text_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["Go go GO\nGo go GO\nstop 42.", ""]))
    assert all(values[1] == 0 for values in features.values())
    expected = {
        "words": 8,
        "upper_case": 6 / 26,
        "stutter": 5 / 8,
        "commonest_word": 6 / 8,
        "distinct_words": 3 / 8,
        "repeated_word_pairs": 4 / 8,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)


def test_quality_model_learns_from_bounded_sample_with_edge_cases(spark):
    # Deliberately corrupt the text to produce low-quality examples.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 70,
        lambda text: "|".join(text),
    ]
    rows = [
        (
            doc_id,
            (
                corruptions[doc_id % 3](generate_text(doc_id, 90))
                if doc_id % 4 == 0
                else generate_text(doc_id, 90)
            ),
        )
        for doc_id in range(100, 500)
    ]
    labels = [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)
    ] + EDGE_CASE_LABELS
    docs = corpus(spark, rows + make_edge_case_rows())
    model = fit_quality(
        docs,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=200,
    )
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[3] == scores_by_id[4]
    assert all(
        (scores_by_id[doc_id] >= 0.7) == (doc_id % 4 > 0) for doc_id in range(400, 500)
    )


def test_detects_toxic_documents_from_positive_labels_only(spark):
    def make_toxic_text(seed: int) -> str:
        return (
            generate_text(seed, 40)
            + " ".join(random.Random(seed).sample(TOXIC_WORDS, 3)).upper()
            + "! "
            + generate_text(seed + 9000, 40)
        )

    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 8 == 0 else generate_text(doc_id, 80),
        )
        for doc_id in range(100, 1300)
    ]
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(104, 500, 8)] + EDGE_CASE_LABELS,
        "doc_id long, toxic int",
    )
    docs = corpus(
        spark,
        rows
        + make_edge_case_rows()
        + [(2000, generate_text(1, 20_000) + make_toxic_text(1))],
    )
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels, prior=0.125))
    assert sort_rows(filtered_df) == with_conflicting_columns(
        [row for row in rows if row[0] % 8] + make_edge_case_rows()
    )


def test_words_of_heavily_duplicated_toxic_document_are_not_selected_as_features(spark):
    duplicated_text = " ".join(f"rant{number}" for number in range(300))
    rows = [(doc_id, f"{duplicated_text} blorg edit{doc_id}") for doc_id in range(300)]
    rows += [
        (doc_id, generate_text(doc_id, 30) + "blorg" * (doc_id % 10 == 0))
        for doc_id in range(300, 900)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int("blorg" in text)) for doc_id, text in rows[::3]],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(corpus(spark, rows), labels)
    scores = dict(
        score_toxicity(
            corpus(spark, [(1, duplicated_text), (2, "You blorg.")]), model
        ).collect()
    )
    assert scores[1] < 0.5 < scores[2] and len(model.cues) < 20


def test_learns_rarest_toxic_words_in_large_vocabulary(spark):
    # Synthetic toxic words with five forms each. The last hundred occur eight times, and the others nine.
    toxic_words = [f"z{number:03d}blorg" for number in range(1000)]
    docs = corpus(
        spark,
        [
            (
                doc_id,
                f"{'kalo' if doc_id % 5 else toxic_words[doc_id // 5 % 1000]} {doc_id}",
            )
            for doc_id in range(44_500)
        ],
    )
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    filtered_df = drop_toxic(
        corpus(spark, list(enumerate([*toxic_words, "kalo"]))), model
    )
    assert [row.text for row in filtered_df.collect()] == ["kalo"] and len(
        model.cues
    ) == 5000


@pytest.mark.parametrize("collected", [True, False])
def test_uses_entire_large_corpus_as_unlabelled_set(spark, monkeypatch, collected):
    fit = partial(fit_non_negative, steps=8)
    monkeypatch.setattr(toxicity, "fit_non_negative", fit)
    if not collected:
        monkeypatch.setattr(toxicity, "_COLLECTED_NUMBERS", 0)
    docs = spark.range(250_000).selectExpr(
        "id AS doc_id", "if(id < 900, concat('blorg ', id), 'ka lo') AS text"
    )
    model = fit_toxicity(
        docs, spark.range(50).selectExpr("id AS doc_id", "1 AS toxic"), prior=0.0036
    )

    num_features = len(model.cues)
    positives = SparseExamples(
        *np.divmod(np.arange(50 * num_features), num_features), 50
    )
    unlabelled = SparseExamples(
        *np.divmod(np.arange(900 * num_features), num_features), 250_000
    )
    assert num_features and model.weights == pytest.approx(
        fit(positives, unlabelled, num_features, 0.0036), abs=1e-6
    )


def test_negative_risk_stays_near_zero_when_model_could_overfit():
    positives = SparseExamples(np.arange(50), np.arange(50), 50)
    unlabelled = SparseExamples(np.arange(200), 50 + np.arange(200), 200)
    weights = fit_non_negative(positives, unlabelled, 250, prior=0.4)
    assert (
        negative_risk(positives.log_odds(weights), unlabelled.log_odds(weights), 0.4)
        > -0.05
    )


def test_empty_labels_give_neutral_quality_and_near_zero_toxicity(spark):
    docs = corpus(spark, make_edge_case_rows())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {
        row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()
    } == {0.5}
    assert (
        max(
            row.score
            for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
        )
        < 0.001
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_is_high_for_both_classes(spark, data_root, query, label):
    # Toxic sample documents that were corrupted into low-quality text kept their label but lost most toxic words.
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    labels = labels.filter("toxic = 0 OR quality = 1") if label == "toxic" else labels
    held_out = (
        query(spark, f"{data_root}/sf0.1").filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy(label).agg(F.avg("predicted")).collect())
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.95


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.quality_scores, (2, 4)), (queries.toxicity_scores, (0, 5))],
)
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, query, fold):
    spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_columns = {
        name: F.when(is_in_fold(*fold), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    labels.withColumns(flipped_columns).write.parquet(f"{tmp_path}/labels.parquet")
    assert sort_rows(query(spark, str(tmp_path))) == sort_rows(
        query(spark, f"{data_root}/sf0.001")
    )
