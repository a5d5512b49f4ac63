"""Tests for ALS training, using a NumPy reference implementation and prediction error checks."""

import math
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.jobs.offline import (
    add_new_users,
    read_model,
    refit_model,
    refresh_offline_recs,
    retrain_after_events,
)
from matinee.operators.lists import unpack_lists
from matinee.operators.model import FactorModel, compute_prediction_error, split_ratings
from matinee.plans.model_sql import MOVIE_SIMILARITY, USER_TOP_RECS
from matinee.sources.store import Store
from matinee.tables import (
    MOVIE_FACTORS,
    RATINGS,
    SIMILAR_LISTS,
    USER_FACTORS,
    USER_LISTS,
)
from tests.awkward_site import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic ratings generated from three latent factors, with IDs that require 64 bits."""
    rng = np.random.default_rng(0)
    scores = 3 + rng.normal(size=(150, 3)) @ rng.normal(size=(3, 50)) / 2
    rows = [
        (uid * 2**33 - 2**38, mid * 2**32, float(score), 0)
        for (uid, mid), score in np.ndenumerate(scores)
        if rng.random() < 0.6
    ]
    return spark.createDataFrame(rows, RATINGS.schema)


def reference_half_step(rows: list[tuple], key_index: int, fixed_factors: dict) -> dict:
    """Solve regularised least squares separately for each user (``key_index=0``) or movie (``key_index=1``)."""
    factors = {}
    for key in {row[key_index] for row in rows}:
        key_rows = [row for row in rows if row[key_index] == key]
        inputs = np.array([fixed_factors[row[1 - key_index]] for row in key_rows])
        targets = np.array([row[2] for row in key_rows])
        factors[key] = np.linalg.solve(
            inputs.T @ inputs + 0.01 * len(key_rows) * np.eye(50), inputs.T @ targets
        )
    return factors


def reference_refit(
    ratings: list[tuple], movie_factors: dict[int, np.ndarray], iterations: int
) -> list[tuple]:
    """Run ALS and return the RMSE and loss after each iteration. Updates ``movie_factors`` in place."""
    rows = [row for row in ratings if row[2] is not None and row[1] in movie_factors]
    history = []
    for iteration in range(1, iterations + 1):
        user_factors = reference_half_step(rows, 0, movie_factors)
        movie_factors |= reference_half_step(rows, 1, user_factors)
        squared_error = sum(
            (score - user_factors[uid] @ movie_factors[mid]) ** 2
            for uid, mid, score, _ in rows
        )
        l2_penalty = sum(
            0.01
            * (
                user_factors[uid] @ user_factors[uid]
                + movie_factors[mid] @ movie_factors[mid]
            )
            for uid, mid, _, _ in rows
        )
        history.append(
            (
                iteration,
                len(rows),
                math.sqrt(squared_error / len(rows)),
                float(squared_error + l2_penalty),
            )
        )
    return history


def test_refit_never_increases_loss_and_saves_factors(spark, data_root, store):
    source = Store(spark, data_root / "sf0.001")
    history = collect_sorted_rows(refit_model(source, store))
    assert [row[0] for row in history] == [1, 2, 3, 4, 5]
    assert [row[3] for row in history] == sorted(
        (row[3] for row in history), reverse=True
    )
    saved_model_metrics = compute_prediction_error(
        source.read(RATINGS), read_model(store)
    ).first()
    assert saved_model_metrics.rmse == pytest.approx(history[-1][2], 1e-4)


def test_add_new_users_matches_least_squares_solution_and_is_idempotent(awkward, store):
    for _ in range(2):
        add_new_users(awkward, store)
    existing_users, movie_factors = (
        dict(collect_sorted_rows(factors_df)) for factors_df in read_model(awkward)
    )
    rows = [
        row
        for row in generate_edge_case_tables()[RATINGS]
        if row[2] is not None
        and row[1] in movie_factors
        and row[0] not in existing_users
    ]
    expected = existing_users | reference_half_step(rows, 0, movie_factors)
    actual = collect_sorted_rows(store.read(USER_FACTORS))
    assert [uid for uid, _ in actual] == sorted(expected) != sorted(existing_users)
    np.testing.assert_allclose(
        [vector for _, vector in actual],
        [expected[uid] for uid, _ in actual],
        atol=1e-6,
    )
    assert_rows_equal(store.read(USER_LISTS).select("uid"), {row[:1] for row in rows})


def test_prediction_error_excludes_unknown_movies_and_null_scores(spark):
    users_df = spark.createDataFrame([(1, [1.0])], USER_FACTORS.schema)
    movies_df = spark.createDataFrame([(1, [3.0]), (2, [4.0])], MOVIE_FACTORS.schema)
    ratings_df = spark.createDataFrame(
        [(1, 1, 4.0, 0), (1, 2, 2.0, 0), (1, 3, 5.0, 0), (1, 1, None, 0)],
        RATINGS.schema,
    )
    assert_rows_equal(
        compute_prediction_error(ratings_df, FactorModel(users_df, movies_df)),
        [(2, 2, math.sqrt(2.5))],
    )


def test_split_is_balanced_keeps_duplicate_keys_together_and_ignores_row_order(spark):
    ratings_df = spark.range(40_000).select(
        (F.col("id") % 20_000).alias("uid"), (F.col("id") % 4).alias("mid")
    )
    split_rows = collect_sorted_rows(split_ratings(ratings_df))
    assert split_rows == collect_sorted_rows(split_ratings(ratings_df.repartition(5)))
    assert split_rows != collect_sorted_rows(split_ratings(ratings_df, seed=1))
    assert len(set(split_rows)) == 20_000
    for mid in range(4):
        assert (
            abs(sum(row[1:] == (mid, "test") for row in set(split_rows)) - 1000)
            <= 3 * math.sqrt(5000) + 1
        )


def test_offline_recs_are_consistent_with_published_model(
    spark, data_root, store, tmp_path
):
    source = Store(spark, data_root / "sf0.001")
    refresh_offline_recs(source, store)
    ratings_df = source.read(RATINGS)
    assert (
        compute_prediction_error(ratings_df, read_model(store)).first().rmse
        < ratings_df.agg(F.stddev("score")).first()[0] / 2
    )
    for table in (USER_FACTORS, MOVIE_FACTORS):
        store.read(table).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    assert_matches_sql(unpack_lists(store.read(USER_LISTS)), USER_TOP_RECS, tmp_path)
    similar_df = unpack_lists(store.read(SIMILAR_LISTS), "other_mid", "sim")
    assert_matches_sql(similar_df.drop("rank"), MOVIE_SIMILARITY, tmp_path)


def test_retrained_model_fits_merged_ratings(spark, data_root, store):
    retrain_after_events(Store(spark, data_root / "sf0.001"), store)
    user_factors, movie_factors = (
        dict(collect_sorted_rows(factors_df)) for factors_df in read_model(store)
    )
    rows = [
        row for row in collect_sorted_rows(store.read(RATINGS)) if row[2] is not None
    ]
    residuals = [
        np.dot(user_factors[uid], movie_factors[mid]) - score
        for uid, mid, score, _ in rows
    ]
    assert np.sqrt(np.mean(np.square(residuals))) < np.std([row[2] for row in rows]) / 2
