"""Tests for nearest-neighbour search over dense vectors against brute-force results."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from matinee.operators import approximate, dense, tiles
from matinee.operators.approximate import (
    choose_lsh_params,
    similar_lists_approx,
    top_movies_approx,
)
from matinee.operators.cells import Cells
from matinee.operators.dense import (
    find_closest_movies,
    similar_lists,
    top_movies,
    add_score_lower_bounds,
)
from matinee.operators.joins import repartition_across_cores
from matinee.operators.lists import unpack_lists
from matinee.plans.model_sql import MOVIE_SIMILARITY, USER_TOP_RECS
from matinee.sources.store import Store
from matinee.tables import MOVIE_FACTORS, USER_FACTORS
from tests.awkward_site import write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    measure_shuffle_bytes,
    collect_stage_metrics,
)


def make_random_factor_store(
    spark, data_dir, n_users: int, n_movies: int, n_factors: int
) -> Store:
    rng = np.random.default_rng(0)
    row_counts = {USER_FACTORS: n_users, MOVIE_FACTORS: n_movies}
    tables = {
        table: list(enumerate(rng.standard_normal((n, n_factors)).tolist()))
        for table, n in row_counts.items()
    }
    return Store(spark, write_tables(data_dir, tables))


def explode_similarity_pairs(lists_df):
    return unpack_lists(lists_df, "other_mid", "sim")


def test_similarity_threshold_is_exclusive_and_zero_vectors_have_no_pairs(spark):
    vectors = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [4.0, 3.0]), (4, [0.0, 0.0])]
    pairs_df = explode_similarity_pairs(
        similar_lists(spark.createDataFrame(vectors, MOVIE_FACTORS.schema))
    )
    assert_rows_equal(
        pairs_df, [(1, 3, 0.8, 1), (2, 3, 0.96, 1), (3, 2, 0.96, 1), (3, 1, 0.8, 2)]
    )


def test_similar_lists_match_sql_with_small_tiles_and_strips(awkward, monkeypatch):
    monkeypatch.setattr(dense, "_STRIP_SCORES", 40)
    monkeypatch.setattr(dense, "MAX_ROW_ENTRIES", 7)
    ranked_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid) AS rank FROM ({MOVIE_SIMILARITY})
    """
    assert_matches_sql(
        explode_similarity_pairs(
            similar_lists(awkward.read(MOVIE_FACTORS), block_rows=16)
        ),
        ranked_sql,
        awkward.root,
    )


def test_top_movies_match_sql_with_small_tiles_and_strips(awkward, monkeypatch):
    monkeypatch.setattr(dense, "_STRIP_SCORES", 10)
    recs_df = top_movies(
        awkward.read(USER_FACTORS), awkward.read(MOVIE_FACTORS), block_rows=6
    )
    assert_matches_sql(recs_df, USER_TOP_RECS, awkward.root)


def test_lsh_candidate_fraction_decreases_with_input_size():
    candidate_fractions = [
        n_hashes / 2**n_bits
        for n_bits, n_hashes in (
            choose_lsh_params(10**e, 0.6, 0.95, 1024) for e in (3, 6, 8, 10)
        )
    ]
    assert candidate_fractions[0] < 1
    assert all(
        current < previous / 3
        for previous, current in zip(candidate_fractions, candidate_fractions[1:])
    )


def test_lsh_does_not_shuffle_vectors_once_per_hash(spark, tmp_path):
    movies_df = make_random_factor_store(spark, tmp_path, 1, 1500, 50).read(
        MOVIE_FACTORS
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: similar_lists_approx(movies_df, bucket_rows=8).collect()
    )
    assert 0 < shuffle_bytes < 5 * 4 * 1500 * 50


def test_lsh_finds_same_pairs_with_stored_blocks_and_shuffled_buckets(
    spark, tmp_path, monkeypatch
):
    movies_df = make_random_factor_store(spark, tmp_path, 1, 600, 8).read(MOVIE_FACTORS)

    def find_pairs(n_blocks: int) -> list[tuple]:
        monkeypatch.setattr(approximate, "HASHED_BLOCK_ROWS", 600 // n_blocks)
        return collect_sorted_rows(
            explode_similarity_pairs(similar_lists_approx(movies_df, bucket_rows=32))
        )

    assert (
        find_pairs(4)
        == find_pairs(5)
        == find_pairs(approximate.MAX_HASHED_BLOCKS + 1)
        != []
    )


def test_closest_movies_match_top_k_of_full_similarity_lists(awkward):
    top_k_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid) AS rank
        FROM ({MOVIE_SIMILARITY}) QUALIFY rank <= 6
    """
    assert_matches_sql(
        find_closest_movies(awkward.read(MOVIE_FACTORS), 6), top_k_sql, awkward.root
    )


def test_score_bounds_prune_most_tiles_of_clustered_vectors_without_losing_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(16, 50))
    users, movies = (
        centroids[np.arange(n) % 16] + rng.normal(0, 0.1, (n, 50)) for n in (200, 1600)
    )
    tables = {
        USER_FACTORS: list(enumerate(users.tolist())),
        MOVIE_FACTORS: list(enumerate(movies.tolist())),
    }
    store = Store(spark, write_tables(tmp_path, tables))
    users, movies = map(store.read, tables)
    assert_matches_sql(
        top_movies(users, movies, block_rows=100), USER_TOP_RECS, store.root
    )
    assert_matches_sql(
        explode_similarity_pairs(similar_lists(movies, block_rows=100)).drop("rank"),
        MOVIE_SIMILARITY,
        store.root,
    )

    cells = Cells(movies, 1600, block_rows=100)
    assert len(set(cells.shard_of)) == 16
    assert (
        cells.visits(
            add_score_lower_bounds(users, cells, 20), cells.reaching_floor()
        ).count()
        < 200 * 16 / 3
    )


def test_top_movies_does_not_shuffle_vectors_once_per_shard(spark, tmp_path):
    users, movies = (
        np.random.default_rng(n).standard_normal((n, 50)) for n in (600, 1500)
    )
    tables = {
        USER_FACTORS: list(enumerate(users.tolist())),
        MOVIE_FACTORS: list(enumerate(movies.tolist())),
    }
    store = Store(spark, write_tables(tmp_path, tables))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: top_movies(*map(store.read, tables), block_rows=60).collect()
    )
    assert 0 < shuffle_bytes < 10 * 4 * (users.size + movies.size)


def test_multi_pass_search_distinguishes_scores_beyond_float32_precision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "SHARDS_PER_SWEEP", 2)
    rng = np.random.default_rng(0)
    users = rng.uniform(1, 2, (20, 50))
    movies = 8 + rng.integers(0, 4, (400, 50)) * 2.0**-20
    tables = {
        USER_FACTORS: list(enumerate(users.tolist())),
        MOVIE_FACTORS: list(enumerate(movies.tolist())),
    }
    store = Store(spark, write_tables(tmp_path, tables))
    assert_matches_sql(
        top_movies(*map(store.read, tables), block_rows=50), USER_TOP_RECS, store.root
    )


def compute_recall(approx_rows: list[tuple], exact_rows: list[tuple]) -> float:
    """Return recall, counting a row as a hit if it scores at least the minimum of that user's exact top-k."""
    min_score_by_user = {}
    for uid, _, score, _ in exact_rows:
        min_score_by_user[uid] = min(score, min_score_by_user.get(uid, score))
    return sum(
        score >= min_score_by_user[uid] for uid, _, score, _ in approx_rows
    ) / len(exact_rows)


def test_adaptive_probing_has_exact_scores_and_high_recall_on_unclustered_vectors(
    spark,
):
    users, movies = (
        np.random.default_rng(n).standard_normal((n, 16)).astype(np.float32)
        for n in (700, 900)
    )
    factor_dfs = [
        spark.createDataFrame(list(enumerate(matrix.tolist())), table.schema)
        for matrix, table in [(users, USER_FACTORS), (movies, MOVIE_FACTORS)]
    ]
    approx_rows = collect_sorted_rows(top_movies_approx(*factor_dfs, block_rows=100))
    exact_scores = users.astype(np.float64) @ movies.astype(np.float64).T
    assert all(
        abs(score - exact_scores[uid, mid]) < 6e-7 for uid, mid, score, _ in approx_rows
    )
    assert len({row[:2] for row in approx_rows}) == len(approx_rows)
    assert (
        compute_recall(approx_rows, collect_sorted_rows(top_movies(*factor_dfs))) >= 0.9
    )


@pytest.mark.parametrize("search", [top_movies, top_movies_approx])
def test_each_partition_ranks_about_one_block_of_users(spark, tmp_path, search):
    store = make_random_factor_store(spark, tmp_path, 1000, 200, 4)
    recs_df = search(
        store.read(USER_FACTORS), store.read(MOVIE_FACTORS), block_rows=100
    )
    partition_ids = (
        recs_df.select(F.spark_partition_id()).toArrow().column(0).to_numpy()
    )
    assert np.bincount(partition_ids).max() < 2 * 100 * 20


def test_cell_centroids_match_spark_ml_kmeans_without_running_its_pairwise_stages(
    spark, tmp_path
):
    movies_df = make_random_factor_store(spark, tmp_path, 1, 400, 8).read(MOVIE_FACTORS)
    captured_cells = []
    stages = collect_stage_metrics(
        spark, lambda: captured_cells.append(Cells(movies_df, 400, block_rows=100))
    )
    vectors_df = repartition_across_cores(movies_df, "mid").select(
        array_to_vector("features").alias("features")
    )
    expected = (
        KMeans(k=40, initMode="random", maxIter=4, seed=0)
        .fit(vectors_df)
        .clusterCenters()
    )
    np.testing.assert_allclose(captured_cells[0].centres, expected, atol=1e-12)
    assert not any(
        stage.name().startswith("collectAsMap at KMeans") for stage in stages
    )


def test_similar_lists_merge_keeps_partition_size_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dense, "MERGED_ENTRIES", 1500)
    store = make_random_factor_store(spark, tmp_path, 1, 300, 3)
    pairs_df = explode_similarity_pairs(similar_lists(store.read(MOVIE_FACTORS))).drop(
        "rank"
    )
    assert_matches_sql(pairs_df, MOVIE_SIMILARITY, store.root)
    assert (
        np.bincount(
            pairs_df.select(F.spark_partition_id()).toArrow().column(0).to_numpy()
        ).max()
        < 2 * 1500
    )


def test_larger_k_reduces_users_per_partition(spark, tmp_path):
    store = make_random_factor_store(spark, tmp_path, 600, 300, 4)
    recs_df = top_movies(
        store.read(USER_FACTORS), store.read(MOVIE_FACTORS), k=100, block_rows=300
    )
    partition_sizes = np.bincount(
        recs_df.select(F.spark_partition_id()).toArrow().column(0).to_numpy()
    )
    assert partition_sizes.sum() == 600 * 100
    assert partition_sizes.max() < 2 * 300 * 20


def test_long_similar_lists_are_complete_without_shuffling_entries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dense, "MERGED_ENTRIES", 100_000)
    store = make_random_factor_store(spark, tmp_path, 1, 1500, 3)
    output_path = str(tmp_path / "lists")
    movies_df = store.read(MOVIE_FACTORS)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: similar_lists(movies_df, block_rows=400).write.parquet(output_path),
    )
    ranked_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid) AS rank FROM ({MOVIE_SIMILARITY})
    """
    assert (
        0
        < shuffle_bytes
        < assert_matches_sql(
            explode_similarity_pairs(spark.read.parquet(output_path)),
            ranked_sql,
            store.root,
        )
    )
