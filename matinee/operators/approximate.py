"""Approximate nearest-neighbour search over dense vectors, for catalogues too large to score every pair.

Both searches may miss results, but every score they return is exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import MIN_SIMILARITY
from matinee.functions.vectors import SCORE_STEP, to_lists, to_matrix
from matinee.operators.cells import Cells
from matinee.operators.dense import (
    BLOCK_ROWS,
    USER_LIST_LENGTH,
    estimate_entry_count,
    is_nonzero,
    select_top_by_weight,
    filter_top_k_candidates,
    find_similar_by_hashing,
    find_similar_within_buckets,
    find_top_k_in_cells,
    top_movies,
)
from matinee.operators.joins import join_skewed
from matinee.operators.tiles import compute_block_count
from matinee.sources.scratch import materialize

# Number of vectors that a task holds in memory while comparing them under all hashes.
HASHED_BLOCK_ROWS = 2**17
# With more blocks than this, each has too few vectors per bucket for an efficient matrix product.
MAX_HASHED_BLOCKS = 32

_PROJECTION_BATCH_SIZE = 2**18
_MAX_TRACKED_HASHES = 8
_MIN_HASH_BITS = 3
_BISECTION_STEPS = 8


def choose_lsh_params(
    n_vectors: int, threshold: float, recall: float, bucket_rows: int
) -> tuple[int, int]:
    """Return the bits per hash and number of hashes needed to find a pair at ``threshold`` with probability ``recall``.

    A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002). The catalogue size only
    determines the cheapest way to reach that recall.
    """
    bits = math.ceil(math.log2(max(n_vectors / bucket_rows, 2**_MIN_HASH_BITS)))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - collision_probability))


def similar_lists_approx(
    movies: DataFrame,
    threshold: float = MIN_SIMILARITY,
    rounded: bool = True,
    recall: float = 0.95,
    bucket_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``dense.similar_lists`` by comparing only vectors in the same locality-sensitive hash (LSH) bucket.

    Each pair is found with probability at least ``recall`` regardless of the data, and closer pairs with higher
    probability. At the default threshold the number of comparisons grows as n^1.5.

    Materialised blocks of vectors are compared under all hashes at once. If there would be too many blocks for each
    to hold much of a bucket, the vectors are instead shuffled by bucket, once per hash. Both strategies find the
    same pairs.
    """
    movies = movies.filter(is_nonzero("features"))
    n_movies = movies.count()
    bits, hashes = choose_lsh_params(n_movies, threshold, recall, bucket_rows)
    hash_fn = partial(_compute_lsh_buckets, bits=bits, hashes=hashes, seed=seed)
    estimated_entries = estimate_entry_count(movies, n_movies, threshold)
    n_cores = movies.sparkSession.sparkContext.defaultParallelism
    n_blocks = compute_block_count(
        n_movies, HASHED_BLOCK_ROWS, min(n_cores, MAX_HASHED_BLOCKS)
    )
    if n_blocks <= MAX_HASHED_BLOCKS:
        return find_similar_by_hashing(
            movies, hash_fn, n_blocks, threshold, rounded, estimated_entries
        )

    @F.arrow_udf("array<bigint>")
    def assign_buckets(features: pa.Array) -> pa.Array:
        return to_lists(
            hash_fn(features).T.astype(np.int64) * hashes + np.arange(hashes)
        )

    # A pair exactly at the threshold collides under -ln(1 - recall) hashes on average.
    estimated_entries *= -math.log(1 - recall)
    hashed = materialize(movies.withColumn("buckets", assign_buckets("features")))
    # Identical vectors share every bucket. Tracking the first few lets later buckets skip them at a fixed cost per row.
    earlier_buckets = F.slice(
        "buckets", 1, F.least("position", F.lit(_MAX_TRACKED_HASHES))
    ).alias("earlier")
    bucketed = hashed.select("*", F.posexplode("buckets").alias("position", "bucket"))
    bucketed = bucketed.select("mid", "features", "bucket", earlier_buckets)
    block_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / (4 * bucket_rows)).alias("blocks")
    )
    bucketed = join_skewed(
        bucketed, block_counts.filter(F.col("blocks") > 1), "bucket", "left"
    ).fillna({"blocks": 1})
    # Scale the bucket count down, since a bucket is far less work than a tile of full blocks.
    return find_similar_within_buckets(
        bucketed,
        (hashes << bits) * bucket_rows // BLOCK_ROWS,
        threshold,
        rounded,
        estimated_entries,
    )


def top_movies_approx(
    users: DataFrame,
    movies: DataFrame,
    k: int = USER_LIST_LENGTH,
    recall: float = 0.97,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``dense.top_movies`` at roughly the given ``recall`` by scoring only a subset of the movies.

    Movies are clustered into cells. A cell's centroid and spread give an estimate of a user's score distribution in
    it, and therefore of how many of their top ``k`` it contains. For each user, the most promising cells are probed
    until the expected recall reaches ``recall``. This takes few cells if the movies cluster well, and many otherwise.
    """
    movies = materialize(filter_top_k_candidates(movies, k))
    if not (n_movies := movies.count()):
        return top_movies(users, movies, k)
    cells = Cells(movies, n_movies, block_rows, seed)
    centroids = cells.centres
    sizes = cells.sizes
    spreads = cells.spreads
    covariance = _compute_within_cell_covariance(cells)

    def select_cells_to_probe(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        means = vectors @ centroids.T
        projected_std = np.sqrt(
            np.abs(((vectors @ covariance) * vectors).sum(axis=1, keepdims=True))
        )
        fractions = _estimate_top_k_fractions(
            means, projected_std * spreads + SCORE_STEP, sizes, k
        )
        return select_top_by_weight(
            fractions, fractions * sizes, recall * (fractions @ sizes)[:, None]
        )

    return find_top_k_in_cells(users, cells, select_cells_to_probe, k)


def _compute_lsh_buckets(
    features: pa.Array, bits: int, hashes: int, seed: int
) -> np.ndarray:
    """Return bucket ids indexed by hash and vector. Each id encodes the signs of ``bits`` random projections."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (len(features[0]), hashes * bits)
    )
    buckets = np.empty((hashes, len(features)), np.min_scalar_type(2**bits - 1))
    bit_weights = (2 ** np.arange(bits)).astype(buckets.dtype)
    batch_rows = math.ceil(_PROJECTION_BATCH_SIZE / (hashes * bits))
    for start in range(0, len(features), batch_rows):
        sign_bits = to_matrix(features.slice(start, batch_rows)) @ hyperplanes > 0
        buckets[:, start : start + batch_rows] = (
            sign_bits.reshape(-1, hashes, bits) @ bit_weights
        ).T
    return buckets


def _compute_within_cell_covariance(cells: Cells) -> np.ndarray:
    """Compute the pooled covariance of the movies around their cell centroids, normalised to unit trace."""
    centroids = cells.centres
    n_dims = centroids.shape[1]

    def compute_scatter_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals = (
                to_matrix(batch["features"]) - centroids[batch["cell"].to_numpy()]
            )
            yield pa.record_batch(
                {
                    "place": np.arange(n_dims**2),
                    "product": (residuals.T @ residuals).ravel(),
                }
            )

    sums = (
        cells.movies.mapInArrow(
            compute_scatter_matrices, "place bigint, product double"
        )
        .groupBy("place")
        .sum("product")
    )
    scatter_matrix = (
        sums.toArrow().sort_by("place").column(1).to_numpy().reshape(n_dims, n_dims)
    )
    return scatter_matrix / (scatter_matrix.trace() or 1)


def _estimate_top_k_fractions(
    means: np.ndarray, std_devs: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Estimate, per user and cell, the fraction of movies above the user's expected top-``k`` score cutoff.

    Scores are modelled as logistic. This overestimates their tails, so it errs towards probing more cells.
    """

    def estimate_fractions_above(cutoffs: np.ndarray) -> np.ndarray:
        return 1 / (
            1 + np.exp(np.float32(np.clip(1.7 * (cutoffs - means) / std_devs, -30, 30)))
        )

    low = (means - 4 * std_devs).min(axis=1, keepdims=True)
    high = (means + 8 * std_devs).max(axis=1, keepdims=True)
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        has_at_least_k = (estimate_fractions_above(midpoint) @ sizes >= k)[:, None]
        low = np.where(has_at_least_k, midpoint, low)
        high = np.where(has_at_least_k, high, midpoint)
    return estimate_fractions_above(low)
