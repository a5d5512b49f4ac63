"""K-means clustering of movie vectors, used to prune the search space.

For a query vector, no movie in a *cell* (cluster) can score higher than the cell's centre plus the cell's radius times
the query's norm. Nearby cells are stored together in *shards*, which are scanned by blocks of query vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import SCORE_STEP, to_matrix
from matinee.operators.joins import join_skewed, repartition_across_cores
from matinee.operators.tiles import (
    Block,
    compute_block_count,
    columns_of,
    group_values_by_key,
    assign_block,
    pack_blocks,
    sweep_shards,
    compute_sweep_count,
)
from matinee.session import parallelism
from matinee.sources.scratch import materialize

CellSelector = Callable[[pa.RecordBatch], np.ndarray]
"""Maps a batch of rows with ``features`` to a boolean mask of the cells to probe for each row."""

CellMatches = Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
"""One tuple per cell: the indices of the block rows that probe it, and the ids and vectors of its movies."""

# The centres are sent to every task. This limit allows for about 10^11 movies with 50 factors.
MAX_CENTRE_BYTES = 256 * 2**20
_SCORE_BATCH_SIZE = 2**18
_K_MEANS_ITERATIONS = 4
# Results per user that fit in a full block. Blocks are made smaller for longer lists.
_RESULTS_PER_ROW = 20


def count_user_blocks(users: DataFrame, block_rows: int, results_per_user: int) -> int:
    """Return the number of blocks needed for a task to hold its users and ``results_per_user`` results for each."""
    users_per_block = math.ceil(
        block_rows * _RESULTS_PER_ROW / max(results_per_user, _RESULTS_PER_ROW)
    )
    return compute_block_count(
        users.count(), users_per_block, parallelism(users.sparkSession)
    )


def _slices(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    slice_size = math.ceil(_SCORE_BATCH_SIZE / n_cells)
    return (
        batch.slice(start, slice_size)
        for batch in batches
        for start in range(0, len(batch), slice_size)
    )


def _assign_to_centres(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each non-empty batch with its vectors and the index of each vector's nearest centre."""
    half_squared_norms = (centres**2).sum(axis=1) / 2
    for batch in filter(len, batches):
        vectors = to_matrix(batch["features"])
        chunks = np.array_split(
            vectors, math.ceil(len(batch) * len(centres) / _SCORE_BATCH_SIZE)
        )
        yield batch, vectors, np.concatenate(
            [
                np.argmax(chunk @ centres.T - half_squared_norms, axis=1)
                for chunk in chunks
            ]
        )


def _update_centres(movies: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, moving each centre to the mean of its assigned movies, if it has any."""
    shape = len(centres), centres.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for _, vectors, cell_ids in _assign_to_centres(batches, centres):
            np.add.at(
                sums, cell_ids, np.column_stack([vectors, np.ones(len(cell_ids))])
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    totals = (
        movies.select("features")
        .mapInArrow(compute_partial_sums, "place bigint, part double")
        .groupBy("place")
        .sum("part")
    )
    sums = np.bincount(
        *(column.to_numpy() for column in totals.toArrow().columns), math.prod(shape)
    ).reshape(shape)
    return np.divide(
        sums[:, :-1], sums[:, -1:], out=centres.copy(), where=sums[:, -1:] > 0
    )


def _fit_centres(movies: DataFrame, n_movies: int, seed: int) -> np.ndarray:
    """Fit the k-means centres, using Spark ML for initialisation only.

    Spark ML's iterations compute distances pair by pair, which is far slower than a matrix product.
    """
    n_cells = math.ceil(2 * math.sqrt(n_movies))
    if n_cells * len(movies.first().features) * 8 > MAX_CENTRE_BYTES:
        raise ValueError(
            f"The {n_cells} centres of {n_movies} movies are too large to send to every task."
        )
    k_means = KMeans(k=n_cells, initMode="random", maxIter=0, seed=seed)
    model = k_means.fit(
        repartition_across_cores(movies, "mid").select(
            array_to_vector("features").alias("features")
        )
    )
    centres = np.array(model.clusterCenters())
    for _ in range(_K_MEANS_ITERATIONS):
        centres = _update_centres(movies, centres)
    return centres


def _group_centres(centres: np.ndarray, n_groups: int) -> np.ndarray:
    """Partition the centres into groups of nearby ones by recursive bisection along the principal axis."""
    if n_groups == 1:
        return np.zeros(len(centres), np.int64)
    centred = centres - centres.mean(axis=0)
    order = np.argsort(
        centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    )
    low, high = np.split(order, [len(order) * (n_groups // 2) // n_groups])
    groups = np.empty(len(centres), np.int64)
    groups[low] = _group_centres(centres[low], n_groups // 2)
    groups[high] = n_groups // 2 + _group_centres(
        centres[high], n_groups - n_groups // 2
    )
    return groups


class Cells:
    """A k-means cell index over ``n_movies`` materialized ``(mid, features)`` rows. The input must not be empty."""

    def __init__(
        self, movies: DataFrame, n_movies: int, block_rows: int, seed: int = 0
    ):
        self._block_rows = block_rows
        self.centres = centres = _fit_centres(movies, n_movies, seed)
        self.shard_of = cell_to_shard = _group_centres(
            centres, min(math.ceil(n_movies / block_rows), len(centres))
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, vectors, cell_ids in _assign_to_centres(batches, centres):
                distance = np.linalg.norm(vectors - centres[cell_ids], axis=1)
                assignments = {
                    "cell": cell_ids,
                    "shard": cell_to_shard[cell_ids],
                    "distance": distance,
                }
                yield pa.record_batch(
                    {"mid": batch["mid"], "features": batch["features"]} | assignments
                )

        movies = movies.select("mid", "features")
        schema = f"{movies.schema.toDDL()}, cell bigint, shard bigint, distance double"
        self.movies = materialize(movies.mapInArrow(assign_cells, schema))
        distance = F.col("distance")
        cell_stats = (
            self.movies.groupBy("cell")
            .agg(F.count("*"), F.max(distance), F.sqrt(F.avg(distance**2)))
            .toArrow()
        )
        cell_ids, *stat_columns = (column.to_numpy() for column in cell_stats.columns)
        self.sizes, self.radii, self.spreads = (
            np.bincount(cell_ids, values, len(centres)) for values in stat_columns
        )

        split_counts = self.movies.groupBy("shard").agg(
            F.ceil(F.count("*") / (2 * block_rows)).alias("parts")
        )
        with_split_counts = join_skewed(
            self.movies.drop("distance"), split_counts, "shard"
        )
        self._n_shards = int(
            np.ceil(np.bincount(cell_to_shard, self.sizes) / (2 * block_rows)).sum()
        )
        shard_id = assign_block("mid", "parts") * (
            int(cell_to_shard.max()) + 1
        ) + F.col("shard")
        self._shards = materialize(
            pack_blocks(with_split_counts, shard_id, self._n_shards)
        )

    def reaching_floor(self) -> CellSelector:
        """Return a selector for every cell that may contain a movie whose rounded score reaches a row's ``floor``."""
        centres, radii = self.centres, self.radii

        def select_cells(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["features"])
            upper_bounds = (
                vectors @ centres.T
                + np.linalg.norm(vectors, axis=1, keepdims=True) * radii
            )
            return (
                upper_bounds + 1e-12 * np.abs(upper_bounds)
                >= batch["floor"].to_numpy()[:, None] - SCORE_STEP
            )

        return select_cells

    def visits(self, users: DataFrame, selector: CellSelector) -> DataFrame:
        """Return ``(uid, features, shard, cells)``: one row per user and shard that has cells to probe for that user.

        This shows how much ``selector`` prunes. ``score`` stores the same selection as one bit per user and cell.
        """
        cells_by_shard = np.argsort(self.shard_of)
        shard_ids = self.shard_of[cells_by_shard]

        def list_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches, len(shard_ids)):
                row, column = np.nonzero(selector(batch)[:, cells_by_shard])
                offsets = np.flatnonzero(
                    np.diff(row * len(shard_ids) + shard_ids[column], prepend=-1)
                )
                cells = pa.ListArray.from_arrays(
                    np.int32([*offsets, len(row)]),
                    cells_by_shard[column].astype(np.int32),
                )
                user_columns = {
                    name: batch[name].take(row[offsets]) for name in ("uid", "features")
                }
                yield pa.record_batch(
                    user_columns | {"shard": shard_ids[column[offsets]], "cells": cells}
                )

        schema = f"{users.select('uid', 'features').schema.toDDL()}, shard bigint, cells array<int>"
        return repartition_across_cores(users, "uid").mapInArrow(list_probes, schema)

    def score(
        self,
        users: DataFrame,
        selector: CellSelector,
        kernel: Callable[[Block, CellMatches], Iterator[pa.RecordBatch]],
        schema: str,
        results_per_user: int | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on each block of users and the cells selected for them.

        If the kernel emits at most ``results_per_user`` rows per ``uid``, pass that limit to repartition the output by
        ``uid`` into partitions of bounded size.
        """
        n_cells = len(self.centres)

        def add_cell_bitmask(table: pa.Table) -> Block:
            bitmask = np.vstack(
                [
                    np.packbits(selector(batch), axis=1)
                    for batch in _slices(table.to_batches(), n_cells)
                ]
            )
            return columns_of(table) | {"chosen": pa.array(bitmask.T.ravel())}

        def iter_cell_matches(block: Block, shards: Iterator[Block]) -> CellMatches:
            bitmask = block["chosen"].to_numpy().reshape(-1, len(block["uid"]))
            for shard in shards:
                mids = shard["mid"].to_numpy()
                vectors = to_matrix(shard["features"])
                for cell, movie_rows in group_values_by_key(
                    shard["cell"].to_numpy(), np.arange(len(mids))
                ).items():
                    if len(
                        user_rows := np.flatnonzero(
                            bitmask[cell // 8] & (128 >> cell % 8) > 0
                        )
                    ):
                        yield user_rows, mids[movie_rows], vectors[movie_rows]

        def score_sweep(
            block: Block, shards: Iterator[Block]
        ) -> Iterator[pa.RecordBatch]:
            return kernel(block, iter_cell_matches(block, shards))

        users = materialize(users)
        n_blocks = count_user_blocks(users, self._block_rows, results_per_user or 0)
        blocks = pack_blocks(
            users, assign_block("uid", n_blocks), n_blocks, add_cell_bitmask
        )
        results = sweep_shards(
            blocks, n_blocks, self._shards, self._n_shards, score_sweep, schema
        )
        return (
            results
            if results_per_user is None
            else results.repartition(
                n_blocks * compute_sweep_count(self._n_shards), "uid"
            )
        )
