"""Exact nearest-neighbour search over dense vectors.

Pairs are scored in ``tiles`` using matrix products. A catalogue larger than one block is first clustered into
``cells``, and each vector is scored only against the cells that could contain a result for it. This pruning is
lossless, but its benefit depends on how well the vectors cluster; the variants in ``approximate`` also skip unlikely
matches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.scores import MIN_SIMILARITY
from matinee.functions.vectors import (
    SCORE_STEP,
    from_bytes,
    round_scores,
    to_binary_array,
    to_lists,
    to_matrix,
)
from matinee.operators.cells import Cells, CellSelector, CellMatches, count_user_blocks
from matinee.operators.lists import MAX_ROW_ENTRIES
from matinee.operators.ranking import order_by_score_desc, top_k
from matinee.operators.tiles import (
    Block,
    compute_block_count,
    group_by_tile,
    columns_of,
    explode_blocks,
    assign_block,
    pack_blocks,
    score_tiles,
    sweep_shards,
    compute_sweep_count,
)
from matinee.session import parallelism
from matinee.sources.scratch import eager_shuffle_cleanup, materialize
from matinee.tables import SIMILAR_LISTS

HashFunction = Callable[[pa.Array], np.ndarray]
"""Maps a column of vectors to a matrix of bucket ids, with one row per hash."""

USER_LIST_LENGTH = 20
BLOCK_ROWS = 16_384
# Approximate number of similarity list entries sorted per task.
MERGED_ENTRIES = 4_000_000
# Above this average list length, each pair is scored twice to avoid shuffling pairs.
LONG_LIST_THRESHOLD = 256

# Tiles are multiplied in strips of about this many scores to bound task memory.
_STRIP_SCORES = 2**21
# The upper-bound prefilter uses strips this many times smaller, so that they fit in the CPU cache.
_GLANCES_PER_STRIP = 16
# Approximate batch size for scoring pairs that share a bucket.
_PAIR_BATCH_SIZE = 2**15
# A user's score lower bound is computed from cells holding this multiple of the requested number of movies.
_PROBED_LISTS = 10
# Number of movies sampled to estimate the total entry count. It only affects the number of tasks.
_ESTIMATE_SAMPLE_SIZE = 1024
_MAX_MERGE_TASKS = 1_000_000
_SCORES_SCHEMA = "uid bigint, mid bigint, score double"
_PARTIAL_LISTS_SCHEMA = "mid bigint, entries binary"
_ENTRY_DTYPE = np.dtype([("mid", np.int64), ("cosine", np.float64)])


def similar_lists(
    movies: DataFrame,
    threshold: float = MIN_SIMILARITY,
    rounded: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build each movie's similarity list: all other movies whose rounded cosine with it is above ``threshold``.

    Lists are returned in their storage format and sorted by rounded cosine. ``rounded`` controls whether they hold the
    rounded or the full-precision value. Zero vectors are excluded.
    """
    movies = movies.filter(is_nonzero("features"))
    n_movies = movies.count()
    entries = estimate_entry_count(movies, n_movies, threshold)
    if n_movies <= block_rows:
        n_blocks = compute_block_count(
            n_movies,
            block_rows,
            math.ceil(2 * math.sqrt(parallelism(movies.sparkSession))),
        )
        single_bucket = {
            "bucket": F.lit(0),
            "blocks": F.lit(n_blocks),
            "earlier": F.array().cast("array<bigint>"),
        }
        return find_similar_within_buckets(
            movies.withColumns(single_bucket), n_blocks, threshold, rounded, entries
        )
    n_shards = compute_block_count(n_movies, block_rows)
    if (
        LONG_LIST_THRESHOLD * n_movies < entries < n_movies**2
        and compute_sweep_count(n_shards) == 1
    ):
        return _build_long_lists(movies, n_shards, threshold, rounded, entries)
    cells = Cells(materialize(_normalise_features(movies)), n_movies, block_rows)
    floor_selector = cells.reaching_floor()
    cell_ids = np.arange(len(cells.centres))

    def select_cells(batch: pa.RecordBatch) -> np.ndarray:
        return floor_selector(batch) & (cell_ids >= batch["cell"].to_numpy()[:, None])

    queries = cells.movies.withColumnRenamed("mid", "uid").withColumn(
        "floor", F.lit(float(threshold))
    )
    partial_lists = cells.score(
        queries,
        select_cells,
        partial(_compute_cell_partial_lists, threshold=threshold),
        _PARTIAL_LISTS_SCHEMA,
    )
    return _merge_partial_lists(partial_lists, rounded, entries)


def estimate_entry_count(movies: DataFrame, n_movies: int, threshold: float) -> float:
    """Estimate the ``similar_lists`` entry count for ``n_movies`` non-zero vectors. Small inputs get an upper bound."""
    if n_movies**2 <= MERGED_ENTRIES * parallelism(movies.sparkSession):
        return n_movies**2
    _, vectors = _extract_unit_vectors(
        movies.orderBy(F.xxhash64("mid")).limit(_ESTIMATE_SAMPLE_SIZE).toArrow()
    )
    return 2 * np.triu(vectors @ vectors.T > threshold, 1).mean() * n_movies**2


def count_merge_tasks(spark: SparkSession, entries: float) -> int:
    """Return the number of tasks to use for sorting the given number of list entries."""
    return max(
        parallelism(spark), min(math.ceil(entries / MERGED_ENTRIES), _MAX_MERGE_TASKS)
    )


def find_closest_movies(
    movies: DataFrame, k: int, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``(mid, other_mid, sim, rank)``: the top ``k`` entries of ``similar_lists``, without building the rest."""
    normalised = materialize(_normalise_features(movies.filter(is_nonzero("features"))))
    neighbours = top_movies(
        normalised.withColumnRenamed("mid", "uid"), normalised, k + 1
    ).toDF("mid", "other_mid", "sim", "rank")
    return top_k(
        neighbours.filter(
            (F.col("mid") != F.col("other_mid")) & (F.col("sim") > threshold)
        ),
        ["mid"],
        ["rank"],
        k,
    )


def top_movies(
    users: DataFrame,
    movies: DataFrame,
    k: int = USER_LIST_LENGTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(uid, mid, score, rank)``: each user's ``k`` highest rounded dot products above 0."""
    if movies.filter(is_nonzero("features")).count() > block_rows:
        with eager_shuffle_cleanup(movies.sparkSession):
            movies = materialize(filter_top_k_candidates(movies, k))
            cells = Cells(movies, movies.count(), block_rows)
            return find_top_k_in_cells(
                add_score_lower_bounds(users, cells, k),
                cells,
                cells.reaching_floor(),
                k,
            )
    n_blocks = count_user_blocks(users, block_rows, k)
    block_counts = {"left_blocks": F.lit(n_blocks), "right_blocks": F.lit(1)}
    sides = (
        side.withColumns(block_counts)
        for side in (users, filter_top_k_candidates(movies, k))
    )
    tile_top_k = score_tiles(
        *sides,
        ("uid", "mid"),
        partial(_score_tile_top_k, k=k),
        _SCORES_SCHEMA,
        n_blocks,
    )
    return top_k(
        tile_top_k.repartition(n_blocks, "uid"), ["uid"], order_by_score_desc(), k
    )


def add_score_lower_bounds(users: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Add ``floor``, a lower bound on each user's top ``k`` scores: the k-th score in their highest-scoring cells."""
    centres, sizes = cells.centres, cells.sizes

    def select_top_cells(batch: pa.RecordBatch) -> np.ndarray:
        return select_top_by_weight(
            to_matrix(batch["features"]) @ centres.T, sizes, _PROBED_LISTS * k
        )

    lower_bounds = (
        find_top_k_in_cells(users, cells, select_top_cells, k)
        .filter(F.col("rank") == k)
        .select("uid", "score")
    )
    return users.join(lower_bounds, "uid", "left").select(
        "uid", "features", F.zeroifnull("score").alias("floor")
    )


def select_top_by_weight(
    scores: np.ndarray, weights: np.ndarray, target_weight: float | np.ndarray
) -> np.ndarray:
    """Return a mask that selects each row's highest scores until their cumulative weight reaches ``target_weight``."""
    order = np.argsort(-scores, axis=1)
    weights = np.take_along_axis(np.broadcast_to(weights, scores.shape), order, axis=1)
    mask = np.empty(scores.shape, bool)
    np.put_along_axis(
        mask, order, weights.cumsum(axis=1) - weights < target_weight, axis=1
    )
    return mask


def filter_top_k_candidates(movies: DataFrame, k: int) -> DataFrame:
    """Keep the movies that can be in any user's top ``k``: the ``k`` lowest ids for each distinct non-zero vector."""
    return top_k(movies.filter(is_nonzero("features")), ["features"], ["mid"], k).drop(
        "rank"
    )


def is_nonzero(features: str) -> Column:
    """Return whether the vector has at least one non-zero component."""
    return (F.array_max(features) != 0) | (F.array_min(features) != 0)


def find_similar_within_buckets(
    movies: DataFrame, n_tiles: int, threshold: float, rounded: bool, entries: float = 0
) -> DataFrame:
    """Build similarity lists from the movies that share a ``bucket``, each bucket being split into ``blocks``.

    A pair is skipped if the two movies' ``earlier`` buckets match at any position, since another bucket covers it.
    ``entries`` is the estimated number of entries, including duplicates.
    """

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        low, high = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        if len(low) and len(high):
            earlier = list(
                zip(to_matrix(low["earlier"]).T, to_matrix(high["earlier"]).T)
            )
            yield from _compute_partial_lists(
                *_extract_unit_vectors(low),
                *_extract_unit_vectors(high),
                threshold,
                earlier,
            )

    paired = (
        movies.withColumn("block", assign_block("mid", "blocks"))
        .withColumn("partner", explode_blocks("blocks"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_id = F.shiftright(F.col("high") * (F.col("high") + 1), 1) + F.col("low")
    partial_lists = group_by_tile(paired, tile_id, n_tiles, ["bucket"]).applyInArrow(
        score_tile, _PARTIAL_LISTS_SCHEMA
    )
    return _merge_partial_lists(partial_lists, rounded, entries)


def find_similar_by_hashing(
    movies: DataFrame,
    hashing: HashFunction,
    n_blocks: int,
    threshold: float,
    rounded: bool,
    entries: float,
) -> DataFrame:
    """Build similarity lists from the movies that share a bucket under any hash. ``entries`` estimates the output size.

    The vectors are stored once, in ``n_blocks`` blocks. Each pair of blocks is compared under all hashes in one task,
    so vectors are not replicated per hash and each pair is emitted only once.
    """
    with_block_ids = movies.select(
        "mid", "features", assign_block("mid", n_blocks).alias("block")
    )
    blocks = materialize(pack_blocks(with_block_ids, F.col("block"), n_blocks))
    kernel = partial(
        _compute_hashed_partial_lists,
        hashing=hashing,
        n_blocks=n_blocks,
        threshold=threshold,
    )
    return _merge_partial_lists(
        sweep_shards(blocks, n_blocks, blocks, n_blocks, kernel, _PARTIAL_LISTS_SCHEMA),
        rounded,
        entries,
    )


def find_top_k_in_cells(
    users: DataFrame, cells: Cells, selector: CellSelector, k: int
) -> DataFrame:
    """Return each user's top ``k`` movies from the cells selected for them."""
    return top_k(
        cells.score(users, selector, partial(_score_top_k, k=k), _SCORES_SCHEMA, k),
        ["uid"],
        order_by_score_desc(),
        k,
    )


def _normalise_features(movies: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def l2_normalise(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        return to_lists(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    return movies.select("mid", l2_normalise("features").alias("features"))


def _merge_partial_lists(
    partial_lists: DataFrame, rounded: bool, entries: float
) -> DataFrame:
    """Merge partial lists into full similarity lists.

    A trained model can make a constant fraction of all pairs similar, so pairs are shuffled as packed partial lists
    rather than as individual rows.
    """
    sorted_lists = partial_lists.repartition(
        count_merge_tasks(partial_lists.sparkSession, entries), "mid"
    ).sortWithinPartitions("mid")
    return sorted_lists.mapInArrow(
        partial(_assemble_full_lists, rounded=rounded), SIMILAR_LISTS.schema
    )


def _build_long_lists(
    movies: DataFrame, n_shards: int, threshold: float, rounded: bool, entries: float
) -> DataFrame:
    """Build the complete lists for a small block of movies in each task, in a single sweep over the shards."""
    movies, n_blocks = materialize(movies.select("mid", "features")), count_merge_tasks(
        movies.sparkSession, entries
    )
    blocks, shards = (
        pack_blocks(movies, assign_block("mid", count), count)
        for count in (n_blocks, n_shards)
    )

    def build_block_lists(
        block: Block, shard_iter: Iterator[Block]
    ) -> Iterator[pa.RecordBatch]:
        if partial_lists := list(
            _compute_block_partial_lists(block, shard_iter, threshold)
        ):
            partial_lists = pa.Table.from_batches(partial_lists).combine_chunks()
            partial_lists = partial_lists.sort_by("mid").to_batches()
        return _assemble_full_lists(partial_lists, rounded)

    return sweep_shards(
        blocks,
        n_blocks,
        materialize(shards),
        n_shards,
        build_block_lists,
        SIMILAR_LISTS.schema,
    )


def _compute_block_partial_lists(
    block: Block, shards: Iterator[Block], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the block's partial lists. Candidate pairs are rescored individually so that scores are symmetric."""
    block_ids, block_vectors = _extract_unit_vectors(block)
    lower_bound = _float32_lower_bound(threshold, block_vectors.shape[1])
    for shard_ids, shard_vectors in map(_extract_unit_vectors, shards):
        shard_f32 = np.float32(shard_vectors).T
        for strip in _split_into_strips(np.arange(len(block_ids)), len(shard_ids)):
            candidates = np.flatnonzero(
                np.float32(block_vectors[strip]) @ shard_f32 > lower_bound
            )
            for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
                row, column = np.divmod(
                    candidates[start : start + _PAIR_BATCH_SIZE], len(shard_ids)
                )
                cosine = np.einsum(
                    "ij,ij->i",
                    block_vectors.take(strip[row], axis=0),
                    shard_vectors.take(column, axis=0),
                )
                owners = block_ids[strip[row]]
                neighbours = shard_ids[column]
                if (
                    is_similar := (round_scores(cosine) > threshold)
                    & (owners != neighbours)
                ).any():
                    yield _pack_partial_lists(
                        owners[is_similar], neighbours[is_similar], cosine[is_similar]
                    )


def _float32_lower_bound(threshold: float, factors: int) -> np.float32:
    """Return a lower bound on the single-precision value of any cosine that rounds to more than ``threshold``."""
    return np.float32(threshold - SCORE_STEP - (factors + 4) * 2.0**-23)


def _split_into_strips(rows: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(
        rows, min(len(rows), math.ceil(len(rows) * width / _STRIP_SCORES))
    )


def _extract_unit_vectors(block: pa.Table | Block) -> tuple[np.ndarray, np.ndarray]:
    vectors = to_matrix(block["features"])
    return block["mid"].to_numpy(), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def _compute_partial_lists(
    low_ids: np.ndarray,
    low_vectors: np.ndarray,
    high_ids: np.ndarray,
    high_vectors: np.ndarray,
    threshold: float,
    earlier: Sequence[tuple[np.ndarray, np.ndarray]] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield partial lists, scoring each pair once and emitting it in both directions so that scores are symmetric."""
    for strip in _split_into_strips(np.arange(len(low_ids)), len(high_ids)):
        cosines = low_vectors[strip] @ high_vectors.T
        row, column = np.nonzero(cosines > threshold - SCORE_STEP)
        for low_buckets, high_buckets in earlier:
            buckets_differ = low_buckets[strip][row] != high_buckets[column]
            row = row[buckets_differ]
            column = column[buckets_differ]
        first = low_ids[strip[row]]
        second = high_ids[column]
        cosine = cosines[row, column]
        on_both_sides = np.isin(low_ids[strip], high_ids)[row]
        is_similar = (round_scores(cosine) > threshold) & (
            (first < second) | ~on_both_sides
        )
        if is_similar.any():
            yield _pack_symmetric_pairs(
                first[is_similar], second[is_similar], cosine[is_similar]
            )


def _pack_symmetric_pairs(
    first: np.ndarray, second: np.ndarray, cosine: np.ndarray
) -> pa.RecordBatch:
    return _pack_partial_lists(
        np.append(first, second), np.append(second, first), np.tile(cosine, 2)
    )


def _pack_partial_lists(
    owners: np.ndarray, neighbours: np.ndarray, cosine: np.ndarray
) -> pa.RecordBatch:
    entries = np.asarray(np.rec.fromarrays([neighbours, cosine], dtype=_ENTRY_DTYPE))
    mids, lengths = np.unique(owners, return_counts=True)
    return pa.record_batch(
        {"mid": mids, "entries": to_binary_array(entries[np.argsort(owners)], lengths)}
    )


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, ...]], size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate the columns of consecutive batches until they have at least ``size`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_candidate_pairs(
    low: np.ndarray,
    high: np.ndarray,
    low_buckets: np.ndarray,
    high_buckets: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of single-precision unit vectors that share a bucket and may score above ``threshold``."""
    lower_bound = _float32_lower_bound(threshold, low.shape[1])
    rows, columns = (
        np.argsort(buckets, kind="stable") for buckets in (low_buckets, high_buckets)
    )
    low = low.take(rows, axis=0)
    high = high.take(columns, axis=0).T
    buckets, row_starts, row_counts = np.unique(
        low_buckets[rows], return_index=True, return_counts=True
    )
    col_starts, col_ends = (
        np.searchsorted(high_buckets[columns], buckets, side)
        for side in ("left", "right")
    )
    for row_start, row_end, col_start, col_end in np.column_stack(
        [row_starts, row_starts + row_counts, col_starts, col_ends]
    )[col_starts < col_ends].tolist():
        step = math.ceil(_PAIR_BATCH_SIZE / (col_end - col_start))
        for start in range(row_start, row_end, step):
            [candidates] = (
                (
                    low[start : min(start + step, row_end)] @ high[:, col_start:col_end]
                    > lower_bound
                )
                .ravel()
                .nonzero()
            )
            if len(candidates):
                yield rows[start + candidates // (col_end - col_start)], columns[
                    col_start + candidates % (col_end - col_start)
                ]


def _compute_hashed_partial_lists(
    block: Block,
    shards: Iterator[Block],
    hashing: HashFunction,
    n_blocks: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Compare a block with itself and with the half of the other blocks that follow it in cyclic order."""

    def prepare_block(side: Block) -> tuple[np.ndarray, ...]:
        mids, vectors = _extract_unit_vectors(side)
        return mids, vectors, np.float32(vectors), hashing(side["features"])

    def find_similar_pairs(
        shard: Block, is_same_block: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        high_ids, high_vectors, high, high_buckets = (
            prepared_block if is_same_block else prepare_block(shard)
        )
        for hash_index, buckets in enumerate(zip(low_buckets, high_buckets)):
            for row, column in _coalesce_batches(
                _find_candidate_pairs(low, high, *buckets, threshold), _PAIR_BATCH_SIZE
            ):
                if is_same_block:
                    is_ordered = low_ids[row] < high_ids[column]
                    row, column = row[is_ordered], column[is_ordered]
                for earlier_index in range(hash_index):
                    buckets_differ = (
                        low_buckets[earlier_index][row]
                        != high_buckets[earlier_index][column]
                    )
                    row = row[buckets_differ]
                    column = column[buckets_differ]
                cosine = np.einsum("ij,ij->i", low_vectors[row], high_vectors[column])
                is_similar = round_scores(cosine) > threshold
                yield low_ids[row[is_similar]], high_ids[column[is_similar]], cosine[
                    is_similar
                ]

    low_ids, low_vectors, low, low_buckets = prepared_block = prepare_block(block)
    for shard in shards:
        offset = shard["block"][0].as_py() - block["block"][0].as_py()
        if 2 * (offset % n_blocks) < n_blocks or 2 * offset == n_blocks:
            yield from starmap(
                _pack_symmetric_pairs,
                _coalesce_batches(
                    find_similar_pairs(shard, not offset), 8 * _PAIR_BATCH_SIZE
                ),
            )


def _compute_score_upper_bounds(
    unit_vectors: np.ndarray, rows: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return a tight upper bound on the maximum dot product with ``vectors`` for the ``rows`` of ``unit_vectors``.

    ``unit_vectors`` is in single precision, which is much faster. ``vectors`` is scaled to a norm of at most 1, and a
    margin larger than the worst-case rounding error is added.
    """
    max_norm = np.linalg.norm(vectors, axis=1).max()
    scaled = np.float32(vectors / max_norm)
    strips = _split_into_strips(rows, len(vectors) * _GLANCES_PER_STRIP)
    max_scores = np.concatenate(
        [(scaled @ unit_vectors.take(strip, axis=0).T).max(axis=0) for strip in strips]
    )
    return (
        max_scores.astype(np.float64) + (vectors.shape[1] + 4) * 2.0**-23
    ) * max_norm


def _compute_cell_partial_lists(
    visitors: Block, meetings: CellMatches, threshold: float
) -> Iterator[pa.RecordBatch]:
    query_ids = visitors["uid"].to_numpy()
    query_vectors = to_matrix(visitors["features"])
    unit_vectors = np.float32(query_vectors)
    for rows, mids, vectors in meetings:
        if len(
            rows := rows[
                _compute_score_upper_bounds(unit_vectors, rows, vectors)
                > threshold - SCORE_STEP
            ]
        ):
            yield from _compute_partial_lists(
                query_ids[rows], query_vectors[rows], mids, vectors, threshold
            )


def _group_entries_by_movie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        mids, first_rows = np.unique(batch["mid"].to_numpy(), return_index=True)
        end_offsets = (
            np.cumsum(pc.binary_length(batch["entries"]).to_numpy())
            // _ENTRY_DTYPE.itemsize
        )
        yield from zip(
            mids.tolist(),
            np.split(
                from_bytes(batch["entries"], _ENTRY_DTYPE),
                end_offsets[first_rows[1:] - 1],
            ),
        )


def _assemble_full_lists(
    batches: Iterator[pa.RecordBatch], rounded: bool
) -> Iterator[pa.RecordBatch]:
    """Merge each movie's consecutive partial lists, deduplicating neighbours found by more than one tile."""
    rows, n_buffered = [], 0
    for mid, group in groupby(_group_entries_by_movie(batches), key=itemgetter(0)):
        entries = np.concatenate([partial_list for _, partial_list in group])
        entries = entries[np.unique(entries["mid"], return_index=True)[1]]
        entries = entries[np.argsort(-round_scores(entries["cosine"]), kind="stable")]
        starts = range(0, len(entries), MAX_ROW_ENTRIES)
        rows += [
            (mid, start, entries[start : start + MAX_ROW_ENTRIES]) for start in starts
        ]
        n_buffered += len(entries)
        if n_buffered >= MAX_ROW_ENTRIES:
            yield _build_list_batch(rows, rounded)
            rows, n_buffered = [], 0
    if rows:
        yield _build_list_batch(rows, rounded)


def _build_list_batch(
    rows: list[tuple[int, int, np.ndarray]], rounded: bool
) -> pa.RecordBatch:
    mids, starts, chunks = zip(*rows)
    entries = np.concatenate(chunks)
    scores = round_scores(entries["cosine"]) if rounded else entries["cosine"]
    recs = pa.StructArray.from_arrays([entries["mid"], scores], ["mid", "score"])
    lists = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, chunks)], dtype=np.int32), recs
    )
    return pa.record_batch(
        {"mid": np.array(mids), "start": np.int32(starts), "recs": lists}
    )


def _top_k_per_row(
    rows: np.ndarray, mids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` entries for each row by descending score, breaking ties by lower id."""
    order = np.lexsort((mids, -scores, rows))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return rows[top_indices], mids[top_indices], scores[top_indices]


def _score_tile_top_k(
    users: pa.Table, movies: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    single_cell = (
        np.arange(len(users)),
        movies["mid"].to_numpy(),
        to_matrix(movies["features"]),
    )
    return _score_top_k(columns_of(users), [single_cell], k)


def _score_top_k(
    users: Block, meetings: CellMatches, k: int
) -> Iterator[pa.RecordBatch]:
    """Score one cell at a time, keeping only scores that reach the user's ``floor`` and running ``k``-th best score."""
    user_vectors = to_matrix(users["features"])
    norms = np.linalg.norm(user_vectors, axis=1)
    unit_vectors = np.float32(user_vectors / np.where(norms, norms, 1)[:, None])
    top_scores = np.zeros((len(norms), k))
    if "floor" in users:
        top_scores += np.maximum(users["floor"].to_numpy()[:, None] - SCORE_STEP, 0)

    def prune_to_top_k(
        candidates: list[tuple[np.ndarray, ...]],
    ) -> tuple[np.ndarray, ...]:
        rows, mids, scores = map(np.concatenate, zip(*candidates))
        meets_cutoff = scores >= np.maximum(
            round_scores(top_scores[rows, 0]), SCORE_STEP / 2
        )
        return _top_k_per_row(
            rows[meets_cutoff], mids[meets_cutoff], scores[meets_cutoff], k
        )

    candidates, n_buffered = [], 0
    for rows, cell_mids, cell_vectors in meetings:
        if (cutoffs := top_scores[rows, 0]).any():
            rows = rows[
                _compute_score_upper_bounds(unit_vectors, rows, cell_vectors)
                * norms[rows]
                > np.maximum(cutoffs - SCORE_STEP, 0)
            ]
        for strip in _split_into_strips(rows, len(cell_mids)) if len(rows) else ():
            scores = user_vectors[strip] @ cell_vectors.T
            top_scores[strip] = np.partition(
                np.hstack([top_scores[strip], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                scores > np.maximum(top_scores[strip, :1] - SCORE_STEP, 0)
            )
            entries = strip[row], cell_mids[column], round_scores(scores[row, column])
            has_many_ties = len(row) > 2 * k * len(strip)
            candidates.append(_top_k_per_row(*entries, k) if has_many_ties else entries)
            n_buffered += len(candidates[-1][0])
            if n_buffered > 4 * top_scores.size:
                candidates, n_buffered = [prune_to_top_k(candidates)], 0
    if candidates:
        rows, mids, scores = prune_to_top_k(candidates)
        yield pa.record_batch(
            {"uid": users["uid"].to_numpy()[rows], "mid": mids, "score": scores}
        )
