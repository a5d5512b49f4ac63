"""Approximate largest inner products with a permutation index (Amato and Savino, 2008).

A vector is represented by its nearest pivots in order, and posted with its position in the inverted file of each.
Vectors that point alike order the pivots alike, so a query reads the files of its own pivots, ranks vectors by
Spearman's footrule distance between the two orders, and computes exact products only for the first of them.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import bounded_sample, stored
from matinee.llm.sharded_search import Hits, best_of, search_shards

PIVOTS = 1024
PIVOT_SAMPLE = 4096
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 1024
_PIVOTS_PER_POSITION = 10
_ROWS_AT_ONCE = 1024
_SLICES_AHEAD = 4


class PermutationIndex(NamedTuple):
    """The shards, one to a row, and the pivots as unit vectors."""

    shards: DataFrame
    pivots: np.ndarray


def _usable(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    usable = vectors.filter(finite & F.exists(values, lambda value: value != 0))
    return usable.select(F.col("vec_id").cast("long"), values.alias("embedding"))


def _matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    values, offsets = arrays.from_lists(lists.combine_chunks())
    width = width or int(np.diff(offsets).max(initial=0))
    if (np.diff(offsets) != width).any():
        raise ValueError("All vectors must have the same length.")
    return values.to_numpy().reshape(len(lists), width)


def _directions(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _choose_pivots(vectors: DataFrame, count: int, sample: int) -> np.ndarray:
    """From a sample, again and again the direction farthest from those chosen, so that copies give one pivot."""
    keyed = vectors.select(F.xxhash64("embedding").alias("key"), "embedding")
    keys = bounded_sample(keyed.select("key").distinct(), "key", sample)
    pool = (
        keyed.join(F.broadcast(keys), "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    pool = _directions(_matrix(pool["embedding"]))
    closeness = np.full(len(pool), -np.inf)
    chosen = []
    for _ in range(min(count, len(pool))):
        chosen.append(closeness.argmin())
        closeness = np.maximum(closeness, pool @ pool[chosen[-1]])
    return pool[chosen]


def permutations(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the nearest tenth of the pivots by angle, nearest first."""
    length = -(-len(pivots) // _PIVOTS_PER_POSITION)
    prefixes = []
    for first in range(0, len(matrix), _ROWS_AT_ONCE):
        farness = -(matrix[first : first + _ROWS_AT_ONCE] @ pivots.T)
        nearest = np.argpartition(farness, length - 1, axis=1)[:, :length]
        prefixes.append(
            np.take_along_axis(
                nearest, np.take_along_axis(farness, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.vstack(prefixes)


def _distinct(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct vector, ascending, and each row's number among those."""
    # Adding zero gives both signs of zero the same bytes.
    packed = arrays.to_binary(
        (matrix + 0.0).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    numbers = packed.dictionary_encode().indices.to_numpy()
    return np.unique(numbers, return_index=True)[1], numbers


def _in_blocks(
    vectors: DataFrame, rows: int, pivots: np.ndarray, pack, schema: str
) -> DataFrame:
    """Deal vectors evenly into stored blocks of about ``rows``, made by ``pack(ids, matrix, permutations)``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batches := list(batches)) and len(pivots):
            table = pa.Table.from_batches(batches).sort_by("vec_id")
            matrix = _matrix(table["embedding"], pivots.shape[1])
            yield pa.record_batch(
                pack(
                    table["vec_id"].combine_chunks(),
                    matrix,
                    permutations(matrix, pivots),
                )
            )

    blocks = vectors.repartition(max(math.ceil(vectors.count() / rows), 1)).mapInArrow(
        pack_partition, schema
    )
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


def build_index(
    vectors: DataFrame,
    pivots: int = PIVOTS,
    sample: int = PIVOT_SAMPLE,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index every row ``(vec_id, embedding)``, with pivots chosen from at most ``sample`` distinct vectors.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no part. The others must
    have one length. A shard posts equal vectors once, but a repeated row is found as often as it occurs.
    """
    vectors = _usable(vectors)
    chosen = _choose_pivots(vectors, pivots, sample)

    def shard(ids: pa.Array, matrix: np.ndarray, prefixes: np.ndarray) -> dict:
        firsts, numbers = _distinct(matrix)
        matrix = matrix[firsts]
        prefixes = prefixes[firsts]
        members, positions = np.divmod(
            np.argsort(prefixes.ravel(), kind="stable"), prefixes.shape[1]
        )
        return {
            "ids": arrays.to_lists(ids),
            "vector_numbers": arrays.to_varints(numbers),
            "vectors": arrays.to_binary(matrix.ravel()),
            "file_sizes": arrays.to_varints(
                np.bincount(prefixes.ravel(), minlength=len(chosen))
            ),
            "members": arrays.to_varints(members),
            "positions": arrays.to_varints(positions),
        }

    schema = "ids array<long>, vector_numbers binary, vectors binary, file_sizes binary, members binary, positions binary"
    return PermutationIndex(
        _in_blocks(vectors, shard_rows, chosen, shard, schema).drop("block"), chosen
    )


class InvertedFiles:
    """For each pivot, the vectors of a shard that have it in their permutation, and at which position."""

    def __init__(
        self, sizes: np.ndarray, members: np.ndarray, positions: np.ndarray, count: int
    ):
        bounds = np.cumsum(sizes)[:-1]
        self._sizes, self._count = sizes, count
        self._sum_type = np.min_scalar_type((int(positions.max()) + 1) ** 2)
        self._members = np.split(members.astype(np.min_scalar_type(count)), bounds)
        self._positions = np.split(positions.astype(self._sum_type), bounds)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Each vector's footrule distance from a permutation. A missing pivot stands just past the end."""
        length, pivots = len(prefix), prefix.tolist()
        theirs = np.concatenate([self._positions[pivot] for pivot in pivots])
        later = np.maximum(
            theirs,
            np.repeat(np.arange(length, dtype=self._sum_type), self._sizes[prefix]),
        )
        saved = np.zeros(self._count, self._sum_type)
        np.add.at(
            saved,
            np.concatenate([self._members[pivot] for pivot in pivots]),
            length - later,
        )
        return length * (length + 1) - 2 * saved.astype(np.int64)


def _least_first(values: np.ndarray, step: int) -> Iterator[np.ndarray]:
    """The values in ascending slices. Only a few slices are sorted ahead, since most searches need no more."""
    while len(values):
        ahead = min(_SLICES_AHEAD * step, len(values))
        values.partition(ahead - 1)
        head, values = np.sort(values[:ahead]), values[ahead:]
        yield from (head[first : first + step] for first in range(0, ahead, step))


def _search_shard(pair: pa.RecordBatch, k: int, rerank_share: float) -> Iterator[Hits]:
    ids = pair["ids"][0].values
    query_ids = pair["query_ids"][0].values
    numbers = arrays.from_varints(pair["vector_numbers"])
    by_vector = np.argsort(numbers, kind="stable")
    copies = np.bincount(numbers)
    starts = arrays.offsets_of(copies)
    matrix = arrays.from_binary(pair["vectors"], np.float64)[0].reshape(len(copies), -1)
    queries = arrays.from_binary(pair["query_vectors"], np.float64)[0].reshape(
        len(query_ids), -1
    )
    prefixes = arrays.from_varints(pair["prefixes"]).reshape(len(query_ids), -1)
    postings = (
        arrays.from_varints(pair[name])
        for name in ("file_sizes", "members", "positions")
    )
    files = InvertedFiles(*postings, len(matrix))
    norms = np.linalg.norm(matrix, axis=1)
    tie_ranks = np.arange(len(ids))
    named = pc.drop_null(ids).to_numpy()
    step = 3 * k + math.ceil(rerank_share * len(ids))
    for query_id, query, prefix in zip(query_ids.to_pylist(), queries, prefixes):
        distances = files.footrule(prefix)
        # A permutation knows only the direction, so the distance is scaled by the vector's length.
        farness = (distances - distances.mean()) * norms
        # The bits of a float that is not negative sort as it does, so one number holds both rank and position.
        entries = (
            np.float32(farness - farness.min()).view(np.int32).astype(np.int64) << 32
            | tie_ranks[: len(matrix)]
        )
        low, high = (
            0 if query_id is None else named.searchsorted(query_id, side)
            for side in ("left", "right")
        )
        # Other ids may share a vector with the query's own rows, so those take up places until the end.
        wanted = k + high - low
        best, scores = np.empty(0, np.int64), np.empty(0)
        for turn in (some & 0xFFFFFFFF for some in _least_first(entries, step)):
            exact = np.einsum("ij,j->i", matrix.take(turn, axis=0), query)
            best, scores = best_of(
                np.append(best, turn), np.append(scores, exact), tie_ranks, wanted
            )
            if exact.max() < scores[-1]:
                break
        taken = np.minimum(copies[best], wanted)
        rows = by_vector[arrays.ranges(starts[best], taken)]
        others = (rows < low) | (rows >= high)
        yield best_of(rows[others], np.repeat(scores, taken)[others], tie_ranks, k)


def nearest(
    index: PermutationIndex, queries: DataFrame, k: int = 20, rerank_share: float = 0.03
) -> DataFrame:
    """The k largest inner products found for each row ``(vec_id, embedding)``: query_id, rank, vec_id and score.

    Every shard reranks its vectors in footrule order, 3k plus ``rerank_share`` of them at a time, until such a slice
    adds nothing to its k best. Hard queries thus get more work, and a share of 1 is a brute-force search. Scores
    are exact, in double precision. Ties go to the smaller id, a null id comes last, and no query finds its own id.
    Equal vectors take one place in a slice, and are expanded to their smallest ids afterwards.
    Queries that could not be indexed have no rows; a repeated one is answered as often as it is asked.
    """

    def block(ids: pa.Array, matrix: np.ndarray, prefixes: np.ndarray) -> dict:
        packed = {
            "query_vectors": arrays.to_binary(matrix.ravel()),
            "prefixes": arrays.to_varints(prefixes.ravel()),
        }
        return {"query_ids": arrays.to_lists(ids)} | packed

    schema = "query_ids array<long>, query_vectors binary, prefixes binary"
    blocks = _in_blocks(_usable(queries), QUERY_BLOCK_ROWS, index.pivots, block, schema)
    in_shard = partial(_search_shard, k=k, rerank_share=rerank_share)
    return search_shards(index.shards, blocks, in_shard, k).withColumnRenamed(
        "id", "vec_id"
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact neighbours that were found; 1 if there are none."""
    pair = ["query_id", "vec_id"]
    marked = exact.join(
        found.select(*pair, F.lit(1).alias("found")).distinct(), pair, "left"
    )
    return marked.agg(
        F.coalesce(F.avg(F.coalesce("found", F.lit(0))), F.lit(1.0))
    ).first()[0]
