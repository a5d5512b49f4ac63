"""Running blocks of queries against the shards of an index, and merging the shards' best hits."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import stored

Hits = tuple[np.ndarray, np.ndarray]
"""The positions in a shard and the scores of one query's best entries."""

_FAN_IN = 1024
# With fewer shards than this, floors save less than it costs to find them.
_FLOORS_FROM = 16


def best_of(
    positions: np.ndarray, scores: np.ndarray, tie_ranks: np.ndarray, k: int
) -> Hits:
    """The k highest scores, best first. Ties go to the position with the lower rank."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        positions = positions[contenders]
        scores = scores[contenders]
    order = np.lexsort([tie_ranks[positions], -scores])[:k]
    return positions[order], scores[order]


def floors_of(pair: pa.RecordBatch) -> np.ndarray:
    """For each query of a pair's block, a score that k entries of other shards reach, or else minus infinity."""
    floors = np.full(len(pair["query_ids"][0]), -np.inf)
    if "floors" in pair.schema.names:
        places, scores = pair["floors"].flatten().flatten()
        floors[places.to_numpy()] = scores.to_numpy()
    return floors


def search_shards(
    shards: DataFrame,
    blocks: DataFrame,
    search: Callable[[pa.RecordBatch], Iterable[Hits]],
    k: int,
    with_floors: bool = False,
) -> DataFrame:
    """Each query's k best entries over all shards: query_id, rank, id and score. Ties go to the smaller id.

    Both sides are stored tables whose rows have a bounded size: a shard lists its ``ids``, and a numbered ``block``
    its ``query_ids``. ``search`` gets one row of each, joined, and gives the hits of every query in turn. Tasks
    read their pairs straight from the two tables, so neither side is shuffled or broadcast. The lists of hits are
    merged in a tree, in which no query ever gathers much more than a thousand of them.

    ``with_floors`` lets about the square root of the shards go first. In all others, ``search`` need then give no
    hit below ``floors_of`` its pair.
    """
    if k < 1:
        raise ValueError("At least one hit must be wanted.")

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            positions, scores = zip(*search(pair))
            ids = pair["ids"][0].values.take(np.concatenate(positions))
            hits = arrays.to_structs(
                loss=-np.concatenate(scores), unnamed=ids.is_null(), id=ids
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(pair["block"][0], len(scores)),
                    "place": np.arange(len(scores)),
                    "query_id": pair["query_ids"][0].values,
                    "hits": arrays.to_lists(
                        hits, arrays.offsets_of([len(part) for part in scores])
                    ),
                }
            )

    query = ["block", "place", "query_id"]
    schema = "block long, place long, query_id long, hits array<struct<loss: double, unnamed: boolean, id: long>>"
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    n_shards = shards.count()

    def hits_in(some_shards: DataFrame, asked: DataFrame) -> DataFrame:
        pairs = some_shards.hint("shuffle_replicate_nl").crossJoin(asked)
        return pairs.mapInArrow(search_pairs, schema).filter("size(hits) > 0")

    def best(hits: DataFrame, lists: int) -> DataFrame:
        while lists > _FAN_IN:
            lists = -(-lists // _FAN_IN)
            hits = hits.groupBy(*query, F.pmod(F.xxhash64("hits"), F.lit(lists))).agg(
                merged
            )
        return hits.groupBy(*query).agg(merged)

    if with_floors and n_shards >= _FLOORS_FROM:
        goes_first = F.pmod(F.xxhash64("ids"), F.lit(math.isqrt(n_shards))) == 0
        first = stored(shards.filter(goes_first))
        found = stored(best(hits_in(first, blocks), first.count()))
        floor = F.struct("place", (-F.get("hits", k - 1)["loss"]).alias("score"))
        floors = (
            found.filter(F.size("hits") == k)
            .groupBy("block")
            .agg(F.collect_list(floor).alias("floors"))
        )
        hits = hits_in(
            shards.filter(~goes_first), stored(blocks.join(floors, "block", "left"))
        ).unionByName(found)
    else:
        hits = hits_in(shards, blocks)
    ranked = best(hits, n_shards).select(
        "query_id", F.posexplode("hits").alias("above", "hit")
    )
    return ranked.selectExpr(
        "query_id", "above + 1 AS rank", "hit.id", "0 - hit.loss AS score"
    )
