"""Look up recent ratings in the stored similarity lists of many candidates.

An event expands to hundreds of (candidate, rating) pairs, too many to shuffle. Events are therefore shuffled
unexploded, and each list is replicated once to every block of events that needs it. Events are partitioned by their
lowest candidate id, which co-locates those that need the same lists.

If the replicated lists would be larger than the pairs, each event is replicated once per candidate instead.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import join_skewed
from matinee.operators.lists import WAVE_ENTRIES
from matinee.operators.tiles import compute_block_count
from matinee.session import parallelism
from matinee.sources.scratch import run_in_waves, materialize, compute_wave_count

# Target number of events that one task buffers while looking up their evidence.
BLOCK_EVENTS = 8_000


def lookup_evidence(events: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``(*keys, mid, sim, rated_score)`` for each event candidate and each recent rating found in its list.

    ``events`` is a materialized table with the candidate ``mids`` and the ``recent`` pairs
    ``(rated_mid, rated_score)``. All other columns are treated as keys.
    """
    keys = events.drop("mids", "recent")
    n_events, n_candidates, n_pairs = events.agg(
        F.count("*"),
        F.sum(F.array_size("mids")),
        F.sum(F.array_size("mids") * F.array_size("recent")),
    ).first()
    block_events, blocks, _ = _assign_event_blocks(events, n_events)
    block_mids = materialize(
        block_events.select("block", F.explode("mids").alias("mid")).distinct()
    )
    lengths = lists.select("mid", F.array_size("recs.mid").alias("length"))
    replica_counts = (
        block_mids.groupBy("mid").agg(F.count("*").alias("copies")).join(lengths, "mid")
    )
    n_entries, n_distinct = replica_counts.agg(
        F.sum(F.col("copies") * F.col("length")), F.sum("length")
    ).first()

    lists = lists.select(
        F.col("mid").cast("bigint"),
        F.col("recs").cast("array<struct<mid: bigint, score: double>>"),
    )
    if n_entries and n_pairs and n_entries > n_pairs:
        exploded_events = events.withColumn("mids", F.explode("mids")).withColumn(
            "mids", F.array("mids")
        )
        waves = compute_wave_count(n_distinct, WAVE_ENTRIES)
        block_events, blocks, hot_keys = _assign_event_blocks(
            exploded_events, n_candidates, waves
        )
        salts = F.coalesce(
            F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.lit(None))
        )
        block_ids = F.array_distinct(
            F.transform(salts, lambda part: _hash_block_id("mid", part, blocks))
        )
        block_lists = lists.join(
            hot_keys.withColumnRenamed("anchor", "mid"), "mid", "left"
        )
        block_lists = block_lists.select(
            F.explode(block_ids).alias("block"), *lists.columns
        )
    else:
        block_lists, waves = block_mids.join(lists.hint("merge"), "mid"), 1
    combined = block_events.unionByName(block_lists, allowMissingColumns=True)
    schema = f"{keys.schema.toDDL()}, mid bigint, sim double, rated_score double"

    def process_wave(wave: int) -> DataFrame:
        wave_rows = combined.filter(F.col("block") % waves == wave)
        partition_id = F.floor(F.col("block") / waves).cast("int")
        sorted_rows = wave_rows.repartitionById(
            math.ceil(blocks / waves), partition_id
        ).sortWithinPartitions(F.col("mids").isNull())
        return sorted_rows.mapInArrow(
            partial(_lookup_block_evidence, keys=keys.columns), schema
        )

    return run_in_waves(events.sparkSession, waves, process_wave)


def _assign_event_blocks(
    events: DataFrame, n_events: int, waves: int = 1
) -> tuple[DataFrame, int, DataFrame]:
    """Return the events with their ``block``, the block count, and the salt count ``parts`` of each hot ``anchor``."""
    keys = events.drop("mids", "recent").columns
    blocks = max(
        waves,
        compute_block_count(n_events, BLOCK_EVENTS, parallelism(events.sparkSession)),
    )
    keyed_events = events.withColumn("anchor", F.array_min("mids").cast("bigint"))
    salt_counts = keyed_events.groupBy("anchor").agg(
        F.ceil(F.count("*") * 8 / BLOCK_EVENTS).alias("parts")
    )
    hot_keys = materialize(salt_counts.filter("parts > 1"))
    block_events = join_skewed(keyed_events, hot_keys, "anchor", "left").select(
        _hash_block_id(
            "anchor", F.pmod(F.xxhash64(*keys), F.col("parts")), blocks
        ).alias("block"),
        *keys,
        F.col("mids").cast("array<bigint>"),
        F.col("recent").cast("array<struct<rated_mid: bigint, rated_score: double>>"),
    )
    return block_events, blocks, hot_keys


def _hash_block_id(anchor: str, part: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(anchor, part), F.lit(blocks)).cast("int")


def _lookup_block_evidence(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the evidence for one block. Its events must arrive first and are buffered; its lists are streamed."""
    event_batches = []
    for batch in batches:
        if len(events := batch.filter(batch["mids"].is_valid())):
            event_batches.append(events)
        if event_batches and len(lists := batch.filter(batch["recs"].is_valid())):
            yield from _build_evidence_table(
                pa.Table.from_batches(event_batches).combine_chunks().to_batches()[0],
                lists,
                keys,
            ).to_batches()


def _build_evidence_table(
    events: pa.RecordBatch, lists: pa.RecordBatch, keys: list[str]
) -> pa.Table:
    neighbour_mids, sims = lists["recs"].flatten().flatten()
    edges = pa.table(
        {
            "mid": lists["mid"].take(lists["recs"].value_parent_indices()),
            "rated": neighbour_mids,
            "sim": sims,
        }
    )
    rated_mids, scores = events["recent"].flatten().flatten()
    candidates = events["mids"].flatten()
    recent_counts = events["recent"].value_lengths().to_numpy()
    has_list = pc.is_in(candidates, lists["mid"])
    event_idx = events["mids"].value_parent_indices().filter(has_list).to_numpy()
    pair_counts = recent_counts[event_idx]
    rating_idx = np.repeat(
        np.cumsum(recent_counts)[event_idx] - np.cumsum(pair_counts), pair_counts
    ) + np.arange(pair_counts.sum())
    mids = np.repeat(candidates.filter(has_list).to_numpy(), pair_counts)
    pairs = pa.table(
        {"mid": mids, "rated": rated_mids.take(rating_idx), "rating": rating_idx}
    )
    matches = pairs.join(edges, ["mid", "rated"], join_type="inner", use_threads=False)
    matched_event_idx = events["recent"].value_parent_indices().take(matches["rating"])
    evidence = {
        "mid": matches["mid"],
        "sim": matches["sim"],
        "rated_score": scores.take(matches["rating"]),
    }
    return pa.table(
        {name: events[name].take(matched_event_idx) for name in keys} | evidence
    ).combine_chunks()
