"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A window is a ``length``-byte substring of one text. It is a repeat if an identical window starts earlier, either in
a document with a smaller id or at a lower offset in the same document. Every byte covered by a repeat is removed.

The algorithm avoids building a suffix array of the whole corpus on one machine:

1. Split texts into segments so that identical windows fall in segments with the same anchor. A segment whose anchor
   occurs only once has no repeats; the rest are candidates. This step shuffles only hashes and locations.
2. Deduplicate the candidates, keeping the earliest. With map-side aggregation, a passage with a billion copies is
   sorted only once.
3. Hash-partition the candidates into small shards by anchor. In a shard's suffix array, identical windows are
   adjacent and share a prefix of ``length`` bytes. The earliest is kept, and all other candidate windows are repeats.

If a skewed anchor, such as a boilerplate phrase, has more distinct segments than fit in a shard, they are split again
with longer anchors, up to the full window. Hashes are used only for partitioning; equality is always checked on bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.anchors import split_into_segments
from matinee.llm.corpus import (
    IDENTITY_COLUMNS,
    doc_id,
    build_identity_columns,
    stored,
    materialise_step,
    text,
    wrap_rows,
)
from matinee.llm.suffix_array import compute_lcp_array, build_suffix_array
from matinee.llm.words import iter_chunks
from matinee.session import parallelism

SHARD_BYTES = 1 << 19
_ANCHOR_LENGTH_RATIOS = (0.32, 1.0)
_LOCATION_COLUMNS = [*IDENTITY_COLUMNS, "origin"]
_LOCATION_SCHEMA = "doc_key long, version int, origin int"


def _find_candidate_segments(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return each text's segments whose anchor occurs more than once. Texts with no such segments are omitted."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk_segments = split_into_segments(
                *arrays.from_binary(chunk["text"]), length, anchor
            )
            yield pa.record_batch(
                {
                    name: chunk[name].take(chunk_segments.text)
                    for name in _LOCATION_COLUMNS
                }
                | {
                    name: getattr(chunk_segments, name).astype(np.int32)
                    for name in ("start", "windows", "occurrences")
                }
                | {"anchor": chunk_segments.anchor}
            )

    segments = stored(
        texts.mapInArrow(
            split_batches,
            f"{_LOCATION_SCHEMA}, start int, windows int, occurrences int, anchor long",
        )
    )
    repeated_anchors = stored(
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    return (
        segments.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "windows", "anchor"))).alias(
                "pieces"
            )
        )
    )


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct candidate segment, with its bytes and earliest location."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SHARD_BYTES // 4):
            data, offsets = arrays.from_binary(chunk["text"])
            segments, segment_offsets = arrays.from_lists(chunk["pieces"])
            row_indices, starts = (
                arrays.offsets_to_run_ids(segment_offsets),
                segments.field("start").to_numpy(),
            )
            sizes = segments.field("windows").to_numpy() + length - 1
            segment_bytes = data[
                arrays.concat_ranges(offsets[row_indices] + starts, sizes)
            ]
            yield pa.record_batch(
                {name: chunk[name].take(row_indices) for name in IDENTITY_COLUMNS}
                | {
                    "origin": chunk["origin"].to_numpy()[row_indices] + starts,
                    "anchor": segments.field("anchor"),
                }
                | {
                    "text": arrays.to_binary(
                        segment_bytes, arrays.lengths_to_offsets(sizes)
                    )
                }
            )

    return (
        texts.join(candidates.hint("shuffle_hash"), _LOCATION_COLUMNS)
        .mapInArrow(extract_segments, f"{_LOCATION_SCHEMA}, anchor long, text binary")
        .groupBy("anchor", "text")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
        .select("place.*", "anchor", "text", F.length("text").alias("size"))
    )


def _find_first_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows in a shard's segments that have no earlier duplicate."""
    shard = shard.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    data, offsets = arrays.from_binary(shard["text"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    ] = True
    suffixes = build_suffix_array(data, length)
    windows = suffixes[is_window_start[suffixes]]
    group_starts = np.flatnonzero(compute_lcp_array(data, windows, length) < length)
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(windows, group_starts)] = True
    starts, ends = arrays.find_true_runs(is_first, offsets)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    shift = shard["origin"].to_numpy()[row_indices] - offsets[row_indices]
    return pa.table(
        {name: shard[name].take(row_indices) for name in IDENTITY_COLUMNS}
        | {
            "down": (starts + shift).astype(np.int32),
            "up": (ends + shift).astype(np.int32),
        }
    )


def _find_first_occurrences_by_shard(
    segments: DataFrame, length: int, n_shards: int
) -> DataFrame:
    return (
        segments.select(
            *_LOCATION_COLUMNS,
            "text",
            F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"),
        )
        .repartition(parallelism(segments.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_first_occurrences(shard, length),
            "doc_key long, version int, down int, up int",
        )
    )


def _compute_repeat_deltas(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """For each document with candidates, return deltas whose prefix sum is 1 where a repeat starts and 0 elsewhere.

    A run of candidate windows adds 1 at its start and subtracts 1 at its end. A run of first occurrences does the reverse.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long.")
    spark = docs.sparkSession
    texts = docs.select(
        *build_identity_columns(),
        F.lit(0).alias("origin"),
        text().cast("binary").alias("text"),
    )
    delta_dfs = []
    for ratio in _ANCHOR_LENGTH_RATIOS:
        candidates = materialise_step(
            spark,
            partial(_find_candidate_segments, texts, length, math.ceil(ratio * length)),
        )
        delta_dfs.append(
            candidates.select(*_LOCATION_COLUMNS, F.inline("pieces")).selectExpr(
                *IDENTITY_COLUMNS,
                "origin + start AS up",
                "origin + start + windows AS down",
            )
        )
        segments = stored(_deduplicate_segments(texts, candidates, length))
        bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
        total_bytes, max_bytes = (
            value or 0
            for value in bytes_per_anchor.agg(F.sum("load"), F.max("load")).first()
        )
        n_shards = max(
            total_bytes // shard_bytes, spark.sparkContext.defaultParallelism
        )
        if max_bytes <= shard_bytes or ratio == _ANCHOR_LENGTH_RATIOS[-1]:
            delta_dfs.append(
                _find_first_occurrences_by_shard(segments, length, n_shards)
            )
            break
        skewed_anchors = stored(bytes_per_anchor.filter(F.col("load") > shard_bytes))
        delta_dfs.append(
            _find_first_occurrences_by_shard(
                segments.join(skewed_anchors, "anchor", "left_anti"), length, n_shards
            )
        )
        texts = stored(
            segments.join(skewed_anchors, "anchor", "left_semi").select(
                *_LOCATION_COLUMNS, "text"
            )
        )
        end = F.col("origin") + F.length("text") - (length - 1)
        delta_dfs.append(
            texts.select(
                *IDENTITY_COLUMNS, F.col("origin").alias("down"), end.alias("up")
            )
        )
    deltas = reduce(DataFrame.unionByName, delta_dfs)
    return deltas.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_list(F.struct("up", "down")).alias("steps")
    )


def _coverage_mask(
    increments: np.ndarray, decrements: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the positions with more increments than decrements at or before them."""
    positions = np.concatenate([increments, decrements])
    order = np.argsort(positions, kind="stable")
    coverage = np.cumsum(np.where(order < len(increments), 1, -1))
    return np.repeat(
        np.append(False, coverage > 0),
        np.diff(positions[order], prepend=0, append=size),
    )


def _remove_spans(text_col: Column, length: int, whole_characters: bool) -> Column:
    """Return a struct of the removed ``spans`` and ``kept`` bytes, using the deltas in the ``steps`` column."""

    def process_chunk(chunk: pa.RecordBatch) -> pa.Array:
        data, offsets = arrays.from_binary(chunk["text"])
        deltas, list_offsets = arrays.from_lists(chunk["steps"])
        base = offsets[arrays.offsets_to_run_ids(list_offsets)]
        is_repeat = _coverage_mask(
            base + deltas.field("up").to_numpy(),
            base + deltas.field("down").to_numpy(),
            len(data),
        )
        starts, ends = arrays.find_true_runs(is_repeat, offsets)
        ends += length - 1
        if whole_characters:
            is_continuation = np.append(data >> 6 == 2, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_removed = _coverage_mask(starts, ends, len(data))
        starts, ends = arrays.find_true_runs(is_removed, offsets)
        list_offsets = np.searchsorted(starts, offsets)
        base = offsets[arrays.offsets_to_run_ids(list_offsets)]
        return arrays.to_structs(
            spans=arrays.to_lists(
                arrays.to_structs(start=starts - base, end=ends - base), list_offsets
            ),
            kept=arrays.to_binary(
                data[~is_removed],
                offsets - arrays.lengths_to_offsets(ends - starts)[list_offsets],
            ),
        )

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, deltas: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                map(
                    process_chunk,
                    iter_chunks([pa.record_batch({"text": texts, "steps": deltas})]),
                )
            )
        )

    return remove_spans_udf(text_col, "steps")


def find_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's doc_id, n_bytes, maximal removed ``spans`` (byte offsets, end exclusive) and ``kept`` bytes.

    Windows are compared on the original input, may overlap, and never cross documents, so a text shorter than
    ``length`` (including null or empty text) is unchanged. Rows with the same id and text count as one document and
    get the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    ``shard_bytes`` sets the size of each suffix array and does not affect the result.
    """
    deltas = materialise_step(
        docs.sparkSession, partial(_compute_repeat_deltas, docs, length, shard_bytes)
    )
    return (
        docs.select(*build_identity_columns(), doc_id(), text())
        .join(deltas.hint("shuffle_hash"), IDENTITY_COLUMNS, "left")
        .withColumn("cut", _remove_spans(F.col("text"), length, whole_characters=False))
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "cut.spans",
            "cut.kept",
        )
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the corpus with the spans found by ``find_repeats`` removed from each text.

    Spans are expanded to UTF-8 character boundaries. All rows are preserved, even if their text becomes empty,
    and null text stays null.
    """
    deltas = materialise_step(
        docs.sparkSession, partial(_compute_repeat_deltas, docs, length, shard_bytes)
    )
    original = F.make_valid_utf8(F.col("row.text").cast("string"))
    deduplicated = F.when(
        original.isNotNull(),
        _remove_spans(original, length, whole_characters=True)["kept"].cast("string"),
    )
    joined = wrap_rows(docs).join(deltas.hint("shuffle_hash"), IDENTITY_COLUMNS, "left")
    return joined.select(
        F.col("row").withField("text", deduplicated).alias("row")
    ).select("row.*")
