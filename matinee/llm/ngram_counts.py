"""Exact corpus-wide n-gram counts, joined back to the tokens that need them.

The corpus is tokenised into blocks. Each block sends its distinct n-grams, with their local counts, to shards
partitioned by n-gram hash. A shard sums the counts and responds with only the totals, in request order. Even the
most frequent word therefore costs one entry per block, the counts are never broadcast or collected, and both block
and shard tasks have a fixed size. Entries are shuffled packed, one row per block and shard, at about nine bytes each.

N-grams are identified by a 64-bit hash. With 10^12 distinct n-grams, one in 18 million collides and shares its count.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.corpus import doc_id, stored, text
from matinee.llm.words import iter_chunks, split_on_whitespace
from matinee.session import parallelism

BLOCK_BYTES = 6 << 20
_BYTES_PER_TOKEN = 6
_START_TOKEN_HASH = np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class TokenBlock:
    """A block of tokenised documents, each consisting of its words followed by one end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids: pa.Array = row["doc_ids"][0].values
        self.training: np.ndarray = row["training"][0].values.to_numpy(
            zero_copy_only=False
        )
        self.offsets = arrays.lengths_to_offsets(arrays.from_varints(row["lengths"]))
        self.owners = arrays.offsets_to_run_ids(self.offsets).astype(np.int32)
        self._tokens = arrays.from_binary(row["vocabulary"], np.uint64)[0][
            arrays.from_varints(row["tokens"])
        ]

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def sorted_grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the n-grams ending at each token, and the token index of each."""
        hashes = self._tokens
        for _ in range(n - 1):
            hashes = arrays.mix64(
                self.previous(hashes, _START_TOKEN_HASH) * _HASH_MULTIPLIER
                + self._tokens
            )
        sort_indices = arrays.argsort_hashes(hashes)
        return hashes[sort_indices], sort_indices

    def counts(self, n: int, totals: np.ndarray, without_own: bool) -> np.ndarray:
        """Return the training count of the n-gram at each token, optionally excluding the token's own document."""
        hashes, sort_indices = self.sorted_grams(n)
        sorted_counts = np.repeat(totals, np.diff(arrays.find_run_offsets(hashes)))
        if without_own:
            doc_indices = self.owners[sort_indices]
            in_doc_counts = np.diff(arrays.find_run_offsets(hashes, doc_indices))
            sorted_counts -= (
                np.repeat(in_doc_counts, in_doc_counts) * self.training[doc_indices]
            )
        counts = np.empty_like(sorted_counts)
        counts[sort_indices] = sorted_counts
        return counts


class TrainingTotals(NamedTuple):
    """Document, token and distinct token counts of the training set."""

    documents: int
    tokens: int
    distinct_tokens: int


class NgramCounts(NamedTuple):
    """A tokenised corpus and the training counts of each block's n-grams up to ``order``."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the per-order totals of its distinct n-grams."""
        order = self.order
        num_partitions = parallelism(self.blocks.sparkSession)

        def apply_to_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            totals_by_order = (
                responses["totals"].filter(responses["n"].to_numpy() == n)
                for n in range(1, order + 1)
            )
            return func(
                TokenBlock(row),
                [arrays.from_varints(totals) for totals in totals_by_order],
            )

        blocks, responses = (
            df.repartition(num_partitions, "block").groupBy("block")
            for df in (self.blocks, self.answers)
        )
        return blocks.cogroup(responses).applyInArrow(apply_to_block, schema)


def _tokenise_into_blocks(
    docs: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, block_bytes):
            words = split_on_whitespace(chunk["text"])
            # Words are never empty, so the empty string can represent the end token.
            vocabulary = pa.concat_arrays([pa.array([""]), words.vocabulary])
            lengths = np.diff(words.offsets) + 1
            is_training = chunk["training"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_lists(chunk["doc_id"]),
                    "training": arrays.to_lists(chunk["training"]),
                    "lengths": arrays.to_varints(lengths),
                    "tokens": arrays.to_varints(
                        np.insert(words.ids + 1, words.offsets[1:], 0)
                    ),
                    "vocabulary": arrays.to_binary(arrays.hash_strings(vocabulary)),
                    "size": [lengths.sum()],
                    "train_documents": [is_training.sum()],
                    "train_tokens": [lengths[is_training].sum()],
                }
            )

    schema = (
        "doc_ids array<long>, training array<boolean>, lengths binary, tokens binary, vocabulary binary, "
        "size long, train_documents long, train_tokens long"
    )
    flagged_docs = docs.select(
        doc_id(), text(), training.eqNullSafe(True).alias("training")
    )
    return stored(
        flagged_docs.mapInArrow(tokenise, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _build_count_requests(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = TokenBlock(row)
            hashes, sort_indices = block.sorted_grams(n)
            run_offsets = arrays.find_run_offsets(hashes)
            distinct_hashes = hashes[run_offsets[:-1]]
            shard_ids = ((distinct_hashes >> 32) * np.uint64(num_shards) >> 32).view(
                np.int64
            )
            shard_offsets = arrays.find_run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(shard_offsets) - 1),
                    "shard": shard_ids[shard_offsets[:-1]],
                    "grams": arrays.to_binary(distinct_hashes, shard_offsets),
                    "counts": arrays.to_varints(
                        arrays.sum_runs(
                            block.training[block.owners[sort_indices]], run_offsets
                        ),
                        shard_offsets,
                    ),
                }
            )

    return blocks.mapInArrow(
        build_requests, "block long, shard long, grams binary, counts binary"
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Return one shard's totals for each block. The first row also holds its number of distinct training n-grams."""
    hashes, block_offsets = arrays.from_binary(questions["grams"], np.uint64)
    sort_indices = arrays.argsort_hashes(hashes)
    run_offsets = arrays.find_run_offsets(hashes[sort_indices])
    sums = arrays.sum_runs(
        arrays.from_varints(questions["counts"])[sort_indices], run_offsets
    )
    totals = np.empty(len(hashes), np.int64)
    totals[sort_indices] = np.repeat(sums, np.diff(run_offsets))
    num_seen = np.zeros(len(questions), np.int64)
    num_seen[0] = np.count_nonzero(sums)
    response_columns = {
        "totals": arrays.to_varints(totals, block_offsets),
        "seen": num_seen,
    }
    return pa.table(
        {name: questions[name] for name in ("block", "shard")} | response_columns
    )


def count_ngrams(
    docs: DataFrame, training: Column, order: int, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams up to ``order`` in the rows where ``training`` is true, and look them up for all rows.

    Orders are shuffled one at a time, which bounds the disk space used by shuffle files.
    """
    blocks = _tokenise_into_blocks(docs, training, block_bytes)
    sums = blocks.agg(
        F.sum("size"), F.sum("train_documents"), F.sum("train_tokens")
    ).first()
    total_tokens, train_documents, train_tokens = (value or 0 for value in sums)
    spark = docs.sparkSession
    num_shards = max(
        math.ceil(total_tokens * _BYTES_PER_TOKEN / block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    responses = [
        stored(
            _build_count_requests(blocks, n, num_shards)
            .repartition(parallelism(spark), "shard")
            .groupBy("shard")
            .applyInArrow(
                _resolve_count_requests,
                "block long, shard long, totals binary, seen long",
            )
            .withColumn("n", F.lit(n))
        )
        for n in range(1, order + 1)
    ]
    totals = TrainingTotals(
        train_documents, train_tokens, responses[0].agg(F.sum("seen")).first()[0] or 0
    )
    return NgramCounts(blocks, reduce(DataFrame.unionByName, responses), order, totals)
