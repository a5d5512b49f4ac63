"""Exact BM25 search over an inverted index that is sharded by document.

Each task indexes its own documents, so postings are never shuffled and common terms are spread across all shards.
Document frequencies and the mean document length are corpus-wide, which makes scores comparable across shards.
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
from matinee.llm.block_max import BlockMaxLists
from matinee.llm.corpus import doc_id, stored, materialise_step, text
from matinee.llm.sharded_search import Hits, get_score_lower_bounds, search_shards
from matinee.llm.words import iter_chunks, split_terms, iter_text_chunks

SHARD_BYTES = 36 << 20
# Each shard is decoded again for every query block, which costs as much as running a thousand long queries.
QUERY_BLOCK_BYTES = 48 << 20

# Weights are quantised to multiples of this value, so sums are exact and identical documents tie across shards.
_SCORE_RESOLUTION = 2.0**-30


class Bm25Index(NamedTuple):
    """Index shards (one per row) and corpus statistics."""

    shards: DataFrame
    documents: int
    mean_length: float

    def document_frequencies(self) -> DataFrame:
        """Return the document frequency ``df`` of each ``term`` hash."""
        shard_frequencies = self.shards.select(F.inline(F.arrays_zip("terms", "dfs")))
        return shard_frequencies.groupBy(F.col("terms").alias("term")).agg(
            F.sum("dfs").alias("df")
        )


class _Postings(NamedTuple):
    """Distinct term hashes in unsigned order, each with a posting list of text indices and term frequencies."""

    terms: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    frequencies: np.ndarray


def _build_postings(texts: pa.Array) -> _Postings:
    parts, chunk_start = [], 0
    for chunk in iter_text_chunks(texts):
        terms = split_terms(chunk)
        text_ids, term_ids, counts = terms.counts()
        parts.append(
            (
                arrays.hash_strings(terms.vocabulary)[term_ids],
                np.int32(chunk_start + text_ids),
                np.int32(counts),
            )
        )
        chunk_start += len(chunk)
    hashes, text_ids, counts = map(np.concatenate, zip(*parts))
    parts.clear()
    order = arrays.argsort_hashes(hashes)
    offsets = arrays.find_run_offsets(hashes[order])
    return _Postings(
        hashes[order[offsets[:-1]]].view(np.int64),
        offsets,
        text_ids[order],
        counts[order],
    )


def _build_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
    postings = _build_postings(rows["text"])
    lengths = np.bincount(postings.texts, postings.frequencies, len(rows)).astype(
        np.int64
    )
    # Order documents by their most frequent term, then by length. Clustering similar documents tightens block maxima.
    top_terms = np.zeros(len(rows), np.int64)
    np.maximum.at(
        top_terms,
        postings.texts,
        np.int64(postings.frequencies) << 32
        | arrays.offsets_to_run_ids(postings.offsets),
    )
    order = np.lexsort([lengths, top_terms & 0xFFFFFFFF])
    return pa.record_batch(
        {
            "ids": arrays.to_lists(rows["doc_id"].take(order)),
            "lengths": arrays.to_varints(lengths[order]),
            "terms": arrays.to_lists(postings.terms),
            "dfs": arrays.to_lists(np.diff(postings.offsets).astype(np.int32)),
            "postings": arrays.to_binary(
                np.argsort(order).astype(np.int32)[postings.texts]
            ),
            "frequencies": arrays.to_varints(postings.frequencies),
            "total_length": [lengths.sum()],
        }
    )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Bm25Index:
    """Index the terms from ``split_terms`` by their 64-bit hashes, in shards of about ``shard_bytes`` of text.

    Every row is a document, including duplicates. Documents without terms count in the statistics but never match.
    """
    schema = (
        "ids array<long>, lengths binary, terms array<long>, dfs array<int>, postings binary, frequencies binary, "
        "total_length long"
    )
    rows = docs.select(doc_id(), text())
    shards = stored(
        rows.mapInArrow(
            lambda batches: map(_build_shard, iter_chunks(batches, shard_bytes)), schema
        )
    )
    num_docs, total_length = shards.agg(
        F.sum(F.size("ids")), F.sum("total_length")
    ).first()
    return Bm25Index(
        shards, num_docs or 0, total_length / num_docs if total_length else 1.0
    )


def _build_query_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    postings = _build_postings(rows["text"])
    query_term_pairs = np.sort(
        np.int64(postings.texts) << 32 | arrays.offsets_to_run_ids(postings.offsets)
    )
    return pa.record_batch(
        {
            "query_ids": arrays.to_lists(rows["query_id"]),
            "vocabulary": arrays.to_lists(postings.terms),
            "query_terms": arrays.to_binary(query_term_pairs.astype(np.int32)),
            "query_sizes": arrays.to_varints(
                np.bincount(postings.texts, minlength=len(rows))
            ),
        }
    )


def _build_query_blocks(
    index: Bm25Index, queries: DataFrame, block_bytes: int
) -> DataFrame:
    """Group queries into blocks and attach their terms' document frequencies. Drop blocks with no indexed terms."""
    queries = stored(queries.select(F.col("query_id").cast("long"), text()))
    total_bytes = queries.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    schema = "query_ids array<long>, vocabulary array<long>, query_terms binary, query_sizes binary"
    blocks = stored(
        queries.repartition(math.ceil(1.1 * total_bytes / block_bytes))
        .mapInArrow(
            lambda batches: map(_build_query_block, iter_chunks(batches, block_bytes)),
            schema,
        )
        .withColumn("block", F.monotonically_increasing_id())
    )
    statistics = (
        blocks.select("block", F.posexplode("vocabulary").alias("place", "term"))
        .join(index.document_frequencies(), "term")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "df")).alias("statistics"))
    )
    return blocks.join(statistics, "block")


def _search_shard(
    pair: pa.RecordBatch, size: int, mean_length: float, k: int, k1: float, b: float
) -> Iterator[Hits]:
    def get_values(name: str) -> pa.Array:
        return pair[name][0].values

    terms = get_values("terms").to_numpy().view(np.uint64)
    shard_dfs = get_values("dfs").to_numpy()
    vocab_to_term_id = arrays.find_positions(
        terms, get_values("vocabulary").to_numpy().view(np.uint64)
    )
    vocab_ids, corpus_dfs = (
        get_values("statistics").field(name).to_numpy() for name in ("place", "df")
    )
    idf = np.zeros(len(terms) + 1)
    idf[vocab_to_term_id[vocab_ids]] = np.log1p(
        (size - corpus_dfs + 0.5) / (corpus_dfs + 0.5)
    )
    doc_indices = arrays.from_binary(pair["postings"], np.int32)[0]
    length_norms = k1 * (1 - b + b * arrays.from_varints(pair["lengths"]) / mean_length)
    weights = arrays.from_varints(pair["frequencies"]).astype(np.float64)
    weights /= weights + length_norms[doc_indices]
    weights *= np.repeat(idf[:-1] * (k1 + 1) / _SCORE_RESOLUTION, shard_dfs)
    weights = np.ceil(weights, out=weights).astype(np.int64)
    posting_lists = BlockMaxLists(
        arrays.lengths_to_offsets(shard_dfs),
        doc_indices,
        weights,
        pc.rank(get_values("ids")).to_numpy(),
    )
    query_term_ids = vocab_to_term_id[
        arrays.from_binary(pair["query_terms"], np.int32)[0]
    ]
    queries = np.split(
        query_term_ids, np.cumsum(arrays.from_varints(pair["query_sizes"]))[:-1]
    )
    hits = posting_lists.search(
        [query[query >= 0] for query in queries],
        k,
        get_score_lower_bounds(pair) / _SCORE_RESOLUTION,
    )
    return ((top_docs, scores * _SCORE_RESOLUTION) for top_docs, scores in hits)


def search(
    index: Bm25Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top k documents for each ``(query_id, text)`` row, with columns query_id, rank, doc_id and score.

    Each distinct query term contributes ``ln(1 + (N - df + 0.5) / (df + 0.5))`` times
    ``tf (k1 + 1) / (tf + k1 (1 - b + b length / mean length))``. Ties are broken by ascending id, nulls last.
    Only documents that share a term with the query match, so a null or empty query returns no rows. Duplicate
    queries each get their own results.
    """
    blocks = materialise_step(
        queries.sparkSession, partial(_build_query_blocks, index, queries, block_bytes)
    )
    search_fn = partial(
        _search_shard,
        size=index.documents,
        mean_length=index.mean_length,
        k=k,
        k1=k1,
        b=b,
    )
    return search_shards(
        index.shards, blocks, search_fn, k, with_floors=True
    ).withColumnRenamed("id", "doc_id")
