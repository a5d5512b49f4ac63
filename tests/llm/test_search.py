"""Tests for BM25 and vector search against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from matinee.llm import arrays, bm25, neighbours, queries, sharded_search
from matinee.llm.block_max import BlockMaxLists
from matinee.llm.sharded_search import get_score_lower_bounds
from tests.llm.corpora import sort_rows, corpus, make_edge_case_rows, generate_text

VECTOR_SCHEMA = "vec_id long, embedding array<double>, score string"


def rank_top_k(query_id: int | None, scores: list[tuple], k: int) -> list[tuple]:
    top_hits = sorted(
        scores, key=lambda hit: (-round(hit[1], 9), hit[0] is None, hit[0] or 0)
    )[:k]
    return [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]


def assert_same_hits(actual, expected: list[tuple]) -> None:
    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def reference_bm25(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_doc_length = sum(counts.total() for _, counts in docs) / len(docs)

    def score_document(matched_terms: set, counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return math.fsum(
            idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
            for term in matched_terms
        )

    hits = []
    for query_id, query_terms in (
        (query_id, count_terms(text).keys()) for query_id, text in query_rows
    ):
        scores = [
            (doc_id, score_document(query_terms & counts.keys(), counts))
            for doc_id, counts in docs
        ]
        hits += rank_top_k(query_id, [hit for hit in scores if hit[1] > 0], k)
    return hits


def reference_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    matrix = np.array([row[1] for row in rows])
    hits = []
    for query_id, vector, *_ in query_rows:
        scores = zip((row[0] for row in rows), (matrix @ vector).tolist())
        hits += rank_top_k(
            query_id,
            [hit for hit in scores if hit[0] != query_id or query_id is None],
            k,
        )
    return hits


@pytest.mark.parametrize("size", [4000, 1 << 24])
def test_bm25_matches_reference_on_edge_cases_and_ties_across_shard_sizes(
    spark, monkeypatch, size
):
    monkeypatch.setattr(sharded_search, "_FAN_IN", 4)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 10 + doc_id % 50)) for doc_id in range(100, 400)
    ]
    rows += [(doc_id, generate_text(0, 30)) for doc_id in range(400, 550)]
    query_rows = (
        [row for row in make_edge_case_rows() if row[0] != 2]
        + rows[20::30]
        + [(1000, "KA, ka!"), (1001, "unheard")]
    )
    queries_df = corpus(spark, query_rows).withColumnRenamed("doc_id", "query_id")
    actual_df = bm25.search(
        bm25.build_index(corpus(spark, rows), size),
        queries_df,
        k=5,
        block_bytes=20 * size,
    )
    assert_same_hits(actual_df, reference_bm25(rows, query_rows, 5))


def test_bm25_returns_no_hits_when_no_terms_match(spark):
    queries_df = corpus(
        spark, [(1, "word"), (2, None)], partitions=1
    ).withColumnRenamed("doc_id", "query_id")
    for rows in ([], [(1, None)], [(1, "other")]):
        assert (
            bm25.search(bm25.build_index(corpus(spark, rows)), queries_df).collect()
            == []
        )


def test_block_max_pruning_skips_most_documents():
    rng = np.random.default_rng(0)
    matrix = rng.geometric(0.3, (30, 8000)) * (
        rng.random((30, 8000)) < 1 / np.arange(1, 31)[:, None]
    )
    terms, documents = np.nonzero(matrix)
    offsets = arrays.lengths_to_offsets(np.bincount(terms))
    posting_lists = BlockMaxLists(
        offsets, documents, matrix[terms, documents], np.arange(8000)
    )
    query_batch = [rng.choice(30, 4, replace=False) for _ in range(50)]
    for query, (top_docs, _) in zip(
        query_batch, posting_lists.search(query_batch, 10), strict=True
    ):
        assert (
            top_docs.tolist()
            == np.argsort(-matrix[query].sum(0), kind="stable")[:10].tolist()
        )
    assert posting_lists.scored < 0.1 * 50 * 8000


def test_score_lower_bound_prunes_most_documents_and_keeps_ties():
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 30, (200, 4000)) * (
        rng.random((200, 4000)) < 0.2 / np.arange(1, 201)[:, None] ** 0.5
    )
    terms, documents = np.nonzero(matrix)
    posting_lists = BlockMaxLists(
        arrays.lengths_to_offsets(np.bincount(terms)),
        documents,
        matrix[terms, documents],
        np.arange(4000),
    )
    query_batch = [rng.choice(200, 40, replace=False) for _ in range(200)]
    exact_scores = np.array([matrix[query].sum(0) for query in query_batch])
    lower_bounds = exact_scores.max(axis=1) + np.arange(200) % 2
    for doc_scores, lower_bound, (top_docs, _) in zip(
        exact_scores,
        lower_bounds,
        posting_lists.search(query_batch, 10, lower_bounds),
        strict=True,
    ):
        assert top_docs.tolist() == np.flatnonzero(doc_scores >= lower_bound).tolist()
    assert posting_lists.scored < 200


def test_score_lower_bound_propagates_from_initial_shards(spark):
    def fake_search(pair):
        yield np.array([0]), np.array(
            [2.0 if get_score_lower_bounds(pair)[0] == 1 else 1.0]
        )

    shards_df = spark.createDataFrame(
        [([doc_id],) for doc_id in range(25)], "ids array<long>"
    )
    query_blocks_df = spark.createDataFrame(
        [(0, [7])], "block long, query_ids array<long>"
    ).coalesce(1)
    assert [
        hit.score
        for hit in sharded_search.search_shards(
            shards_df, query_blocks_df, fake_search, 2, True
        ).collect()
    ] == [2.0, 2.0]


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_pruning_distinguishes_scores_beyond_float32_precision(k):
    rng = np.random.default_rng(1)
    term_densities = np.repeat([1.0, 0.5, 0.15, 0.01], 3)[:, None]
    matrix = (2**35 + rng.integers(0, 3, (12, 3001))) * (
        rng.random((12, 3001)) < term_densities
    )
    terms, documents = np.nonzero(matrix)
    tie_ranks = rng.permutation(3001)
    posting_lists = BlockMaxLists(
        arrays.lengths_to_offsets(np.bincount(terms)),
        documents,
        matrix[terms, documents],
        tie_ranks,
    )
    query_batch = [rng.choice(12, i % 13, replace=False) for i in range(150)]
    for query, (top_docs, scores) in zip(
        query_batch, posting_lists.search(query_batch, k), strict=True
    ):
        exact_scores = matrix[query].sum(0)
        expected = np.lexsort([tie_ranks, -exact_scores])[
            : min(k, np.count_nonzero(exact_scores))
        ]
        assert (
            top_docs.tolist() == expected.tolist()
            and scores.tolist() == exact_scores[expected].tolist()
        )


def test_bm25_query_matches_reference_on_sample_data(spark, data_root):
    rows = sort_rows(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select(
            "doc_id", "text"
        )
    )
    expected = reference_bm25(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_hits(queries.bm25_top_documents(spark, f"{data_root}/sf0.01"), expected)


def test_inverted_files_compute_footrule_distance():
    prefixes = np.array(
        [np.random.default_rng(seed).permutation(12)[:5] for seed in range(40)]
    )
    members, positions = np.divmod(np.argsort(prefixes.ravel()), 5)
    inverted_files = neighbours.InvertedFiles(
        np.bincount(prefixes.ravel()), members, positions, 40
    )
    ranks = np.full((40, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    assert (
        inverted_files.footrule(prefixes[3]).tolist()
        == np.abs(ranks - ranks[3]).sum(axis=1).tolist()
    )


def test_nearest_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(vec_id, [1.0, 0.0], "x") for vec_id in (7, 3, 5, 3)] + [
        (1, [-2.0, 1.0], "x"),
        (None, [1.0, 0.0], "x"),
    ]
    invalid_rows = [
        (9, vector, "x")
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 1.0],
            [-math.inf, 1.0],
        )
    ]
    vectors_df = spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    actual_df = neighbours.nearest(
        neighbours.build_index(vectors_df, shard_rows=2), vectors_df
    )
    assert_same_hits(actual_df, reference_neighbours(valid_rows, valid_rows, 20))


@pytest.mark.parametrize("shape", ["even", "unequal lengths", "one tight cluster"])
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 32))
    if shape == "unequal lengths":
        matrix *= rng.lognormal(0, 0.7, (6000, 1))
    if shape == "one tight cluster":
        matrix[:2000] = matrix[0] + 0.02 * matrix[:2000]
    rows = [(vec_id, vector, "x") for vec_id, vector in enumerate(matrix.tolist())]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual_df = neighbours.nearest(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )
    exact_df = spark.createDataFrame(
        reference_neighbours(rows, rows[::100], 20), actual_df.schema
    )
    assert neighbours.compute_recall(actual_df, exact_df) >= 0.9


def test_large_group_of_duplicate_vectors_does_not_reduce_recall(spark):
    matrix = np.random.default_rng(0).normal(size=(8000, 32))
    matrix[2000:] = matrix[0]
    dot_products = matrix[:2000] @ matrix[:2000].T
    n_above_duplicates = (dot_products > dot_products[:, :1]).sum(axis=1)
    rows = [(vec_id, vector, "x") for vec_id, vector in enumerate(matrix.tolist())]
    index = neighbours.build_index(spark.createDataFrame(rows, VECTOR_SCHEMA))

    nearby_rows = [
        rows[vec_id]
        for vec_id in np.flatnonzero(
            (n_above_duplicates > 21) & (n_above_duplicates < 50)
        )
    ]
    actual_df = neighbours.nearest(
        index, spark.createDataFrame(nearby_rows, VECTOR_SCHEMA)
    )
    assert (
        neighbours.compute_recall(
            actual_df,
            spark.createDataFrame(
                reference_neighbours(rows, nearby_rows, 20), actual_df.schema
            ),
        )
        >= 0.99
    )
    duplicate_rows = [rows[0], rows[2003], rows[7999]]
    actual_df = neighbours.nearest(
        index, spark.createDataFrame(duplicate_rows, VECTOR_SCHEMA)
    )
    assert_same_hits(actual_df, reference_neighbours(rows, duplicate_rows, 20))


def test_vector_query_has_exact_scores_and_high_recall_on_sample_data(spark, data_root):
    rows = sort_rows(
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select(
            "vec_id", "embedding"
        )
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in reference_neighbours(
            rows, [row for row in rows if row[0] % 20 == 0], 20
        )
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in queries.nearest_vectors(
            spark, f"{data_root}/sf0.1"
        ).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in actual.keys() & expected.keys()
    )
