"""Tests for SimHash fingerprints, Hamming distance search and connected components against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from matinee.llm import queries
from matinee.llm.components import connected_components
from matinee.llm.hamming import allocate_thresholds, group_bits, find_hamming_links
from matinee.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    sort_rows,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_within_distance(fingerprints: set[int], max_distance: int) -> dict:
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = cluster_within_distance({value for _, value in fingerprints}, 2)
    doc_roots = [
        (doc_id, roots[value]) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (member_id for member_id, root in doc_roots if root == roots[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark):
    rows = make_edge_case_rows() + [
        (100 + i, f"{generate_text(9, 900)} edit {i}") for i in range(40)
    ]
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(rows)
    ]
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 100})
        > 1
    )
    assert sort_rows(near_duplicate_groups(corpus(spark, rows))) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_limit"),
    [(2, 2, 32), (2, 3, 10**6), (3, 4, 4), (0, 1, 32)],
)
def test_hamming_links_yield_same_components_as_all_pairs_search(
    spark, distance, partitions, bucket_limit
):
    rng, fingerprints = random.Random(1), set()
    for bit_width, cluster_size in [(64, 300), *[(64, 6)] * 40, *[(14, 3)] * 60]:
        cluster = [rng.getrandbits(bit_width)]
        while len(cluster) < cluster_size:
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        fingerprints.update(map(signed, cluster))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_links(
        fingerprints_df, distance, partitions, bucket_limit
    ).collect()
    assert all(hamming_distance(*edge) <= distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_within_distance(fingerprints, distance)


def test_allocate_thresholds_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for column, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[
                [0, 1, 2], np.add(allocation, 1), column
            ].sum(),
        )


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = group_bits(np.where(group_ids[:, None] == group_ids, -0.8, 0.01), 4)
    assert sorted(sorted(group) for group in map(list, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_connected_components_handles_long_chains_hubs_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (-3, -4),
        (-4, -3),
        (777, 777),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        spark.createDataFrame([*edges, (None, 9)], "a long, b long")
    )
    assert sort_rows(actual_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in (1, 2, 3))
    whitespace_variant = text_a.replace(" ", "\t ")
    rows = [
        (4, text_a),
        (4, text_a),
        (9, whitespace_variant),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (6, ""),
        (5, None),
    ]
    expected = [(4, text_a), (4, text_b), (None, text_c), (5, None)]
    assert sort_rows(
        drop_near_duplicates(corpus(spark, rows))
    ) == with_conflicting_columns(expected)


def test_simhash_query_matches_reference_on_sample_data(spark, data_root):
    rows = sort_rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
            "doc_id", "text"
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(rows)
    ]
    assert sort_rows(
        queries.simhash_groups(spark, f"{data_root}/sf0.001")
    ) == sort_rows(expected)
