"""Tests for live recommendations when the neighbour lists are too large to broadcast."""

import numpy as np
import pytest

from matinee.operators import evidence, live
from matinee.operators.lists import sort_lists
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.tables import MOVIE_NEIGHBOURS, RATING_EVENTS, RATINGS
from tests.awkward_site import write_tables
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    measure_shuffle_bytes,
    collect_stage_metrics,
)


def test_non_broadcast_scores_match_broadcast_without_shuffling_every_pair(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    mids = rng.integers(-(2**62), 2**62, 300).tolist()
    neighbour_rows = [
        (
            mid,
            [
                (neighbour_mid, 0.75)
                for neighbour_mid in rng.choice(mids, 25, replace=False).tolist()
            ],
        )
        for mid in mids
    ]
    events = [
        (seq, seq % 300, mid, seq % 7 / 2 + 1, seq)
        for seq, mid in enumerate(rng.choice(mids, 6600).tolist())
    ]
    tables = {
        MOVIE_NEIGHBOURS: neighbour_rows,
        RATING_EVENTS: events,
        RATINGS: [(0, mids[0], 3.0, 0)],
    }
    neighbours_df, *rating_dfs = map(
        Store(spark, write_tables(tmp_path, tables)).read, tables
    )
    history_df, seen_df = live.build_user_state(*rating_dfs)
    broadcast_similarity = live.ListSimilarity(sort_lists(neighbours_df))
    candidates_df = materialize(
        live.get_unseen_candidates(history_df, seen_df, broadcast_similarity)
    )
    expected = collect_sorted_rows(
        live.rescore_candidates(candidates_df, history_df, broadcast_similarity)
    )

    monkeypatch.setattr(live, "MAX_BROADCAST_ENTRIES", 0)
    shuffle_similarity = live.ListSimilarity(sort_lists(neighbours_df))
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_rows_equal(
            live.rescore_candidates(candidates_df, history_df, shuffle_similarity),
            expected,
        ),
    )
    assert expected
    assert 0 < shuffle_bytes < 300 * live.CANDIDATE_COUNT * live.RECENT_COUNT * 8


def test_long_lists_are_not_replicated_to_every_event_block(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(evidence, "BLOCK_EVENTS", 240)
    rng = np.random.default_rng(0)
    mids = rng.integers(-(2**62), 2**62, 2000).tolist()
    similarities = {
        mid: dict(zip(mids, rng.random(2000).tolist())) for mid in range(100)
    }
    tables = {
        MOVIE_NEIGHBOURS: [
            (mid, list(entries.items())) for mid, entries in similarities.items()
        ]
    }
    neighbours_df = Store(spark, write_tables(tmp_path, tables)).read(MOVIE_NEIGHBOURS)
    rows = [
        (uid, [99, *rng.choice(99, 4, replace=False).tolist()], [(mids[uid], 4.0)])
        for uid in range(200)
    ]
    schema = "uid bigint, mids array<bigint>, recent array<struct<rated_mid: bigint, rated_score: double>>"
    events_df = materialize(spark.createDataFrame(rows, schema))
    expected = [
        (uid, mid, similarities[mid][mids[uid]], 4.0)
        for uid, candidates, _ in rows
        for mid in candidates
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_rows_equal(
            evidence.lookup_evidence(events_df, neighbours_df), expected
        ),
    )
    assert 0 < shuffle_bytes < 2 * 16 * 100 * 2000


@pytest.mark.parametrize("module", [live, evidence], ids=["nearest movies", "evidence"])
def test_batched_lookup_reduces_peak_shuffle_size_with_same_results(
    spark, monkeypatch, module
):
    recs_expr = "transform(sequence(0L, 1999L), n -> struct(n AS mid, 1D / (1 + id * pi() + n) AS score)) AS recs"
    neighbours_df = materialize(
        spark.range(60).selectExpr("id AS mid", "0 AS start", recs_expr)
    )
    requests_df = spark.range(60).selectExpr("id AS trigger_mid", "2 AS depth")
    recent_expr = "array(struct(7L AS rated_mid, 4D AS rated_score)) AS recent"
    events_df = materialize(
        spark.range(60).selectExpr(
            "id AS uid", "array(id, 59 - id) AS mids", recent_expr
        )
    )
    results = []

    def run_lookup() -> None:
        if module is live:
            results.append(
                collect_sorted_rows(
                    live.ListSimilarity(neighbours_df).nearest(requests_df)
                )
            )
        else:
            results.append(
                collect_sorted_rows(evidence.lookup_evidence(events_df, neighbours_df))
            )

    unbatched_peak_bytes = max(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, run_lookup)
    )
    monkeypatch.setattr(module, "WAVE_ENTRIES", 40_000)
    batched_peak_bytes = max(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, run_lookup)
    )
    assert batched_peak_bytes < unbatched_peak_bytes / 2
    assert results[0] == results[1] and len(results[0]) == 120
