"""Check that jobs sharing a store, sequentially or concurrently, do not corrupt each other's tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matinee import cli, tables
from matinee.jobs.pages import get_movie_lists
from matinee.jobs.search import get_current_index
from matinee.jobs.statistics import current_statistics
from matinee.operators.lists import unpack_lists
from matinee.operators.live import ListSimilarity
from matinee.plans import live_sql, streams_sql
from matinee.sources.endpoints import Endpoint
from matinee.sources.feeds import FeedWriter, read_feed
from matinee.sources.store import Store, replace
from matinee.streaming.chain import start_live_site
from matinee.tables import (
    CHANGE_REQUESTS,
    HISTORY,
    LIVE_LISTS,
    RATING_EVENTS,
    RATINGS,
    USERS,
)
from tests.awkward_site import generate_edge_case_tables, write_parquet, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.overlap import submit_selected_cases
from tests.plain_site import reference_accounts, reference_ratings

INPUT_ROWS = generate_edge_case_tables()
MERGED_RATINGS = reference_ratings(INPUT_ROWS[RATINGS], INPUT_ROWS[RATING_EVENTS], [])


def run(store: Store, *commands: str) -> None:
    for command in commands:
        cli.main([*command.split(), "--source", store.root])


def assert_live_state_reflects_all_events(store: Store) -> None:
    history_sql = f"SELECT seq, uid, mid, score, ts, pos FROM ({streams_sql.RATING_HISTORY_STREAM})"
    assert_matches_sql(store.read(HISTORY), history_sql, store.root)
    recs_df = unpack_lists(store.read(LIVE_LISTS)).select("uid", "mid", "score", "rank")
    assert_matches_sql(recs_df, live_sql.STREAM_RECS_JOB, store.root)


def check_intake_then_recommender(store):
    run(store, "rating-intake", "recommend")
    assert_live_state_reflects_all_events(store)
    assert_rows_equal(store.read(tables.SERVICE_LOG), INPUT_ROWS[tables.SERVICE_LOG])


def check_parser_with_existing_feed(store):
    run(store, "parse-log")
    assert_rows_equal(store.read(RATING_EVENTS), INPUT_ROWS[RATING_EVENTS])
    assert_matches_sql(
        store.read(tables.LOGGED_EVENTS), streams_sql.LOGGED_EVENTS, store.root
    )
    write_parquet(Path(store.root, "foreign", "events.parquet"), RATING_EVENTS, [])
    for existing_path in (
        f"{store.root}/foreign",
        store.plain_path(tables.LOGGED_EVENTS),
        store.plain_path(RATING_EVENTS),
    ):
        with pytest.raises(FileExistsError):
            run(store, f"filter-log --sink parquet path={existing_path}")


def check_statistics_stream_across_merge(store):
    write_parquet(Path(store.root, "quiet", "rating_events.parquet"), RATING_EVENTS, [])
    stream_command = f"movie-statistics --feeds {store.root}/quiet"
    run(store, stream_command, "merge-ratings", stream_command)
    assert_rows_equal(
        store.read(tables.RATING_COUNTS),
        Counter(row[1] for row in MERGED_RATINGS).items(),
    )


def check_rating_layouts_match(store):
    run(store, "rewrite-ratings", "merge-ratings")
    assert_rows_equal(store.read(tables.RATINGS_BY_MOVIE), MERGED_RATINGS)
    run(store, "remove")
    assert assert_rows_equal(
        store.read(tables.RATINGS_BY_MOVIE), collect_sorted_rows(store.read(RATINGS))
    ) < len(MERGED_RATINGS)


def check_repeated_account_updates(store):
    run(store, "update-accounts", "update-accounts", "account-intake")
    expected_accounts, expected_statuses = reference_accounts(
        INPUT_ROWS[USERS],
        [row for row in INPUT_ROWS[CHANGE_REQUESTS] if row[1] != "remove_user"],
    )
    assert_rows_equal(store.read(USERS), expected_accounts)
    assert store.read(tables.REFUSED_ACCOUNTS).count() == sum(
        status != "accepted" for status in expected_statuses.values()
    )


def check_stored_results_after_source_changes(store):
    run(store, "statistics", "search-index", "merge-ratings")
    assert_rows_equal(
        current_statistics(store).counts,
        Counter(row[1] for row in MERGED_RATINGS).items(),
    )
    run(store, "remove")
    assert (
        get_current_index(store)
        .postings.join(store.read(tables.MOVIES), "mid", "left_anti")
        .isEmpty()
    )


def check_log_to_recs_pipeline_across_formats(store):
    payloads_endpoint = f"csv path={store.root}/payloads"
    events_endpoint = f"json path={store.root}/events"
    run(
        store,
        f"filter-log --sink {payloads_endpoint}",
        f"parse-log --payloads --log {payloads_endpoint} --sink {events_endpoint}",
    )
    run(store, f"recommend --events {events_endpoint}")
    recs_df = unpack_lists(store.read(LIVE_LISTS)).select(
        "uid", "mid", "score", "rank", "trigger_seq"
    )
    assert_matches_sql(recs_df, live_sql.LOG_TO_RECS_STREAM, store.root)


def check_three_concurrent_live_streams(store):
    feed_store = Store(store.spark, f"{store.root}/incoming")
    similarity = ListSimilarity(get_movie_lists(store))
    log_endpoint = Endpoint("orc", {"path": f"{store.root}/log"})
    for parts in ([0, 1], [2]):
        for part in parts:
            path = Path(feed_store.plain_path(RATING_EVENTS), f"{part}.parquet")
            write_parquet(path, RATING_EVENTS, INPUT_ROWS[RATING_EVENTS][part::3])
        queries = start_live_site(
            read_feed(feed_store, RATING_EVENTS, 1),
            store,
            store,
            similarity,
            log_endpoint,
            live=True,
        )
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    assert_live_state_reflects_all_events(store)
    assert_rows_equal(store.read(RATINGS), MERGED_RATINGS)
    assert store.read(tables.RATING_PAYLOADS).count() == len(INPUT_ROWS[RATING_EVENTS])


def check_removed_movie_replaced_by_next_neighbour(store):
    neighbour_rows = [
        (1, [(mid, 1 - mid / 1000) for mid in range(101, 123)]),
        *((mid, [(1, 0.75)]) for mid in range(101, 123)),
    ]
    feeds = {
        RATING_EVENTS: [(1, 900, 1, 4.0, 10)],
        CHANGE_REQUESTS: [(1, "remove_movie", None, None, 105, "", "", 9)],
    }
    write_tables(Path(store.root), feeds | {tables.MOVIE_NEIGHBOURS: neighbour_rows})
    run(store, "all-changes")
    assert_rows_equal(
        store.read(LIVE_LISTS).select("recs"),
        [([(mid, 3.0) for mid in range(101, 122) if mid != 105],)],
    )


@pytest.fixture(scope="module")
def played(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shared")
    yield from submit_selected_cases(
        request,
        lambda sequence: sequence(
            Store(spark, write_tables(root / sequence.__name__, INPUT_ROWS))
        ),
    )


@pytest.mark.parametrize("crash_after_writing", [False, True])
def test_output_is_exactly_once_after_crash_and_restart(
    awkward, store, monkeypatch, crash_after_writing
):
    original_append = FeedWriter.append
    command = ["filter-log", "--source", awkward.root, "--target", store.root]

    def failing_append(*args):
        if crash_after_writing:
            original_append(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FeedWriter, "append", failing_append)
        cli.main(command)
    cli.main(command)
    assert_matches_sql(
        store.read(tables.RATING_PAYLOADS), streams_sql.LOG_FILTER_JOB, awkward.root
    )
