"""Tests for site-wide jobs and the CLI."""

import inspect

import pytest

from matinee import cli
from matinee.jobs import offline, pages
from matinee.plans.loading_sql import LOAD_MOVIES, LOAD_USERS
from matinee.plans.statistics_sql import GENRE_TOP_LISTS
from matinee.plans.streams_sql import LOG_FILTER_JOB
from matinee.sources.store import Store, replace
from matinee.tables import (
    CHANGE_REQUESTS,
    MOVIE_FACTORS,
    MOVIES,
    RATING_COUNTS,
    RATING_EVENTS,
    RATING_PAYLOADS,
    RATINGS,
    SIMILAR_LISTS,
    USER_FACTORS,
)
from tests.awkward_site import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plain_site import reference_ratings

INPUT_ROWS = generate_edge_case_tables()


def publish_uniform_similarity_model(store: Store, movie_count: int) -> None:
    """Publish a model with identical factors, so all movies tie on similarity and are ordered by ID."""
    factors_df = store.spark.createDataFrame(
        [(mid, [1.0, 0.0]) for mid in range(movie_count)], MOVIE_FACTORS.schema
    )
    store.commit(
        replace(MOVIE_FACTORS, factors_df),
        replace(USER_FACTORS, factors_df.withColumnRenamed("mid", "uid")),
    )


def lengths(lists_df) -> set[int]:
    return {len(row.recs) for row in lists_df.collect()}


def test_short_or_stale_closest_lists_are_ignored(store):
    publish_uniform_similarity_model(store, 9)
    offline.refresh_similar_lists(store, store)
    offline.refresh_closest_lists(store, store, 3)
    assert lengths(store.read(SIMILAR_LISTS)) == {8} and lengths(
        pages.get_page_lists(store, 5)
    ) == {5}
    publish_uniform_similarity_model(store, 12)
    assert (
        lengths(pages.get_movie_lists(store)) == {11}
        and pages.get_page_lists(store, 3).count() == 12
    )


def test_cli_runs_batch_and_streaming_jobs(awkward, store):
    path_args = ["--source", awkward.root, "--target", store.root]
    cli.main(["merge-ratings", *path_args])
    cli.main(["merge-ratings", *path_args])
    cli.main(["compact", "--source", store.root])
    assert len(store.paths(RATINGS)) == 1
    assert_rows_equal(
        store.read(RATINGS),
        reference_ratings(INPUT_ROWS[RATINGS], INPUT_ROWS[RATING_EVENTS], []),
    )
    cli.main(["filter-log", *path_args])
    assert_matches_sql(store.read(RATING_PAYLOADS), LOG_FILTER_JOB, awkward.root)


def test_cli_saves_named_query_result(spark, awkward, store, capsys):
    cli.main(
        [
            "query",
            "statistics.genre_top_lists",
            "--source",
            awkward.root,
            "--target",
            store.root,
            "--save",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(capsys.readouterr().out.strip()),
        GENRE_TOP_LISTS,
        awkward.root,
    )


@pytest.mark.parametrize("command", cli.BATCH_JOBS | cli.STREAMING_JOBS)
def test_command_arguments_match_job_signature(command):
    job, *arg_names = (cli.BATCH_JOBS | cli.STREAMING_JOBS)[command]
    inspect.signature(job).bind(**dict.fromkeys(["target", *arg_names]))
