"""Check queries on a synthetic three-movie dataset against hand-computed results."""

from math import log, log2

import pytest

from matinee import tables
from matinee.jobs.pages import refresh_personal_shelves
from matinee.operators.backtest import compute_shelf_accuracy
from matinee.operators.statistics import movie_statistics
from matinee.plans import search
from matinee.sources.store import Store
from tests.awkward_site import write_tables
from tests.comparison import assert_rows_equal

MOVIES = [
    (1, "red sea", "a storm", None, "2001-01-01", None, None, "Drama", None, None),
    (2, "red red sky", None, None, "2003-01-01", None, None, "War", None, None),
    (3, "calm", "red boat on ice", None, "2002-01-01", None, None, "Crime", None, None),
]
SITE_ROWS = {
    tables.MOVIES: MOVIES,
    tables.USERS: [
        ("ann", 10, False, ["War"], 5),
        ("ann2", 10, True, [], 3),
        ("bo", 20, False, ["Drama"], 7),
    ],
    tables.RATINGS: [
        (10, 1, 4.0, 100),
        (10, 1, 2.0, 200),
        (99, 2, 7.0, None),
        (99, 8, None, 50),
    ],
    tables.TAGS: [(10, 1, "slow", 1), (20, 1, "", None), (10, 8, "lost", 2)],
    tables.RATING_EVENTS: [
        (1, 10, 1, 5.0, 300),
        (2, 30, 1, 4.0, 310),
        (3, 30, 3, 4.0, 320),
        (4, 30, 8, 1.0, 330),
    ],
    tables.MOVIE_NEIGHBOURS: [
        (1, [(3, 0.7), (2, 0.9)]),
        (2, [(1, 0.8)]),
        (3, [(1, 0.75)]),
    ],
    tables.USER_FACTORS: [(10, [1.0, 0.0])],
    tables.MOVIE_FACTORS: [(1, [2.0, 0.0]), (2, [-1.0, 1.0]), (3, [3.0, 1.0])],
    tables.PAGE_REQUESTS: [
        (1, "info", None, 1, None, None, 0),
        (2, "info", None, 8, None, None, 0),
        (3, "login", "bo", None, None, None, 0),
        (4, "login", "Bo", None, None, None, 0),
        (5, "tag", None, 1, None, None, 0),
        (6, "mytag", "ann", 1, None, None, 0),
        (7, "search", None, None, "RED!", None, 0),
        (8, "genres", None, None, "drima", None, 0),
    ],
}


def bm25(
    doc_count: int, doc_freq: int, term_freq: int, doc_length: int, mean_length: float
) -> float:
    return round(
        log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        * 2.2
        * term_freq
        / (term_freq + 0.3 + 0.9 * doc_length / mean_length),
        6,
    )


# BM25 scores for "red", which appears in two of the three names and one of the two descriptions.
RED_BM25_SCORES = {
    1: bm25(3, 2, 1, 2, 2),
    2: bm25(3, 2, 2, 3, 2),
    3: bm25(2, 1, 1, 4, 3),
}
MOVIE_DETAILS = {
    1: ("red sea", "Drama", 3.0),
    2: ("red red sky", "War", 7.0),
    3: ("calm", "Crime", 0.0),
}

# User 10's latest rating is a 5 for movie 1, giving live scores of 4 for movie 2 and 3.75 for movie 3.
USER_10_SHELVES = [
    ("guess", 2, 1, "stream", 0.4 * 4.0),
    ("guess", 3, 2, "stream", 0.4 * 3.75),
    ("wish", 3, 1, "model", 3.0),
    ("wish", 1, 2, "model", 2.0),
]
EXPECTED_SHELVES = [
    (name, *entry, *MOVIE_DETAILS[entry[1]])
    for name in ("ann", "ann2")
    for entry in USER_10_SHELVES
] + [
    ("bo", shelf, 1, 1, "genre", 3.0, *MOVIE_DETAILS[1]) for shelf in ("guess", "wish")
]
EXPECTED_VIOLATIONS = {
    ("ratings", 4): dict(
        unknown_user=2,
        unknown_movie=1,
        null_score=1,
        score_out_of_range=1,
        null_ts=1,
        repeated_key=1,
    ),
    ("movie_tags", 3): dict(unknown_user=0, unknown_movie=1, missing_tag=1, null_ts=1),
    ("app_users", 3): dict(repeated_key=1),
}
UNKNOWN_USER_FIELDS = (False, None, None, None, None)


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), SITE_ROWS)


def test_shelves_have_requested_length(spark, site_dir, store):
    refresh_personal_shelves(Store(spark, site_dir), store, num=1)
    assert_rows_equal(
        store.read(tables.PERSONAL_SHELVES),
        [row for row in EXPECTED_SHELVES if row[3] == 1],
    )


def test_shelf_accuracy_includes_empty_shelves_and_excludes_accounts_without_likes(
    spark,
):
    accounts_df = spark.createDataFrame(
        [(1, [5, 6, 7]), (2, []), (3, [9])], "uid bigint, mids array<bigint>"
    )
    likes_df = spark.createDataFrame([(1, 6), (1, 8), (2, 5)], "uid bigint, mid bigint")
    ndcg = 1 / log2(3) / (1 + 1 / log2(3))
    assert_rows_equal(
        compute_shelf_accuracy(accounts_df, {"only": "mids"}, likes_df),
        [("only", 2, 1, 3, 1 / 12, 1 / 4, ndcg / 2)],
    )


def test_ratings_with_out_of_range_timestamps_are_counted_and_logged(spark, caplog):
    ratings_df = spark.createDataFrame(
        [(1, 1, 4.0, ts) for ts in (0, None, 17 * 10**14)], tables.RATINGS.schema
    )
    assert_rows_equal(movie_statistics(ratings_df).counts, [(1, 3)])
    assert "1 ratings have a time beyond the calendar" in caplog.text
