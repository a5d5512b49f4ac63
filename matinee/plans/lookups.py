"""Queries that serve the site's key lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.statistics import get_current_averages
from matinee.operators.lookups import (
    lookup_movies,
    lookup_ratings,
    lookup_users,
    lookup_user_tags,
    get_rated_movies,
    filter_requests_by_route,
    lookup_movie_tags,
)
from matinee.operators.pages import build_scored_catalogue
from matinee.sources.store import Store
from matinee.tables import (
    MOVIE_FIELDS,
    MOVIES,
    PAGE_REQUESTS,
    RATING_EVENTS,
    RATINGS,
    TAGS,
    USERS,
)


def movie_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalogue entry and average score for each movie info request."""
    source = Store(spark, data_dir)
    catalogue = build_scored_catalogue(
        source.read(MOVIES), get_current_averages(source), MOVIE_FIELDS
    )
    results = lookup_movies(
        filter_requests_by_route(source.read(PAGE_REQUESTS), "info"), catalogue
    )
    return results.select("request_id", "mid", "found", *MOVIE_FIELDS, "avg_score")


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored rating, if any, for each rating event's user and movie."""
    source = Store(spark, data_dir)
    results = lookup_ratings(source.read(RATING_EVENTS), source.read(RATINGS))
    return results.select("seq", "uid", "mid", "found", "stored_score", "stored_ts")


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account for each login request by username, and for each rating event by user id."""
    source = Store(spark, data_dir)

    def lookup_accounts(
        requests: DataFrame, id_column: str, join_key: str
    ) -> DataFrame:
        results = lookup_users(requests, source.read(USERS), join_key)
        account_columns = (
            f"account.{name}" for name in ("username", "uid", "first", "pref_genres")
        )
        return results.select(
            F.lit(join_key).alias("kind"),
            F.col(id_column).alias("lookup_id"),
            "found",
            *account_columns,
        )

    login_accounts = lookup_accounts(
        filter_requests_by_route(source.read(PAGE_REQUESTS), "login"),
        "request_id",
        "username",
    )
    return login_accounts.union(
        lookup_accounts(source.read(RATING_EVENTS), "seq", "uid")
    )


def movie_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tag rows for the movies whose tags were requested."""
    source = Store(spark, data_dir)
    tags = lookup_movie_tags(
        filter_requests_by_route(source.read(PAGE_REQUESTS), "tag"), source.read(TAGS)
    )
    return tags.select("uid", "mid", "tag", "ts")


def own_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's own tag rows for the movie in each ``mytag`` request."""
    source = Store(spark, data_dir)
    tags = lookup_user_tags(
        filter_requests_by_route(source.read(PAGE_REQUESTS), "mytag"),
        source.read(USERS),
        source.read(TAGS),
    )
    return tags.select("request_id", "uid", "mid", "tag", "ts")


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each user has rated, with that user's score."""
    rated_movies = get_rated_movies(
        *map(Store(spark, data_dir).read, (USERS, RATINGS, MOVIES))
    )
    return rated_movies.select(
        "username", "mid", "uid", "score", "name", "genres", "issue"
    )
