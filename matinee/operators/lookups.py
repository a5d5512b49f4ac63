"""Batch versions of the site's key lookups, run over a whole table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import semi_join, join_skewed, salted_join
from matinee.operators.ranking import first_per_key
from matinee.operators.ratings import RATING_KEY


def filter_requests_by_route(page_requests: DataFrame, route: str) -> DataFrame:
    """Return the page requests for the given route."""
    return page_requests.filter(F.col("route") == route)


def _lookup(requests: DataFrame, records: DataFrame, on: list[str]) -> DataFrame:
    """Left-join requests to ``records``, which must be unique per join key, and add a ``found`` flag."""
    joined = join_skewed(requests, records.withColumn("found", F.lit(True)), on, "left")
    return joined.withColumn("found", F.col("found").isNotNull())


def lookup_movies(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``found`` and the catalogue's columns to requests that have a ``mid``."""
    return _lookup(requests, catalogue, ["mid"])


def lookup_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``found``, ``stored_score`` and ``stored_ts`` to requests that have a ``uid`` and a ``mid``.

    Stored ratings are deduplicated by earliest timestamp, then lowest score, with nulls last in both.
    """
    deduplicated = first_per_key(
        ratings, RATING_KEY, [F.asc_nulls_last("ts"), F.asc_nulls_last("score")]
    )
    return _lookup(
        requests,
        deduplicated.withColumnsRenamed({"score": "stored_score", "ts": "stored_ts"}),
        RATING_KEY,
    )


def lookup_users(requests: DataFrame, users: DataFrame, by: str) -> DataFrame:
    """Add ``found`` and the matching ``account``, as a struct, to requests with a ``username`` or a ``uid``.

    If several accounts match, the oldest is used, with ties broken by username in code point order.
    """
    deduplicated = first_per_key(users, [by], [F.asc_nulls_last("ts"), "username"])
    return _lookup(
        requests,
        deduplicated.select(by, F.struct(*users.columns).alias("account")),
        [by],
    )


def lookup_movie_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all tag rows for the requested movies. Repeated requests do not duplicate rows."""
    return semi_join(tags, requests.select("mid"))


def lookup_user_tags(
    requests: DataFrame, users: DataFrame, tags: DataFrame
) -> DataFrame:
    """For each ``(request_id, username, mid)``, return that account's tag rows for the movie."""
    user_requests = requests.select("request_id", "username", "mid").join(
        users.select("username", "uid"), "username"
    )
    return salted_join(user_requests, tags, RATING_KEY, salt_by="request_id")


def get_rated_movies(
    users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row per account and catalogued movie it has rated, with the ``score`` of the latest rating."""
    latest = ratings.groupBy(*RATING_KEY).agg(
        F.max(F.struct("ts", "score"))["score"].alias("score")
    )
    return salted_join(
        users.select("username", "uid"), latest, ["uid"], salt_by="username"
    ).join(movies, "mid")
