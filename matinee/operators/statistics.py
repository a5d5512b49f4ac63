"""Popularity counts, average scores and the rankings derived from them.

All rating rows are included, even duplicates and rows with unknown ids, and scores are not range-checked.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.months import yearmonth
from matinee.functions.scores import round_score
from matinee.operators.ranking import order_by_score_desc, top_k, global_top_k
from matinee.sources.scratch import materialize

log = logging.getLogger(__name__)

# The site's genre labels.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)
GENRE_LIST_LENGTH = 10
CHART_LENGTH = 100

# Theta sketches with 2^14 entries are exact up to that cardinality and have a 0.8% standard error above it.
_SKETCH_BITS = 14


class MovieStatistics(NamedTuple):
    """The results of ``rating_counts``, ``monthly_counts`` and ``average_scores``."""

    counts: DataFrame
    monthly: DataFrame
    averages: DataFrame


def add_rating_month(ratings: DataFrame) -> DataFrame:
    """Add each rating's UTC month as ``yearmonth``, dropping rows without a valid timestamp."""
    return ratings.withColumn("yearmonth", yearmonth(F.col("ts"))).dropna(
        subset="yearmonth"
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count rating rows per movie, including null scores, returning ``(mid, n_ratings)``."""
    return ratings.groupBy("mid").agg(F.count("*").alias("n_ratings"))


def monthly_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per month and movie over the full history, returning ``(yearmonth, mid, n_ratings)``."""
    return (
        add_rating_month(ratings)
        .groupBy("yearmonth", "mid")
        .agg(F.count("*").alias("n_ratings"))
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, avg_score)`` for every movie with at least one non-null score."""
    return (
        ratings.filter(F.col("score").isNotNull())
        .groupBy("mid")
        .agg(F.avg("score").alias("avg_score"))
    )


def movie_statistics(ratings: DataFrame) -> MovieStatistics:
    """Compute rating counts, monthly counts and average scores in a single pass over the ratings.

    Out-of-range timestamps, such as those in microseconds, have no month. The number of such rows is logged as a
    warning.
    """
    totals = materialize(
        ratings.groupBy("mid", yearmonth(F.col("ts")).alias("yearmonth")).agg(
            F.count("*").alias("n_ratings"),
            F.count("ts").alias("n_timed"),
            F.count("score").alias("n_scored"),
            F.sum("score").alias("total"),
        )
    )
    if (
        n_out_of_range := totals.filter(F.col("yearmonth").isNull())
        .agg(F.sum("n_timed"))
        .first()[0]
    ):
        log.warning(
            "%d ratings have a time beyond the calendar and are missing from the monthly counts",
            n_out_of_range,
        )
    scored = totals.filter(F.col("n_scored") > 0)
    return MovieStatistics(
        counts=totals.groupBy("mid").agg(F.sum("n_ratings").alias("n_ratings")),
        monthly=totals.select("yearmonth", "mid", "n_ratings").dropna(
            subset="yearmonth"
        ),
        averages=scored.groupBy("mid").agg(
            (F.sum("total") / F.sum("n_scored")).alias("avg_score")
        ),
    )


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, count_column: str
) -> DataFrame:
    """Add signed ``deltas`` to ``counts``, grouping by all columns except ``count_column``. Drop zero totals."""
    keys = [column for column in counts.columns if column != count_column]
    totals = (
        counts.unionByName(deltas)
        .groupBy(*keys)
        .agg(F.sum(count_column).alias(count_column))
    )
    return totals.filter(F.col(count_column) != 0)


def genre_membership(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Explode movies into one row per matching ``genre`` label, using a case-insensitive substring match.

    For example, ``Musical`` matches Music and ``Science Fiction`` matches Science.
    """
    labels = F.array(
        *(F.when(F.col("_genres").contains(genre.lower()), genre) for genre in genres)
    )
    labelled = movies.withColumn("_genres", F.lower("genres")).withColumn(
        "genre", F.explode(labels)
    )
    return labelled.dropna(subset="genre").drop("_genres")


def compute_genre_scores(
    movies: DataFrame, averages: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return ``(genre, mid, avg_score, score)`` for each genre of each rated movie; ``score`` is the rounded mean."""
    scored = movies.join(averages, "mid").withColumn("score", round_score("avg_score"))
    return genre_membership(scored, genres).select("genre", "mid", "avg_score", "score")


def genre_top_movies(
    movies: DataFrame,
    averages: DataFrame,
    genres: Sequence[str] = GENRES,
    k: int = GENRE_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` rows of ``compute_genre_scores`` per genre, with their ``rank``."""
    return top_k(
        compute_genre_scores(movies, averages, genres),
        ["genre"],
        order_by_score_desc(),
        k,
    )


def most_rated(counts: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` movies by rating count, with their ``rank``."""
    return global_top_k(counts, order_by_score_desc("n_ratings"), n)


def top_monthly_movies(monthly: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` rows by latest month, then rating count, with their ``rank``. A movie may repeat."""
    return global_top_k(
        monthly, [F.desc("yearmonth"), *order_by_score_desc("n_ratings")], n
    )


def newest(
    movies: DataFrame, n: int = CHART_LENGTH, date_format: str | None = None
) -> DataFrame:
    """Return ``(mid, issue, rank)`` for the ``n`` latest releases.

    Release dates are compared as strings unless a ``date_format`` is given to parse them. Null and unparseable
    dates sort last.
    """
    release_date = (
        F.try_to_timestamp("issue", F.lit(date_format))
        if date_format
        else F.col("issue")
    )
    return global_top_k(
        movies.select("mid", "issue"), order_by_score_desc(release_date), n
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Return ``(uid, stars, n)`` for ten half-star buckets per user, ignoring scores that round outside them."""
    buckets = [half_stars / 2 for half_stars in range(1, 11)]
    score = F.col("score")
    counts = F.array(
        *(
            F.count_if((score >= stars - 0.25) & (score < stars + 0.25))
            for stars in buckets
        )
    )
    return (
        ratings.groupBy("uid")
        .agg(counts.alias("counts"))
        .select("uid", F.posexplode("counts").alias("bucket", "n"))
        .select("uid", ((F.col("bucket") + 1) / 2).alias("stars"), "n")
    )


def estimate_monthly_audience(ratings: DataFrame) -> DataFrame:
    """Return each month's rating count and its approximate distinct users and movies, both monthly and cumulative.

    A single pass builds two theta sketches per month, so the cumulative window merges sketches rather than raw ids.
    """
    monthly_sketches = (
        add_rating_month(ratings)
        .groupBy("yearmonth")
        .agg(
            F.count("*").alias("n_ratings"),
            F.theta_sketch_agg("uid", _SKETCH_BITS).alias("users"),
            F.theta_sketch_agg("mid", _SKETCH_BITS).alias("movies"),
        )
    )
    cumulative_window = Window.orderBy("yearmonth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_sketches.select(
        "yearmonth",
        "n_ratings",
        F.theta_sketch_estimate("users").alias("n_users"),
        F.theta_sketch_estimate("movies").alias("n_movies"),
        F.theta_sketch_estimate(
            F.theta_union_agg("users", _SKETCH_BITS).over(cumulative_window)
        ).alias("users_so_far"),
        F.theta_sketch_estimate(
            F.theta_union_agg("movies", _SKETCH_BITS).over(cumulative_window)
        ).alias("movies_so_far"),
    )
