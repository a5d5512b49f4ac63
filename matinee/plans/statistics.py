"""Plans for rating counts, averages, rankings and data quality checks."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.statistics import (
    add_to_monthly_counts,
    get_current_averages,
    current_statistics,
    refresh_statistics,
)
from matinee.operators import statistics
from matinee.operators.audit import build_integrity_report
from matinee.operators.lists import pack_lists, unpack_lists
from matinee.operators.pages import (
    enrich_entries,
    build_scored_catalogue,
    deduplicate_entries,
)
from matinee.operators.ranking import order_by_score_desc, top_k
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, replace
from matinee.tables import (
    GENRE_TOP_LISTS,
    MONTHLY_COUNTS,
    MOVIES,
    RATING_EVENTS,
    RATINGS,
    TAGS,
    USERS,
)


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four statistics tables and return their union in long format: ``(stat, grp, mid, value)``."""
    target = Store.scratch(spark)
    refresh_statistics(Store(spark, data_dir), target)
    counts, monthly, averages = current_statistics(target)

    def to_long_format(
        stat: str, df: DataFrame, group_col: Column, value_col: str
    ) -> DataFrame:
        columns = [
            F.lit(stat),
            group_col.cast("string"),
            "mid",
            F.col(value_col).cast("double"),
        ]
        return df.select(*columns).toDF("stat", "grp", "mid", "value")

    tables = [
        to_long_format("count", counts, F.lit(""), "n_ratings"),
        to_long_format(
            "monthly", monthly, F.format_string("%06d", "yearmonth"), "n_ratings"
        ),
        to_long_format("average", averages, F.lit(""), "avg_score"),
        to_long_format(
            "genre_top",
            unpack_lists(target.read(GENRE_TOP_LISTS)),
            F.col("genre"),
            "score",
        ),
    ]
    return reduce(DataFrame.union, tables)


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre, one per row, with their names."""
    source = Store(spark, data_dir)
    movies = source.read(MOVIES)
    top_movies = statistics.genre_top_movies(movies, get_current_averages(source))
    return enrich_entries(top_movies, movies.select("mid", "name")).select(
        "genre", "rank", "mid", "name", "score"
    )


def genre_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten highest-rated movies as an array, with its count of scored movies."""
    source = Store(spark, data_dir)
    scores = materialize(
        statistics.compute_genre_scores(
            source.read(MOVIES), get_current_averages(source)
        )
    )
    lists = pack_lists(
        top_k(scores, ["genre"], order_by_score_desc(), statistics.GENRE_LIST_LENGTH),
        ["genre"],
    )
    return lists.drop("start").join(
        scores.groupBy("genre").agg(F.count("*").alias("n_movies")), "genre"
    )


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(genre, mid)`` pairs that map movies to the site's twenty genre labels."""
    return statistics.genre_membership(Store(spark, data_dir).read(MOVIES)).select(
        "genre", "mid"
    )


def hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated movies of the latest months, enriched with catalogue columns."""
    source = Store(spark, data_dir)
    stats = current_statistics(source)
    ranking = deduplicate_entries(statistics.top_monthly_movies(stats.monthly)).select(
        "mid", "rank", "yearmonth", "n_ratings"
    )
    return enrich_entries(
        ranking, build_scored_catalogue(source.read(MOVIES), stats.averages)
    )


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most rated movies of all time, enriched with catalogue columns."""
    source = Store(spark, data_dir)
    stats = current_statistics(source)
    ranking = statistics.most_rated(stats.counts).select("mid", "rank", "n_ratings")
    return enrich_entries(
        ranking, build_scored_catalogue(source.read(MOVIES), stats.averages)
    )


def newest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest releases with their average scores."""
    source = Store(spark, data_dir)
    movies = source.read(MOVIES)
    ranking = statistics.newest(movies).select("mid", "rank", "issue")
    return enrich_entries(
        ranking, build_scored_catalogue(movies, get_current_averages(source))
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings in ten half-star buckets."""
    return statistics.rating_histogram(Store(spark, data_dir).read(RATINGS))


def monthly_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of users and movies, for sizing training runs."""
    return statistics.estimate_monthly_audience(Store(spark, data_dir).read(RATINGS))


def monthly_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly counts, apply the rating events, and return each updated count with its increment."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    ratings = source.read(RATINGS)
    target.commit(replace(MONTHLY_COUNTS, statistics.monthly_counts(ratings)))
    increments = add_to_monthly_counts(
        target, ratings, source.read(RATING_EVENTS), batch=source.root
    )
    increments = increments.withColumnRenamed("n_ratings", "n_added")
    return (
        target.read(MONTHLY_COUNTS)
        .join(increments, ["yearmonth", "mid"], "left")
        .fillna({"n_added": 0})
    )


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, duplicate keys and invalid values in the ratings, tags and accounts."""
    return build_integrity_report(
        *map(Store(spark, data_dir).read, (RATINGS, TAGS, MOVIES, USERS))
    )
