"""Plans that run the ingestion and statistics streams over a recorded feed until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.live import RECENT_COUNT
from matinee.sources.feeds import read_feed
from matinee.sources.store import Store
from matinee.streaming.log import start_log_filter, start_log_parser
from matinee.streaming.ratings import start_history, start_rating_intake
from matinee.streaming.requests import start_account_intake, start_tag_intake
from matinee.streaming.runner import await_all
from matinee.streaming.statistics import start_hot_movies, start_movie_statistics
from matinee.tables import (
    AVERAGE_SCORES,
    CHANGE_REQUESTS,
    HISTORY,
    HOT_LISTS,
    LIVE_RATINGS,
    LOGGED_EVENTS,
    RATING_COUNTS,
    RATING_EVENTS,
    RATING_PAYLOADS,
    RATINGS,
    REJECTED_LOG_LINES,
    SEARCH_DOCUMENTS,
    SERVICE_LOG,
    TAGS,
    USERS,
)


def log_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating payloads that the filter forwards from the service log to the recommender."""
    target = Store.scratch(spark)
    await_all(*start_log_filter(read_feed(Store(spark, data_dir), SERVICE_LOG), target))
    return target.read(RATING_PAYLOADS)


def parse_rating_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service log's rating lines into typed events, with ``valid`` false for rejected lines."""
    target = Store.scratch(spark)
    await_all(*start_log_parser(read_feed(Store(spark, data_dir), SERVICE_LOG), target))
    rejected = target.read_or_empty(REJECTED_LOG_LINES).select(
        "seq", F.lit(False).alias("valid")
    )
    events = target.read(LOGGED_EVENTS).withColumn("valid", F.lit(True))
    return rejected.unionByName(events, allowMissingColumns=True)


def rating_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest 40 rating events, flagging those used for live scoring as ``recent``."""
    target = Store.scratch(spark)
    await_all(*start_history(read_feed(Store(spark, data_dir), RATING_EVENTS), target))
    is_recent = (F.col("pos") <= RECENT_COUNT).alias("recent")
    return target.read_or_empty(HISTORY).select(
        "uid", "pos", "seq", "mid", "score", "ts", is_recent
    )


def rating_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating events and return the stored rating and event count for each upserted ``(uid, mid)``."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    await_all(*start_rating_intake(read_feed(source, RATING_EVENTS), source, target))
    keys = ["uid", "mid"]
    upserted = target.read_or_empty(LIVE_RATINGS).select(*keys, "inserted", "n_events")
    stored = (
        target.read(RATINGS)
        .join(upserted, keys)
        .groupBy(*upserted.columns, "score")
        .agg(F.min("ts").alias("ts"))
    )
    history_counts = (
        target.read_or_empty(HISTORY)
        .groupBy(*keys)
        .agg(F.count("*").cast("int").alias("in_history"))
    )
    report = stored.join(history_counts, keys, "left").fillna({"in_history": 0})
    return report.select(*keys, "score", "ts", "inserted", "n_events", "in_history")


def tag_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted tags and return each movie's tag text with its new and total tag row counts."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    await_all(*start_tag_intake(read_feed(source, CHANGE_REQUESTS), source, target))
    counts = (
        target.read(TAGS)
        .groupBy("mid")
        .agg(F.count("seq").alias("n_added"), F.count("*").alias("n_tag_rows"))
    )
    documents = target.read(SEARCH_DOCUMENTS).select("mid", "tags")
    return documents.join(counts, "mid", "left").fillna({"n_added": 0, "n_tag_rows": 0})


def account_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all registrations and genre preference updates and return the resulting accounts."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    await_all(*start_account_intake(read_feed(source, CHANGE_REQUESTS), source, target))
    return target.read(USERS)


def movie_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and average score after streaming all new and updated ratings."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    await_all(*start_movie_statistics(read_feed(source, RATING_EVENTS), source, target))
    return target.read(RATING_COUNTS).join(target.read(AVERAGE_SCORES), "mid", "left")


def hot_movies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most rated movies per month after streaming the service log."""
    target = Store.scratch(spark)
    await_all(*start_hot_movies(read_feed(Store(spark, data_dir), SERVICE_LOG), target))
    return target.read_or_empty(HOT_LISTS).select(
        "yearmonth", "rank", "mid", "n_ratings"
    )
