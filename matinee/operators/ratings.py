"""Upsert and deduplicate the ratings table. Each ``(uid, mid)`` key keeps its latest score and first timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import flag_matches, semi_join, join_skewed

RATING_KEY = ["uid", "mid"]


def summarize_events(
    events: DataFrame, previous_summaries: DataFrame | None = None
) -> DataFrame:
    """Return the latest event per rating key by ``ts`` and ``seq``, plus ``first_ts`` and ``n_events``.

    ``previous_summaries`` are merged in, so events can be aggregated in any number of batches and in any order.
    """
    rows = events.withColumns({"first_ts": F.col("ts"), "n_events": F.lit(1)})
    if previous_summaries is not None:
        rows = rows.unionByName(previous_summaries.select(*rows.columns))
    summaries = rows.groupBy(*RATING_KEY).agg(
        F.max(F.struct("ts", "seq", "score")).alias("newest"),
        F.min("first_ts").alias("first_ts"),
        F.sum("n_events").alias("n_events"),
    )
    return summaries.select(*RATING_KEY, "newest.*", "first_ts", "n_events")


def compute_rating_updates(
    ratings: DataFrame, events: DataFrame, previous_updates: DataFrame | None = None
) -> DataFrame:
    """Summarise events per rating key, setting ``inserted`` for keys that originate from events alone.

    ``previous_updates`` holds the updates for these keys that were already applied to ``ratings``.
    """
    existing_keys = semi_join(
        ratings.select(*RATING_KEY).distinct(), events.select(*RATING_KEY)
    )
    if previous_updates is not None:
        existing_keys = existing_keys.join(
            previous_updates.filter("inserted"), RATING_KEY, "left_anti"
        )
    updates = flag_matches(
        summarize_events(events, previous_updates), existing_keys, "_stored"
    )
    return updates.withColumn("inserted", ~F.col("_stored")).drop("_stored")


def get_inserted_ratings(updates: DataFrame) -> DataFrame:
    """Return the rating rows to insert, each with its latest score and earliest timestamp."""
    return updates.filter("inserted").select(
        *RATING_KEY, "score", F.col("first_ts").alias("ts")
    )


def apply_updates(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``ratings``, setting each row's ``status`` to kept, updated or inserted.

    Every existing row with an updated key gets the new score and keeps its own timestamp.
    """
    new_scores = updates.filter(~F.col("inserted")).select(
        *RATING_KEY, F.col("score").alias("new_score")
    )
    existing_ratings = join_skewed(ratings, new_scores, RATING_KEY, "left").select(
        *RATING_KEY,
        F.coalesce("new_score", "score").alias("score"),
        "ts",
        F.when(F.col("new_score").isNotNull(), "updated")
        .otherwise("kept")
        .alias("status"),
    )
    return existing_ratings.unionByName(
        get_inserted_ratings(updates).withColumn("status", F.lit("inserted"))
    )


def compact_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by rating key, returning the latest non-null score, earliest timestamp and row count ``n_rows``.

    When choosing the score, a null timestamp sorts as the oldest and ties go to the higher score.
    """
    latest = F.max(F.when(F.col("score").isNotNull(), F.struct("ts", "score")))
    return ratings.groupBy(*RATING_KEY).agg(
        latest["score"].alias("score"),
        F.min("ts").alias("ts"),
        F.count("*").alias("n_rows"),
    )
