"""Batch queries that update, rewrite and export the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs import exchange, maintenance
from matinee.operators import rating_log
from matinee.operators.audit import compute_control_totals
from matinee.sources.store import Store
from matinee.tables import (
    NEIGHBOUR_DOCUMENTS,
    RATING_EVENTS,
    RATINGS,
    RATINGS_BY_MOVIE,
    TAGS,
    USERS,
)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating events into the ratings, marking each row as kept, updated or inserted."""
    target = Store.scratch(spark)
    maintenance.merge_rating_events(Store(spark, data_dir), target)
    return target.read(maintenance.MERGED_RATINGS)


def compact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and movie, keeping the latest score and the earliest timestamp."""
    target = Store.scratch(spark)
    maintenance.deduplicate_ratings(Store(spark, data_dir), target)
    return target.read(maintenance.COMPACTED_RATINGS)


def ratings_store_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ratings for lookup by user and by movie, and return control totals read from each copy."""
    target = Store.scratch(spark)
    maintenance.rewrite_ratings(Store(spark, data_dir), target)
    return compute_control_totals(target.read(RATINGS), "uid").union(
        compute_control_totals(target.read(RATINGS_BY_MOVIE), "mid")
    )


def append_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly posted tags, each with its request's ``seq``, and return the tags table."""
    target = Store.scratch(spark)
    maintenance.append_posted_tags(Store(spark, data_dir), target)
    return target.read(TAGS)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the registration requests and return each with its user id and acceptance status."""
    results = maintenance.update_accounts(
        Store(spark, data_dir), Store.scratch(spark), ["register"]
    )
    return results.select("seq", "username", "uid", "status")


def update_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested genre preferences and return the users table."""
    target = Store.scratch(spark)
    maintenance.update_accounts(Store(spark, data_dir), target, ["pref"])
    return target.read(USERS)


def rename_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the usernames and return the users table."""
    target = Store.scratch(spark)
    maintenance.anonymize_accounts(Store(spark, data_dir), target)
    return target.read(USERS)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the keys of every remaining movie, rating, account and tag."""
    target = Store.scratch(spark)
    maintenance.apply_removals(Store(spark, data_dir), target)
    remaining = (
        target.read(table).withColumn("table_name", F.lit(table.name))
        for table in maintenance.REMOVALS.values()
    )
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), remaining)
    return rows.select("table_name", "uid", "mid", "username", "tag")


def stored_lists_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the neighbour lists as JSON, then read them back and explode them. An empty list gets ``pos`` 0."""
    target = Store.scratch(spark)
    exchange.export_neighbours(Store(spark, data_dir), target)
    documents = target.view(NEIGHBOUR_DOCUMENTS).withColumn(
        "n_recs", F.array_size("recs")
    )
    return documents.select(
        "mid", "n_recs", F.posexplode_outer("recs").alias("index", "entry")
    ).select(
        "mid",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("pos"),
        F.col("entry.mid").alias("other_mid"),
        "entry.score",
        "n_recs",
    )


def format_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating events as log files and return each event's log line."""
    source = Store(spark, data_dir)
    exchange.export_rating_log(source, Store.scratch(spark))
    return rating_log.format_rating_log(source.read(RATING_EVENTS))
