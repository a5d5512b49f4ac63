"""Queries that ingest the raw input files."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.load import FILE_TABLES, load_delivery, load_file, validate_delivery
from matinee.sources.store import Store
from matinee.tables import REJECTED_LINES, SEARCH_DOCUMENTS


def data_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four files and return the search documents: one per valid movie line, with its tags."""
    target = Store.scratch(spark)
    load_delivery(Store(spark, data_dir), target)
    return target.read(SEARCH_DOCUMENTS)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies table from the caret-separated movie file."""
    return _load_table(spark, data_dir, "movies")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings table from the comma-separated rating file."""
    return _load_table(spark, data_dir, "ratings")


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tags table from the comma-separated tag file."""
    return _load_table(spark, data_dir, "tags").drop("seq")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users table from the comma-separated user file, excluding passwords."""
    return _load_table(spark, data_dir, "users").select(
        "uid", "username", "first", "pref_genres", "ts"
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input line that fails validation, with the rejection reason."""
    target = Store.scratch(spark)
    validate_delivery(Store(spark, data_dir), target)
    return target.read(REJECTED_LINES).drop("line")


def _load_table(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    target = Store.scratch(spark)
    load_file(Store(spark, data_dir), target, file_name)
    return target.read(FILE_TABLES[file_name])
