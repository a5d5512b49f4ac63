"""Spark helpers shared by the operators: corpus columns, row identity, sampling and scratch tables."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources.scratch import new_scratch_path, scratch_scope

T = TypeVar("T")

IDENTITY_COLUMNS = ["doc_key", "version"]
_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def build_identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``, used to join results back to input rows and to order documents.

    They are never null. A 32-bit hash distinguishes different texts with the same id. An entire corpus may lack
    ids, so a null id gets a surrogate key among the 2^48 largest longs, derived from a second hash of the text.
    Surrogate keys sort after all ids below that range.
    """
    surrogate_key = F.lit(_MAX_DOC_ID) - F.shiftrightunsigned(F.xxhash64(text()), 16)
    return [
        F.coalesce(doc_id(), surrogate_key).alias("doc_key"),
        F.hash(text()).alias("version"),
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the identity columns and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*build_identity_columns(), F.struct("*").alias("row"))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(doc_id().cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows whose unique key has the lowest hash. The sample is the same on every cluster.

    The row count sets a hash threshold, so only slightly more than ``size`` rows reach the final sort.
    """
    normalised_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction).orderBy(normalised_hash, key).limit(size)
    )


def materialise_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Write a step's result to the shared scratch directory and clean up its intermediate data.

    The step's shuffle files and scratch tables are deleted immediately, so a job's peak disk usage is that of its
    largest step.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = step()
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame. Shorthand for ``materialise_step`` when the step creates no scratch tables."""
    return materialise_step(df.sparkSession, lambda: df)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast fixed-size arguments and return a getter that caches ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
