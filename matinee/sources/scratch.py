"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results written here survive executor loss.
"""

import math
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache, partial, reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matinee.concurrency import run_concurrently
from matinee.sources.files import Location

SMALL_TABLE_BYTES = 256 * 2**10

# Each wave rescans the step's input, so cap the number of waves to keep the total work linear.
MAX_WAVES = 8

_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stack of values to restore for each (session, config key), with one entry per active override.
_previous_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the local temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    folder = Location(spark, shared).new_folder("matinee")
    folder.remove_at_exit()
    return folder.path


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    folder = Location(spark, _get_current_folder(spark)).new_folder("scope")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _settings_lock:
        _previous_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _previous_settings[spark, name].pop())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block finishes, without waiting for garbage collection."""
    return _override_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within the block, so multi-megabyte rows are sent to Python one at a time."""
    return _override_setting(spark, _ARROW_BATCH_BYTES_CONF, "4m")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    This truncates the lineage like a checkpoint, but also gives downstream steps column pruning and accurate
    size statistics, which Spark uses to choose a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_batch(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame from a streaming micro-batch, which is often very small.

    Results of at most ``SMALL_TABLE_BYTES`` are coalesced to one partition to avoid downstream shuffles.
    """
    materialized_df = materialize(rows)
    is_small = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )
    return materialized_df.coalesce(1) if is_small else materialized_df


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a step, then clean up its intermediate scratch data and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        result_df = step()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def compute_wave_count(size: int, wave_size: int) -> int:
    """Return the number of waves needed to keep each within ``wave_size``, unless that exceeds the ``MAX_WAVES`` cap."""
    return max(1, min(math.ceil(size / wave_size), MAX_WAVES))


def run_in_waves(
    spark: SparkSession, num_waves: int, step: Callable[[int], DataFrame]
) -> DataFrame:
    """Run ``step`` for each wave index and union the results, keeping only one wave's shuffle files on disk at a time.

    If there is only one wave, its result is not materialized.
    """
    if num_waves == 1:
        return step(0)
    return reduce(
        DataFrame.union,
        [materialize_step(spark, partial(step, wave)) for wave in range(num_waves)],
    )


def materialize_all(*results: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        results[0].sparkSession, *(partial(materialize, df) for df in results)
    )
