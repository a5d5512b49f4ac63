"""Spark session setup and the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

# IN filters with up to this many values are pushed down to Parquet per value; longer ones only as a min/max range.
MAX_PUSHDOWN_KEYS = 100

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime stats show all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming jobs replan the same few hundred stages every micro-batch; cache generated code and keep planning cheap.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Uses one task per core, or the configured number of shuffle partitions if that is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
