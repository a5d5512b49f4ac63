"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import MAX_PUSHDOWN_KEYS, parallelism
from matinee.sources.scratch import materialize_batch

# Maximum number of keys pushed down to a scan as literal IN lists.
MAX_PUSHED_KEYS = 2_000


def repartition_across_cores(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores before an expensive step; Spark would size its tasks by input size alone."""
    return df.repartition(parallelism(df.sparkSession), *partition_cols)


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` aggregated per key, allowing Spark to split hot keys."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(prepare_skew_join(lookup, *keys), keys, how)


def prepare_skew_join(lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows, prepared so that adaptive query execution (AQE) can split the other side's hot keys.

    AQE handles skew only if both join sides come directly from a shuffle. An aggregate is already partitioned by
    its key, so it would be joined without one, leaving the hot key in a single task. Wrapping the key in a no-op
    expression hides that partitioning from the planner.
    """
    return lookup.withColumns({key: F.greatest(key, key) for key in keys})


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns. Null keys never match."""
    return join_skewed(df, keys.distinct(), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys`` on all of its columns. Null keys never match."""
    return join_skewed(df, keys.distinct(), keys.columns, "left_anti")


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row matches a row of ``keys``."""
    flagged_keys = keys.distinct().withColumn(flag_col, F.lit(True))
    return join_skewed(df, flagged_keys, keys.columns, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    part_rows: int = 256,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    The cost of such a join depends on its output size, which AQE cannot see. Each key's left rows are
    therefore hashed by ``salt_by`` into buckets of about ``part_rows``, and its right rows are replicated to
    every bucket. If there are very many right rows, Spark splits the bucket further. A broadcast join would
    defeat the salting, so a sort-merge join is forced.
    """
    salt_counts = left.groupBy(*on).agg(
        F.ceil(F.count("*") / part_rows).alias("_parts")
    )
    hot_keys = salt_counts.filter(F.col("_parts") > 1)
    n_salts = F.coalesce("_parts", F.lit(1))
    left = join_skewed(left, hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    right = join_skewed(right, hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left.drop("_parts")
        .join(right.drop("_parts").hint("merge"), [*on, "_salt"])
        .drop("_salt")
    )


def build_pushdown_filter(keys: DataFrame) -> Column | None:
    """Build a predicate that keeps at least the rows matching the integer ``keys``, or None if there are too many.

    The predicate is pushed down to the scan, where file statistics and Bloom filters skip irrelevant pages.
    This keeps a small batch cheap to look up in a large table.
    """
    key_rows = keys.dropna().distinct().limit(MAX_PUSHED_KEYS + 1).collect()
    if len(key_rows) > MAX_PUSHED_KEYS:
        return None

    def build_in_clause(column: str) -> str:
        values = [
            f"{value:d}" for value in sorted({row[column] for row in key_rows})
        ] or ["NULL"]
        chunks = (
            ", ".join(values[start : start + MAX_PUSHDOWN_KEYS])
            for start in range(0, len(values), MAX_PUSHDOWN_KEYS)
        )
        return " OR ".join(f"{column} IN ({chunk})" for chunk in chunks)

    return F.expr(
        " AND ".join(f"({build_in_clause(column)})" for column in keys.columns)
    )


def make_key_fetcher(df: DataFrame, *key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that fetches, in one scan, the rows of any table whose integer ``key`` occurs in ``df``."""
    keys = df.select(*key)
    predicate = build_pushdown_filter(keys)

    def fetch(table: DataFrame) -> DataFrame:
        if predicate is None or len(key) > 1:
            table = semi_join(table, keys).select(table.columns)
        return materialize_batch(
            table if predicate is None else table.filter(predicate)
        )

    return fetch
