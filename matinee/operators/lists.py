"""Pack, unpack and query recommendation lists in their storage format.

A stored list is a row ``(key, start, recs)``, where ``recs`` is an array of ``(mid, score)`` in rank order.
``start`` is the offset of the row's first entry. It is 0 unless the list exceeds ``MAX_ROW_ENTRIES`` and continues
in further rows. This keeps every row small enough for one task without dropping any entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import semi_join, prepare_skew_join

MAX_ROW_ENTRIES = 50_000
# Number of list entries shuffled at once. Larger lookups are split into waves.
WAVE_ENTRIES = 100_000_000


def collect_in_order(value: Column | str, *order: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order`` ascending, nulls first."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("_value"))))[
        "_value"
    ]


def concat_arrays_in_order(
    df: DataFrame, by: str, order: Sequence[str], values: Column, name: str
) -> DataFrame:
    """Return ``(by, name)`` with each group's ``values`` arrays concatenated by ``order`` ascending, nulls first.

    The rows are range-partitioned, so that a hot group is sorted across many tasks. The final task only
    concatenates the sorted runs.
    """
    partitioned = df.repartitionByRange(by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    sorted_runs = partitioned.groupBy(by, "_range").agg(
        F.flatten(collect_in_order(values, *order)).alias("_run")
    )
    return sorted_runs.groupBy(by).agg(
        F.flatten(collect_in_order("_run", "_range")).alias(name)
    )


def coalesce_to_empty(array: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(array, F.array())


def sort_entries(recs: Column | str) -> Column:
    """Sort an array of ``(mid, score)`` by descending score, breaking ties by ascending movie id."""
    keyed = F.transform(
        recs, lambda entry: F.struct(-entry.score, entry.alias("entry"))
    )
    return F.sort_array(keyed)["entry"]


def sort_lists(lists: DataFrame) -> DataFrame:
    """Convert unsorted ``(key, recs)`` rows to the storage format."""
    return lists.withColumns({"start": F.lit(0), "recs": sort_entries("recs")})


def pack_lists(
    ranked: DataFrame, by: Sequence[str], item: str = "mid", score: str = "score"
) -> DataFrame:
    """Pack rows with a consecutive ``rank`` per group into stored lists."""
    offset = F.col("rank") - 1
    start = (offset - offset % MAX_ROW_ENTRIES).cast("int").alias("start")
    entry = F.struct(F.col(item).alias("mid"), F.col(score).alias("score"))
    return ranked.groupBy(*by, start).agg(collect_in_order(entry, "rank").alias("recs"))


def unpack_lists(
    lists: DataFrame,
    item: str = "mid",
    score: str = "score",
    depth: Column | int | None = None,
) -> DataFrame:
    """Explode stored lists into one row per entry, with its ``rank`` and the list's other columns.

    If ``depth`` is given, only that many leading entries are exploded; it may vary by row. The cost of a join to
    a long list then depends on the requested depth rather than on the list's length.
    """
    recs = F.col("recs")
    if depth is not None:
        row_limit = F.greatest(F.lit(depth).cast("bigint") - F.col("start"), F.lit(0))
        recs = F.slice(
            recs, 1, F.least(row_limit, F.size(coalesce_to_empty(recs))).cast("int")
        )
    passthrough_cols = [
        column for column in lists.columns if column not in ("start", "recs")
    ]
    return lists.select(
        *passthrough_cols, "start", F.posexplode(recs).alias("_index", "_entry")
    ).select(
        *passthrough_cols,
        F.col("_entry.mid").alias(item),
        F.col("_entry.score").alias(score),
        (F.col("start") + F.col("_index") + 1).alias("rank"),
    )


def lookup_top_entries(
    requests: DataFrame,
    lists: DataFrame,
    on: str,
    depth: Column | int,
    score: str = "score",
) -> DataFrame:
    """For each request, return the first ``depth`` entries of the stored list matching join key ``on``, if any.

    Only the requested lists are shuffled. They are never broadcast: similar lists compress so well that their
    size on disk is a poor estimate of their size in memory.
    """
    requested_lists = prepare_skew_join(
        semi_join(lists.select(on, "start", "recs"), requests.select(on)), on
    )
    return unpack_lists(
        requests.join(requested_lists.hint("merge"), on), score=score, depth=depth
    )
