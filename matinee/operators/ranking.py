"""Ranking and window operations that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.session import parallelism
from matinee.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_BUCKET_BITS = 18


def order_by_score_desc(
    score: Column | str = "score", item: str = "mid"
) -> list[Column]:
    """Return the sort order of every list on the site: descending score, then ascending movie id."""
    return [F.desc(score), F.asc(item)]


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every partition before the shuffle, so a hot group shuffles only ``k`` rows per
    partition. With ``k=None`` all rows are numbered, which is suitable only for groups of bounded size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on ``by``, keeping the first row of each group according to ``order``."""
    return top_k(df, by, order, 1, "_first").drop("_first")


def global_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows overall, numbered from 1 in ``rank``. Only those rows are ranked in one task."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def forward_fill(
    df: DataFrame, by: str, order: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` so far in each group, by ascending ``order``.

    ``order`` must be an integer with few ties per group. Each group is bucketed by ranges of it, so that a hot group
    spans many tasks. Only the last non-null value of each bucket is carried forward to later buckets.
    """
    df = df.withColumns(
        {
            "_order": order,
            "_value": value,
            "_stretch": F.shiftright(order, _BUCKET_BITS),
        }
    )
    last_values = df.groupBy(by, "_stretch").agg(
        F.max_by("_value", F.when(value.isNotNull(), order)).alias("_end")
    )
    preceding_window = (
        Window.partitionBy(by)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = last_values.select(
        by,
        "_stretch",
        F.last("_end", ignorenulls=True).over(preceding_window).alias("_carried"),
    )
    last_in_bucket = F.last("_value", ignorenulls=True).over(
        Window.partitionBy(by, "_stretch").orderBy("_order")
    )
    joined = df.join(carried_values, [by, "_stretch"], "left").withColumn(
        output_col, F.coalesce(last_in_bucket, "_carried")
    )
    return joined.drop("_order", "_value", "_stretch", "_carried")


def number_rows(df: DataFrame, by: str, order: str, output_col: str) -> DataFrame:
    """Number the rows of each group from 1 by ascending ``order``, for groups of any size.

    The rows are range-partitioned, so that a hot group spans many tasks. Each partition numbers its own rows, and
    only the per-partition counts are combined to compute each partition's offset.
    """
    partitioned = materialize(
        df.repartitionByRange(parallelism(df.sparkSession), by, order)
        .sortWithinPartitions(by, order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(by, "_range").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(by).orderBy("_range"))
    offsets = partition_stats.select(
        by, "_range", (cumulative_count - F.col("_last_row")).alias("_offset")
    )
    with_offsets = partitioned.join(offsets, [by, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias(output_col)
    )
