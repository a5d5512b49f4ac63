"""Tests for the join, ranking and list operators that handle data skew."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators import joins, lists
from matinee.operators.joins import make_key_fetcher, join_skewed, salted_join
from matinee.operators.lists import (
    concat_arrays_in_order,
    lookup_top_entries,
    pack_lists,
    sort_lists,
    unpack_lists,
)
from matinee.operators.ranking import number_rows, forward_fill, top_k
from matinee.tables import MOVIE_NEIGHBOURS
from tests.comparison import assert_rows_equal, collect_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 6000, 1, 6).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_join_skewed_enables_aqe_skew_join_against_aggregate(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(join_skewed(skewed, counts_df, "key"))


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, skewed, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (777, "e")],
        "key bigint, tag string",
    )
    joined_df = salted_join(skewed, right_df, ["key"], salt_by="value", part_rows=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    key_partitions = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert len([row for row in key_partitions if row.key == 0]) > 1


def test_top_k_limits_each_partition_before_shuffle(skewed):
    plan = get_executed_plan(top_k(skewed, ["key"], ["value"], 3))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_number_rows_matches_row_number_window(skewed):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_rows(
        number_rows(skewed, "key", "value", "n")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("limit", [1, 100], ids=["as a join", "as a predicate"])
@pytest.mark.parametrize("keys", [[3, 3, -(2**63), None, 5], []], ids=["some", "none"])
def test_key_fetcher_returns_matching_rows(spark, skewed, monkeypatch, limit, keys):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", limit)
    fetch = make_key_fetcher(
        spark.createDataFrame([(key,) for key in keys], "key bigint"), "key"
    )
    assert_rows_equal(
        fetch(skewed), [row for row in collect_sorted_rows(skewed) if row[0] in keys]
    )


def test_pack_lists_splits_long_list_across_rows(spark, monkeypatch):
    monkeypatch.setattr(lists, "MAX_ROW_ENTRIES", 4)
    entries = [(1, 100 - rank, 1 / rank, rank) for rank in range(1, 11)]
    packed_df = pack_lists(
        spark.createDataFrame(
            entries, "uid bigint, mid bigint, score double, rank int"
        ),
        ["uid"],
    )
    assert_rows_equal(
        packed_df.select("start", F.size("recs")), [(0, 4), (4, 4), (8, 2)]
    )
    assert_rows_equal(unpack_lists(packed_df), entries)
    assert_rows_equal(unpack_lists(packed_df, depth=6), entries[:6])


def test_lookup_top_entries_breaks_ties_by_id_and_handles_edge_case_lengths(spark):
    neighbour_rows = [(1, [(9, 0.5), (8, 0.7), (7, 0.5)]), (2, []), (3, None)]
    sorted_lists = sort_lists(
        spark.createDataFrame(neighbour_rows, MOVIE_NEIGHBOURS.schema)
    ).withColumnRenamed("mid", "of")
    requests = [(1, 2), (1, 0), (1, -(2**31)), (1, None), (2, 5), (3, 5), (4, 5)]
    top_entries_df = lookup_top_entries(
        spark.createDataFrame(requests, "of bigint, n int"),
        sorted_lists,
        "of",
        F.col("n"),
    )
    assert_rows_equal(top_entries_df, [(1, 2, 8, 0.7, 1), (1, 2, 7, 0.5, 2)])


def test_concat_arrays_in_order_sorts_hot_key_across_tasks(spark, settings):
    settings("spark.sql.shuffle.partitions", 12)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "-id AS position")
    entry_with_task = F.array(F.struct("position", F.col("_range").alias("task")))
    hot_key_entries = (
        concat_arrays_in_order(df, "key", ["position"], entry_with_task, "entries")
        .filter("key = 0")
        .first()
        .entries
    )
    assert [entry.position for entry in hot_key_entries] == list(range(-2997, 1, 3))
    assert len({entry.task for entry in hot_key_entries}) >= 3


def test_forward_fill_carries_values_across_ranges(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS key", "(id - 200) * 30011 AS seq", "if(id % 37 = 5, id, NULL) AS v"
    )
    last_non_null = F.last("v", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("seq")
    )
    assert_rows_equal(
        forward_fill(df, "key", F.col("seq"), F.col("v"), "last"),
        collect_sorted_rows(df.withColumn("last", last_non_null)),
    )
