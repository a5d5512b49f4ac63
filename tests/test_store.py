"""Tests for commits, upserts and the file layout of stored tables."""

import dataclasses
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matinee.operators.joins import build_pushdown_filter
from matinee.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from matinee.sources.store import ConflictError, Store, append, delete, replace, upsert
from matinee.tables import RATINGS, SIMILAR_LISTS, Table
from tests.comparison import assert_rows_equal

NOTES = Table("notes", "id bigint, text string", key=("id",), lookup_by=("id",))
DRAFTS = Table("drafts", "id bigint, text string")
KEYED_LISTS = dataclasses.replace(SIMILAR_LISTS, key=("mid",))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


def test_upsert_replaces_all_rows_for_key_and_deletes_cleared_keys(store, notes):
    store.commit(
        replace(NOTES, notes((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    )
    store.commit(
        upsert(
            NOTES,
            notes((1, "x"), (4, "y"), (4, "z")),
            clearing=notes((2, None), (None, None)),
        )
    )
    assert_rows_equal(
        store.read(NOTES), [(1, "x"), (3, "d"), (4, "y"), (4, "z"), (None, "e")]
    )


def test_existing_reader_keeps_snapshot_and_new_reader_sees_commit(spark, store, notes):
    store.commit(replace(NOTES, notes((1, "old"))), progress={"job": 0})
    snapshot_df = store.read(NOTES)
    store.commit(replace(NOTES, notes((1, "new"))), progress={"job": 1})
    reopened_store = Store(spark, store.root)
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(reopened_store.read(NOTES), [(1, "new")])
    assert reopened_store.progress("job") == 1


def test_failed_commit_leaves_all_tables_unchanged(store, notes):
    store.commit(replace(NOTES, notes((1, "kept"))))
    failing_df = notes((2, "lost")).withColumn(
        "text", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            replace(NOTES, notes((1, "changed"))),
            replace(DRAFTS, failing_df),
            progress={"job": 5},
        )
    assert_rows_equal(store.read(NOTES), [(1, "kept")])
    assert not store.has(DRAFTS)
    assert store.progress("job") is None
    assert len(store.unused_paths(NOTES)) == 1


@pytest.mark.parametrize(
    "rival_table", [NOTES, DRAFTS], ids=["same table", "other table"]
)
def test_concurrent_writers_conflict_only_on_same_table(
    spark, store, notes, monkeypatch, rival_table
):
    original_write = store._write

    def write_with_concurrent_commit(*args):
        Store(spark, store.root).commit(replace(rival_table, notes((1, "rival"))))
        return original_write(*args)

    monkeypatch.setattr(store, "_write", write_with_concurrent_commit)
    if rival_table is NOTES:
        with pytest.raises(ConflictError):
            store.commit(replace(NOTES, notes((1, "mine"))))
    else:
        store.commit(replace(NOTES, notes((1, "mine"))))
        assert_rows_equal(store.read(NOTES), [(1, "mine")])
    assert_rows_equal(store.read(rival_table), [(1, "rival")])


def test_commits_write_only_deltas_until_compaction(store, notes):
    rng = random.Random(3)
    expected = [(key, "base") for key in range(12)]
    store.commit(replace(NOTES, notes(*expected)))
    [base_path] = store.paths(NOTES)
    for step, operation in enumerate([append, upsert, delete] * 3):
        rows = [(rng.randrange(14), f"step {step}") for _ in range(3)]
        store.commit(operation(NOTES, notes(*rows)), append(DRAFTS, notes(*rows)))
        if operation is not append:
            expected = [row for row in expected if row[0] not in dict(rows)]
        if operation is not delete:
            expected += rows
        assert_rows_equal(store.read(NOTES), expected)
    assert store.paths(NOTES)[0] == base_path
    assert len(store.paths(NOTES)) == 10
    assert store.read(DRAFTS).count() == 27

    store.compact(NOTES)
    assert len(store.paths(NOTES)) == 1
    assert_rows_equal(store.read(NOTES), expected)


def test_upsert_into_plain_parquet_table_leaves_original_files_unchanged(
    spark, store, notes
):
    notes((1, "a"), (2, "b")).write.parquet(store.plain_path(NOTES))
    store.commit(upsert(NOTES, notes((2, "c"))))
    store.view(NOTES)
    assert_rows_equal(spark.sql("SELECT * FROM notes"), [(1, "a"), (2, "c")])
    assert_rows_equal(spark.read.parquet(store.plain_path(NOTES)), [(1, "a"), (2, "b")])


def test_compaction_preserves_concurrent_commit(spark, store, notes, monkeypatch):
    store.commit(
        replace(NOTES, notes((1, "a"), (2, "b"))), upsert(NOTES, notes((2, "c")))
    )
    original_write = store._write

    def write_with_concurrent_upsert(*args):
        Store(spark, store.root).commit(upsert(NOTES, notes((1, "late"))))
        return original_write(*args)

    monkeypatch.setattr(store, "_write", write_with_concurrent_upsert)
    store.compact(NOTES)
    assert len(store.paths(NOTES)) == 2
    assert_rows_equal(store.read(NOTES), [(1, "late"), (2, "c")])


def test_derived_table_is_stale_after_source_change_but_not_compaction(store, notes):
    for operation in (replace, upsert, append, delete):
        store.commit(operation(NOTES, notes((1, "changed"))))
        assert not store.is_current(DRAFTS, NOTES)
        store.commit(replace(DRAFTS, store.read(NOTES)))
        store.compact(NOTES)
        assert store.is_current(DRAFTS, NOTES)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(store):
    with pytest.raises(FileNotFoundError):
        store.read(NOTES)
    assert store.read_or_empty(NOTES).dtypes == [("id", "bigint"), ("text", "string")]


def test_files_are_sorted_by_lookup_column(spark, store):
    store.commit(
        replace(
            NOTES,
            spark.range(5000).select(
                F.xxhash64("id").alias("id"), F.lit("x").alias("text")
            ),
        )
    )
    files = list(Path(store.paths(NOTES)[0]).glob("*.parquet"))
    assert files
    for file in files:
        ids = pq.read_table(file)["id"].to_pylist()
        assert ids == sorted(ids)


def test_key_lookup_prunes_row_groups_after_upsert(spark, store, settings):
    lists_df = spark.range(20_000).withColumnRenamed("id", "mid")
    store.commit(replace(KEYED_LISTS, lists_df))
    store.commit(upsert(KEYED_LISTS, lists_df.filter("mid < 50")))
    settings("spark.sql.adaptive.enabled", False)
    matched_df = store.read(KEYED_LISTS).filter(
        build_pushdown_filter(lists_df.filter("mid % 1000 = 0"))
    )
    assert len(matched_df.collect()) == 20
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        < 4_000
    )


def test_key_lookup_scans_similar_row_count_when_table_grows_tenfold(
    spark, store, settings
):
    def count_scanned_rows(user_count: int) -> int:
        ratings_df = spark.range(10 * user_count).selectExpr(
            "xxhash64(id div 10) AS uid", "id % 977 AS mid"
        )
        settings("spark.sql.shuffle.partitions", user_count // 10_000)
        store.commit(replace(RATINGS, ratings_df))
        matched_df = store.read(RATINGS).filter(
            build_pushdown_filter(spark.range(15).selectExpr("xxhash64(id) AS uid"))
        )
        assert len(matched_df.collect()) == 150
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    settings("spark.sql.adaptive.enabled", False)
    assert count_scanned_rows(200_000) < 1.5 * count_scanned_rows(20_000) < 40_000


def test_long_lists_are_stored_in_small_row_groups(spark, store):
    store.commit(
        replace(SIMILAR_LISTS, spark.range(1000).withColumnRenamed("id", "mid"))
    )
    [file] = Path(store.paths(SIMILAR_LISTS)[0]).glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).num_rows == 128


def test_scratch_data_stays_in_checkpoint_folder_until_scope_exits(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert not file.exists()
    assert unscoped_df.count() == 3
