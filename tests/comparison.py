"""Helpers for comparing DataFrames with expected rows or DuckDB results, and for measuring shuffles."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(map(_to_nested_tuples, zip(*columns)), key=_order)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> int:
    """Assert that the rows match in any order, allowing for float error from summation order. Return the row count."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(_to_nested_tuples, expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
    return len(actual_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the columns and rows match the result of a DuckDB query. Return the row count."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    return assert_rows_equal(df, rows)


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return _to_nested_tuples(list(value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _order(value):
    """Return a sort key that compares non-float values first, so that rounding errors cannot misalign rows."""
    if isinstance(value, tuple):
        exact_keys = [_order(0 if isinstance(item, float) else item) for item in value]
        return (1, exact_keys, [item for item in value if isinstance(item, float)])
    return (0,) if value is None else (1, value)


def _approx_equal(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return False


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the number of shuffle bytes written."""
    sc = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_max_shuffle_rows(spark, action) -> int:
    """Run ``action`` and return the maximum number of shuffle records written by any one stage."""
    return max(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics of its Spark stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
