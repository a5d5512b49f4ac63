"""Tests for batch updates and exports of stored tables."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matinee.jobs import exchange
from matinee.jobs.statistics import add_to_monthly_counts
from matinee.operators import accounts as account_rules
from matinee.operators.accounts import apply_account_requests
from matinee.operators.rating_log import (
    format_rating_log,
    parse_rating_log,
    valid_events,
)
from matinee.operators.statistics import monthly_counts
from matinee.plans.maintenance_sql import APPEND_TAGS, COMPACT_RATINGS
from matinee.sources.feeds import from_kafka_records, to_kafka_records
from matinee.sources.store import replace
from matinee.tables import (
    CHANGE_REQUESTS,
    MONTHLY_COUNTS,
    NEIGHBOUR_DOCUMENTS,
    RATING_EVENTS,
    RATING_LOG,
    RATINGS,
    REFUSED_ACCOUNTS,
    SERVICE_LOG,
    TAGS,
    USERS,
)
from tests.awkward_site import generate_edge_case_tables
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.plain_site import reference_accounts, reference_ratings

INPUT_ROWS = generate_edge_case_tables()


def test_username_hash_collision_keeps_first_registration(spark):
    requests = [
        (seq, "register", name, None, None, None, None, 5)
        for seq, name in enumerate(["Aa", "Aa", "BB"])
    ]
    empty_users_df = spark.createDataFrame([], USERS.schema)
    update = apply_account_requests(
        empty_users_df, spark.createDataFrame(requests, CHANGE_REQUESTS.schema)
    )
    assert_rows_equal(
        update.decisions.select("seq", "status"),
        enumerate(["accepted", "name_taken", "id_collision"]),
    )
    assert_rows_equal(update.accounts, [("Aa", 2112, True, [], 5)])


def test_repeated_register_remove_cycles_resolve_in_few_passes(spark, monkeypatch):
    calls = []
    original_materialize_all = account_rules.materialize_all
    monkeypatch.setattr(
        account_rules,
        "materialize_all",
        lambda *args: calls.append(1) or original_materialize_all(*args),
    )
    rng = random.Random(0)
    steps = [(action, "Aa") for action in ("register", "pref", "remove_user")] * 1000
    steps += [
        (rng.choice(["register", "pref", "remove_user"]), rng.choice(["Aa", "BB", "C"]))
        for _ in range(600)
    ]
    requests = [
        (seq * 999 - 10**6, *step, None, None, None, "War", 5)
        for seq, step in enumerate(steps)
    ]
    empty_users_df = spark.createDataFrame([], USERS.schema)
    update = apply_account_requests(
        empty_users_df, spark.createDataFrame(requests, CHANGE_REQUESTS.schema)
    )
    expected_accounts, expected_statuses = reference_accounts([], requests)
    assert_rows_equal(
        update.decisions.select("seq", "status"), expected_statuses.items()
    )
    assert_rows_equal(update.accounts, expected_accounts)
    assert len(calls) <= 11


def test_incremental_monthly_counts_match_recompute_and_write_only_changed_months(
    spark, awkward, store
):
    ratings_df = awkward.read(RATINGS)
    events_df = awkward.read(RATING_EVENTS)
    store.commit(replace(MONTHLY_COUNTS, monthly_counts(ratings_df)))
    for _ in range(2):
        add_to_monthly_counts(store, ratings_df, events_df, batch="march")
    merged_df = spark.createDataFrame(
        reference_ratings(INPUT_ROWS[RATINGS], INPUT_ROWS[RATING_EVENTS], []),
        RATINGS.schema,
    )
    assert collect_sorted_rows(store.read(MONTHLY_COUNTS)) == collect_sorted_rows(
        monthly_counts(merged_df)
    )
    _, patch_path = store.paths(MONTHLY_COUNTS)
    assert_rows_equal(
        spark.read.parquet(patch_path).select("yearmonth").distinct(),
        [(202401,), (202402,)],
    )


def test_export_neighbours_writes_plain_json(awkward, store):
    exchange.export_neighbours(awkward, store)
    [export_dir] = store.paths(NEIGHBOUR_DOCUMENTS)
    documents = [
        json.loads(line)
        for file in Path(export_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert {"mid": 11, "recs": None} in documents
    assert {"mid": 12, "recs": []} in documents
    assert all(
        set(entry) == {"mid", "score"}
        for document in documents
        for entry in document["recs"] or []
    )


def test_export_rating_log_writes_all_events_in_arrival_order(awkward, store):
    exchange.export_rating_log(awkward, store)
    files = sorted(Path(store.paths(RATING_LOG)[0]).glob("*.txt"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert lines == [
        f"MOVIE_RATING_PREFIX:{uid}|{mid}|{score}|{ts}"
        for _, uid, mid, score, ts in INPUT_ROWS[RATING_EVENTS]
    ]


@pytest.mark.parametrize(
    ("score", "text"),
    [
        (4.0, "4.0"),
        (1e7, "1.0E7"),
        (5e-4, "5.0E-4"),
        (0.1 + 0.2, "0.30000000000000004"),
        (2e23, "2.0E23"),
        (-1e23, "-1.0E23"),
        (2.0**63, "9.223372036854776E18"),
        (1.7976931348623157e308, "1.7976931348623157E308"),
    ],
)
def test_rating_log_round_trip(spark, score, text):
    event = (1, -(2**63), 2**40, score, -5)
    log_df = format_rating_log(spark.createDataFrame([event], RATING_EVENTS.schema))
    assert log_df.first().line == f"MOVIE_RATING_PREFIX:{-(2**63)}|{2**40}|{text}|-5"
    assert_rows_equal(valid_events(parse_rating_log(log_df)), [event])


def test_kafka_seq_is_unique_and_increasing_within_partition(spark):
    records = [(0, 1, b"b"), (1, 0, "é".encode()), (0, 0, b"a"), (1, 1, None)]
    schema = "partition int, offset bigint, value binary, headers array<struct<key: string, value: binary>>"
    lines_df = from_kafka_records(
        spark.createDataFrame([(*record, None) for record in records], schema),
        SERVICE_LOG,
    )
    assert [row.line for row in lines_df.orderBy("seq").collect()] == [
        "a",
        "é",
        "b",
        None,
    ]
    assert lines_df.agg(F.count_distinct("seq")).first()[0] == 4


@pytest.mark.parametrize(
    "table", [RATING_EVENTS, SERVICE_LOG], ids=lambda table: table.name
)
def test_kafka_round_trip_preserves_rows_and_seq(awkward, table):
    records_df = to_kafka_records(awkward.read(table)).withColumns(
        {"partition": F.lit(0), "offset": F.lit(0)}
    )
    assert_rows_equal(from_kafka_records(records_df, table), INPUT_ROWS[table])
