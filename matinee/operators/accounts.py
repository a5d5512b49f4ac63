"""Account registrations, genre choices and removals.

Requests take effect in ``seq`` order but are not processed sequentially. Instead, each account's *span* is computed
first: the ``seq`` interval from ``since`` to ``until`` during which it exists, where a null bound is open-ended.
Each request is then validated against the latest span for its username.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import hash_username, pieces
from matinee.operators.joins import flag_matches, join_skewed
from matinee.operators.lists import concat_arrays_in_order, coalesce_to_empty
from matinee.operators.ranking import first_per_key, forward_fill
from matinee.sources.scratch import materialize, materialize_all

ACCOUNT_ACTIONS = ("register", "pref", "remove_user")

_ACCOUNT_COLUMNS = ("username", "uid", "first", "pref_genres", "ts")


class AccountUpdate(NamedTuple):
    """The result of applying a batch of account requests.

    Attributes:
        decisions: Each registration and genre choice with its ``status``: accepted, no_name, name_taken,
            id_collision, no_genres or unknown_user. A registration's ``uid`` is the hash of its username.
        accounts: The final state of the accounts that were created or updated.
        closed: The usernames whose account was removed. They may have been registered again.
    """

    decisions: DataFrame
    accounts: DataFrame
    closed: DataFrame


def pseudonymise_users(users: DataFrame) -> DataFrame:
    """Replace each username with a pseudonym derived from the user id."""
    return users.withColumn(
        "username", F.concat(F.lit("user"), F.col("uid").cast("string"))
    )


def apply_account_requests(users: DataFrame, requests: DataFrame) -> AccountUpdate:
    """Apply ``register``, ``pref`` and ``remove_user`` requests to the existing accounts.

    A registration is rejected if its username or hashed id is in use at that ``seq``. A genre choice is appended,
    including duplicates and unknown labels, if the account exists at that ``seq``. Usernames must match exactly.
    """
    action = F.col("action")
    requests = requests.filter(action.isin(*ACCOUNT_ACTIONS))
    registrations = requests.filter(action == "register").withColumn(
        "uid", hash_username("username")
    )
    choices = requests.filter(action == "pref")
    removals = requests.filter(action == "remove_user").select(
        "username", F.col("seq").alias("until")
    )

    flagged_users = flag_matches(users, requests.select("username"), "named")
    affected_users = flag_matches(
        flagged_users, registrations.select("uid"), "holds_id"
    ).filter(F.col("named") | F.col("holds_id"))
    first_removals = removals.groupBy("username").agg(F.min("until").alias("until"))
    existing_spans = materialize(
        affected_users.select(*_ACCOUNT_COLUMNS).join(
            first_removals, "username", "left"
        )
    )
    new_spans = _build_new_account_spans(
        existing_spans, registrations.dropna(subset="username"), removals
    )
    spans = existing_spans.unionByName(new_spans, allowMissingColumns=True)

    decisions = materialize(
        _join_account_span(registrations.unionByName(choices), spans).withColumn(
            "status", _build_status_column()
        )
    )
    active_choices = decisions.filter(
        (action == "pref") & (F.col("status") == "accepted") & F.col("until").isNull()
    )
    return AccountUpdate(
        decisions=decisions.select(*requests.columns, "status"),
        accounts=_append_genre_choices(
            spans.filter(F.col("until").isNull()), active_choices
        ),
        closed=spans.filter(F.col("until").isNotNull()).select("username"),
    )


def _filter_available_registrations(
    registrations: DataFrame, spans: DataFrame, key: str
) -> DataFrame:
    """Keep the registrations that occur after every span with the same ``key`` has ended."""
    key_usage = spans.groupBy(key).agg(
        F.bool_or(F.col("until").isNull()).alias("_held"),
        F.max("until").alias("_released"),
    )
    is_available = F.col("_held").isNull() | (
        ~F.col("_held") & (F.col("seq") > F.col("_released"))
    )
    return (
        join_skewed(registrations, key_usage, key, "left")
        .filter(is_available)
        .drop("_held", "_released")
    )


def _build_new_account_spans(
    existing_spans: DataFrame, registrations: DataFrame, removals: DataFrame
) -> DataFrame:
    """Build the spans of the accounts created by the registrations.

    Equal usernames hash to the same id, so the first available registration per id is accepted. A later one can be
    accepted only if that account is removed within the batch.
    """
    candidates = registrations.select("seq", "username", "uid", "ts")
    candidates = _filter_available_registrations(
        _filter_available_registrations(candidates, existing_spans, "username"),
        existing_spans,
        "uid",
    )
    if removals.isEmpty():
        accepted = materialize(first_per_key(candidates, ["uid"], ["seq"]))
    else:
        removal_events = removals.withColumn("seq", F.col("until"))
        timeline = materialize(
            candidates.unionByName(removal_events, allowMissingColumns=True)
        )
        with_next_removal = forward_fill(
            timeline, "username", _reverse_seq_order(), F.col("until"), "until"
        )
        accepted = _resolve_registration_chain(
            materialize(with_next_removal.dropna(subset="uid"))
        )
    defaults = {"first": F.lit(True), "pref_genres": F.array().cast("array<string>")}
    return accepted.withColumnRenamed("seq", "since").withColumns(defaults)


def _reverse_seq_order() -> Column:
    return F.bitwise_not("seq")


def _resolve_registration_chain(candidates: DataFrame) -> DataFrame:
    """Return the accepted registrations: the first per id, then the first after each accepted one's ``until``.

    Each registration points to the successor (``heir``) it would have if accepted. The chain is resolved by pointer
    doubling, so a username that is registered and removed n times takes log2(n) iterations.
    """
    releases = candidates.select(
        "uid", F.col("until").alias("seq"), F.col("seq").alias("owner")
    ).dropna()
    timeline = (
        releases.select("uid", "seq")
        .distinct()
        .unionByName(
            candidates.select("uid", "seq", F.col("seq").alias("heir")),
            allowMissingColumns=True,
        )
    )
    successors = releases.join(
        forward_fill(timeline, "uid", _reverse_seq_order(), F.col("heir"), "heir"),
        ["uid", "seq"],
    )
    pointers = materialize(
        successors.select(F.col("owner").alias("seq"), "heir").dropna()
    )
    accepted = candidates.groupBy("uid").agg(F.min("seq").alias("seq")).select("seq")
    while not pointers.isEmpty():
        next_pointers = pointers.toDF("heir", "next_heir")
        accepted, pointers = materialize_all(
            accepted.union(accepted.join(pointers, "seq").select("heir")),
            pointers.join(next_pointers, "heir").select(
                "seq", F.col("next_heir").alias("heir")
            ),
        )
    return candidates.join(accepted, "seq", "left_semi")


def _join_account_span(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``holder``, ``since`` and ``until`` from the account with the request's username as of its ``seq``."""
    span = F.struct(F.col("username").alias("holder"), "since", "until").alias("span")
    span_starts = spans.select(
        "username", F.coalesce("since", F.lit(-(2**63))).alias("seq"), span
    )
    timeline = materialize(requests.unionByName(span_starts, allowMissingColumns=True))
    with_latest_span = forward_fill(
        timeline, "username", F.col("seq"), F.col("span"), "span"
    ).dropna(subset="action")
    is_active = F.col("span.until").isNull() | (F.col("span.until") > F.col("seq"))
    return with_latest_span.withColumn("span", F.when(is_active, F.col("span"))).select(
        *requests.columns, "span.*"
    )


def _build_status_column() -> Column:
    account_exists = F.col("holder").isNotNull()
    registration_status = (
        F.when(F.col("since") == F.col("seq"), "accepted")
        .when(account_exists, "name_taken")
        .otherwise("id_collision")
    )
    choice_status = (
        F.when(F.col("genres").isNull(), "no_genres")
        .when(account_exists, "accepted")
        .otherwise("unknown_user")
    )
    return (
        F.when(F.col("username").isNull(), "no_name")
        .when(F.col("action") == "register", registration_status)
        .otherwise(choice_status)
    )


def _append_genre_choices(spans: DataFrame, choices: DataFrame) -> DataFrame:
    """Append the chosen genres in ``seq`` order and return only the new or updated accounts."""
    chosen_genres = concat_arrays_in_order(
        choices, "username", ["seq"], pieces("genres", ","), "chosen"
    )
    accounts = spans.join(chosen_genres, "username", "left")
    has_choices = F.col("chosen").isNotNull()
    updated_columns = {
        "first": F.when(has_choices, False).otherwise(F.col("first")),
        "pref_genres": F.concat(
            coalesce_to_empty("pref_genres"), coalesce_to_empty("chosen")
        ),
    }
    return (
        accounts.filter(has_choices | F.col("since").isNotNull())
        .withColumns(updated_columns)
        .select(*_ACCOUNT_COLUMNS)
    )
