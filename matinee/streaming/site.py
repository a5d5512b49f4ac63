"""A single streaming job for all site writes, so the tables are consistent with each other after every batch.

The following rules hold regardless of batch boundaries:

* Requests are applied in ``seq`` order. A deleted username or tag can be registered or posted again.
* Rating events come from a separate feed, so they are ordered against deletes by event time: a delete removes the
  (user, movie) pair's bulk-loaded rows and its events up to that time, and later events create a new rating.
* A deleted movie is removed from the catalogue, the search tables and all live lists, where the next most similar
  movie replaces it. No other deletes cascade; in particular, the history logs user activity and keeps deleted ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.concurrency import run_concurrently
from matinee.jobs.maintenance import REMOVALS, account_changes
from matinee.jobs.search import refresh_stale_search_tables, build_index_update_changes
from matinee.operators.index import TAG_FIELD, build_tag_postings
from matinee.operators.joins import (
    make_key_fetcher,
    flag_matches,
    semi_join,
    join_skewed,
    anti_join,
)
from matinee.operators.lists import unpack_lists
from matinee.operators.live import (
    Similarity,
    FilteredSimilarity,
    merge_history,
    rescore_candidates,
    seen_movies,
    get_unseen_candidates,
)
from matinee.operators.ratings import RATING_KEY, summarize_events
from matinee.operators.tags import (
    append_tags_to_documents,
    extract_posted_tags,
    refused_tags,
    search_documents,
)
from matinee.sources.scratch import materialize
from matinee.sources.store import Change, Store, append, delete, upsert
from matinee.streaming.ratings import EventBatch
from matinee.streaming.recommender import live_list_change
from matinee.streaming.runner import start_job
from matinee.tables import (
    HISTORY,
    LIVE_CANDIDATES,
    LIVE_LISTS,
    MOVIES,
    POSTINGS,
    RATING_JOURNAL,
    RATINGS,
    REFUSED_TAGS,
    REMOVED_MOVIES,
    SEARCH_DOCUMENTS,
    TAGS,
    USERS,
)

_EVENT_COLUMNS = ("seq", "uid", "mid", "score", "ts")


def start_all_changes(
    events: DataFrame,
    requests: DataFrame,
    source: Store,
    target: Store,
    similarity: Similarity,
    live: bool = False,
) -> list[StreamingQuery]:
    """Apply ratings, tags, account requests and deletes to the tables, the search index and the live lists."""
    target.adopt(source, MOVIES, USERS, RATINGS, TAGS)
    refresh_stale_search_tables(source, target, with_index=True)

    def build_changes(batch_df: DataFrame) -> list[Change]:
        is_event = F.col("action").isNull()
        events_df = batch_df.filter(is_event).select(*_EVENT_COLUMNS)
        requests_df = batch_df.filter(~is_event).drop("score")
        (user_changes, _), catalogue_changes, rating_changes = run_concurrently(
            target.spark,
            lambda: account_changes(target, requests_df),
            lambda: _build_catalogue_changes(target, requests_df),
            lambda: _build_rating_changes(target, events_df, requests_df, similarity),
        )
        return [*user_changes, *catalogue_changes, *rating_changes]

    stream_df = events.unionByName(requests, allowMissingColumns=True)
    return [start_job("all_changes", stream_df, target, build_changes, live)]


def _get_delete_keys(
    requests: DataFrame, action: str, *extra_columns: str
) -> DataFrame:
    """Return the keys and extra columns of the delete requests for ``action``, dropping rows with nulls."""
    return (
        requests.filter(F.col("action") == action)
        .select(*REMOVALS[action].key, *extra_columns)
        .dropna()
    )


def _build_catalogue_changes(store: Store, requests: DataFrame) -> list[Change]:
    """Build the tag, movie and search table changes. New tags apply incrementally; only deletes rebuild a movie's entries."""
    deleted_movies_df = _get_delete_keys(requests, "remove_movie")
    deleted_tags_df = _get_delete_keys(requests, "remove_tag")
    latest_deletes_df = (
        _get_delete_keys(requests, "remove_tag", "seq")
        .groupBy(*TAGS.key)
        .agg(F.max("seq").alias("until"))
    )
    new_tags_df = join_skewed(
        extract_posted_tags(requests), latest_deletes_df, TAGS.key, "left"
    )
    new_tags_df = new_tags_df.filter(
        F.col("until").isNull() | (F.col("seq") > F.col("until"))
    ).drop("until")

    new_tags_df = materialize(new_tags_df)
    rebuild_mids_df = deleted_tags_df.select("mid")
    fetch_affected_rows = make_key_fetcher(
        new_tags_df.select("mid").union(rebuild_mids_df).union(deleted_movies_df), "mid"
    )
    documents_df = anti_join(
        fetch_affected_rows(store.read(SEARCH_DOCUMENTS)), deleted_movies_df
    )
    remaining_tags_df = anti_join(
        make_key_fetcher(rebuild_mids_df, "mid")(store.read(TAGS)), deleted_tags_df
    )
    tags_df = materialize(remaining_tags_df.unionByName(new_tags_df))
    rebuilt_docs_df = search_documents(
        semi_join(documents_df, rebuild_mids_df).drop("tags"), tags_df
    )
    updated_docs_df = append_tags_to_documents(
        anti_join(documents_df, rebuild_mids_df), new_tags_df
    )
    postings_df = flag_matches(
        fetch_affected_rows(store.read(POSTINGS)), deleted_movies_df, "removed"
    )
    stale_postings_df = postings_df.filter(
        F.col("removed") | (F.col("field") == TAG_FIELD)
    )
    return [
        append(REFUSED_TAGS, refused_tags(requests)),
        delete(TAGS, deleted_tags_df),
        append(TAGS, new_tags_df),
        delete(MOVIES, deleted_movies_df),
        append(REMOVED_MOVIES, deleted_movies_df.distinct()),
        upsert(
            SEARCH_DOCUMENTS,
            rebuilt_docs_df.unionByName(updated_docs_df),
            clearing=deleted_movies_df,
        ),
        *build_index_update_changes(
            store,
            stale_postings_df,
            build_tag_postings(
                documents_df,
                tags_df,
                extending=anti_join(stale_postings_df, rebuild_mids_df),
            ),
        ),
    ]


def _build_rating_changes(
    store: Store, events: DataFrame, requests: DataFrame, similarity: Similarity
) -> list[Change]:
    """Build the rating, history and live list changes. Rating keys that were ever deleted are replayed from the journal."""
    new_entries_df = events.withColumn("removal", F.lit(False)).unionByName(
        _get_delete_keys(requests, "remove_rating", "seq", "ts").withColumn(
            "removal", F.lit(True)
        ),
        allowMissingColumns=True,
    )
    deleted_movies_df = _get_delete_keys(requests, "remove_movie")
    affected_users_df = new_entries_df.select("uid")
    if not deleted_movies_df.isEmpty():
        # Check candidates too: one that is not in the final list has still displaced another movie.
        candidate_pairs_df = store.read_or_empty(LIVE_CANDIDATES).union(
            unpack_lists(store.read_or_empty(LIVE_LISTS)).select(RATING_KEY)
        )
        affected_users_df = affected_users_df.union(
            semi_join(candidate_pairs_df, deleted_movies_df).select("uid")
        )
    affected_users_df = materialize(affected_users_df.distinct())
    fetch_user_rows = make_key_fetcher(affected_users_df, "uid")

    journal_df = EventBatch(store, new_entries_df).state(RATING_JOURNAL, *RATING_KEY)
    deleted_keys_df, replayed_ratings_df = _replay_journal(
        journal_df.unionByName(new_entries_df)
    )
    incremental_batch = EventBatch(store, anti_join(events, deleted_keys_df))

    history_df = materialize(
        merge_history(fetch_user_rows(store.read_or_empty(HISTORY)), events)
    )
    rated_df = seen_movies(
        fetch_user_rows(store.read(RATINGS).select(*RATING_KEY).distinct()), events
    )
    seen_df = anti_join(rated_df, deleted_keys_df).union(
        replayed_ratings_df.select(*RATING_KEY)
    )
    all_deleted_movies_df = store.read_or_empty(REMOVED_MOVIES).union(deleted_movies_df)
    candidates_df = materialize(
        get_unseen_candidates(
            history_df, seen_df, FilteredSimilarity(similarity, all_deleted_movies_df)
        )
    )
    return [
        append(RATING_JOURNAL, new_entries_df),
        *incremental_batch.rating_changes(),
        upsert(RATINGS, replayed_ratings_df, clearing=deleted_keys_df),
        upsert(HISTORY, history_df),
        upsert(LIVE_CANDIDATES, candidates_df, clearing=affected_users_df),
        live_list_change(
            rescore_candidates(candidates_df, history_df, similarity), affected_users_df
        ),
    ]


def _replay_journal(journal_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rating keys that have a delete in the journal, and the ratings rebuilt from events after the last one."""
    cutoffs_df = materialize(
        journal_df.filter("removal")
        .groupBy(*RATING_KEY)
        .agg(F.max("ts").alias("cutoff"))
    )
    post_delete_df = (
        journal_df.join(cutoffs_df, RATING_KEY)
        .filter(F.col("ts") > F.col("cutoff"))
        .select(*_EVENT_COLUMNS)
    )
    return cutoffs_df.select(*RATING_KEY), summarize_events(post_delete_df).select(
        *RATING_KEY, "score", F.col("first_ts").alias("ts")
    )
