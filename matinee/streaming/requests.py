"""Ingest new tags, registrations and genre preferences. Batches must arrive in ``seq`` order, as they do from feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs.maintenance import account_changes
from matinee.jobs.search import refresh_stale_search_tables, index_posted_tags
from matinee.operators.joins import make_key_fetcher
from matinee.operators.tags import (
    append_tags_to_documents,
    extract_posted_tags,
    refused_tags,
)
from matinee.sources.store import Change, Store, append, upsert
from matinee.streaming.runner import start_job
from matinee.tables import POSTINGS, REFUSED_TAGS, SEARCH_DOCUMENTS, TAGS, USERS


def start_tag_intake(
    requests: DataFrame, source: Store, target: Store, live: bool = False
) -> list[StreamingQuery]:
    """Append each posted tag to the tags table and its movie's search document, and quarantine incomplete requests.

    If ``target`` has a search index, it is updated as well.
    """
    target.adopt(source, TAGS)
    refresh_stale_search_tables(source, target, with_index=target.has(POSTINGS))

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_tags_df = extract_posted_tags(batch_df)
        documents_df = make_key_fetcher(new_tags_df, "mid")(
            target.read(SEARCH_DOCUMENTS)
        )
        return [
            append(TAGS, new_tags_df),
            append(REFUSED_TAGS, refused_tags(batch_df)),
            upsert(
                SEARCH_DOCUMENTS, append_tags_to_documents(documents_df, new_tags_df)
            ),
            *(
                index_posted_tags(target, documents_df, new_tags_df)
                if target.has(POSTINGS)
                else []
            ),
        ]

    return [
        start_job(
            "tag_intake",
            requests.filter(F.col("action") == "newtag"),
            target,
            build_changes,
            live,
        )
    ]


def start_account_intake(
    requests: DataFrame, source: Store, target: Store, live: bool = False
) -> list[StreamingQuery]:
    """Apply registrations and genre preferences to the accounts, and quarantine rejected requests with a reason."""
    target.adopt(source, USERS)

    def build_changes(batch_df: DataFrame) -> list[Change]:
        changes, _ = account_changes(target, batch_df)
        return changes

    account_requests_df = requests.filter(F.col("action").isin("register", "pref"))
    return [
        start_job("account_intake", account_requests_df, target, build_changes, live)
    ]
