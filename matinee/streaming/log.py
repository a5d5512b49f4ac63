"""Streaming jobs that extract rating events from the raw service log. Each job reads the log once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.rating_log import (
    get_invalid_lines,
    parse_rating_log,
    rating_payloads,
    valid_events,
)
from matinee.sources.endpoints import Endpoint
from matinee.sources.store import Change, Store, append
from matinee.streaming.runner import Output, start_job
from matinee.tables import (
    EMPTY_PAYLOADS,
    LOGGED_EVENTS,
    RATING_PAYLOADS,
    REJECTED_LOG_LINES,
)


def start_log_filter(
    log: DataFrame, target: Store, sink: Endpoint | None = None, live: bool = False
) -> list[StreamingQuery]:
    """Forward the raw payloads of the log's rating lines and quarantine lines with an empty payload."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [append(EMPTY_PAYLOADS, batch_df.filter("payload = ''"))]

    output = Output(
        RATING_PAYLOADS,
        lambda df: df.filter("payload != ''").select("seq", "payload"),
        sink,
    )
    return [
        start_job(
            "log_filter", rating_payloads(log), target, build_changes, live, output
        )
    ]


def start_log_parser(
    log: DataFrame, target: Store, sink: Endpoint | None = None, live: bool = False
) -> list[StreamingQuery]:
    """Parse the log into a feed of typed rating events and quarantine malformed lines."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [append(REJECTED_LOG_LINES, get_invalid_lines(batch_df))]

    output = Output(LOGGED_EVENTS, valid_events, sink)
    return [
        start_job(
            "log_parser", parse_rating_log(log), target, build_changes, live, output
        )
    ]
