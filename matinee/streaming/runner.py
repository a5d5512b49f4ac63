"""Run streaming jobs with exactly-once semantics.

A job's checkpoint is kept inside its target store, so the two stay together. With ``live=True`` a job runs until
it is stopped; otherwise it processes the available data and terminates. Both modes resume from the checkpoint.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.sources.endpoints import Endpoint
from matinee.sources.feeds import FeedWriter
from matinee.sources.scratch import materialize_batch, scratch_scope
from matinee.sources.store import Change, Store
from matinee.tables import Table

LIVE_TRIGGER_INTERVAL = "2 seconds"

Step = Callable[[DataFrame], list[Change]]


class Output(NamedTuple):
    """A job's output feed. ``rows`` transforms each batch; ``sink`` defaults to the table's folder in the job's store."""

    table: Table
    rows: Callable[[DataFrame], DataFrame]
    sink: Endpoint | None = None


def start_job(
    name: str,
    stream_df: DataFrame,
    store: Store,
    build_changes: Step,
    live: bool,
    output: Output | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of ``build_changes`` for each micro-batch, then writes its ``output``.

    The batch ID is committed with the changes, so a batch that Spark replays after a failure is not applied twice.
    Downstream consumers can rely on an output row's effects already being committed to the store.
    """
    if output:
        sink, writer_id = (
            (output.sink, f"{store.root}#{name}")
            if output.sink
            else (Endpoint.of(store, output.table), name)
        )
        feed_writer = FeedWriter(store.spark, sink, output.table, writer_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.progress(name)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of '{name}' is behind {store.root}; it was lost or replaced."
            )
        with scratch_scope(store.spark):
            materialized_df = materialize_batch(batch_df)
            if batch_id != last_batch_id:
                store.commit(*build_changes(materialized_df), progress={name: batch_id})
            if output:
                feed_writer.append(output.rows(materialized_df), batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=LIVE_TRIGGER_INTERVAL)
        if live
        else writer.trigger(availableNow=True)
    ).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
