"""The real-time pipeline as three chained jobs on one store, each consuming the previous job's output feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.live import Similarity
from matinee.sources.endpoints import Endpoint
from matinee.sources.feeds import read_stream
from matinee.sources.store import Store
from matinee.streaming.log import start_log_filter
from matinee.streaming.ratings import start_rating_intake
from matinee.streaming.recommender import start_payload_recommender
from matinee.streaming.runner import await_all
from matinee.tables import INTAKE_LOG, RATING_PAYLOADS


def start_live_site(
    events: DataFrame,
    source: Store,
    target: Store,
    similarity: Similarity,
    log_feed: Endpoint | None = None,
    payload_feed: Endpoint | None = None,
    live: bool = False,
) -> list[StreamingQuery]:
    """Run rating ingestion, the log filter and the recommender as separate streams connected by two feeds.

    With ``live=True`` they run concurrently. Otherwise each starts once the previous one has drained its input.
    """
    spark = target.spark
    log_feed = log_feed or Endpoint.of(target, INTAKE_LOG)
    payload_feed = payload_feed or Endpoint.of(target, RATING_PAYLOADS)
    queries = []

    def track_job(job_queries: list[StreamingQuery]) -> None:
        queries.extend(job_queries)
        if not live:
            await_all(*job_queries)

    try:
        track_job(start_rating_intake(events, source, target, log_feed, live))
        track_job(
            start_log_filter(
                read_stream(spark, log_feed, INTAKE_LOG), target, payload_feed, live
            )
        )
        payloads_df = read_stream(spark, payload_feed, RATING_PAYLOADS)
        track_job(start_payload_recommender(payloads_df, target, similarity, live=live))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries
