"""Incrementally maintain rating counts, average scores and monthly rankings.

An updated rating or a late event must retract an earlier contribution. Each batch is therefore converted to
signed deltas on integer counts, which cancel exactly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.joins import make_key_fetcher, semi_join, anti_join
from matinee.operators.ranking import order_by_score_desc, top_k
from matinee.operators.rating_log import parse_rating_log, valid_events
from matinee.operators.ratings import RATING_KEY
from matinee.operators.statistics import apply_count_deltas, add_rating_month
from matinee.sources.scratch import materialize
from matinee.sources.store import Change, Store, replace, upsert
from matinee.streaming.ratings import EventBatch
from matinee.streaming.runner import start_job
from matinee.tables import (
    AVERAGE_SCORES,
    FIRST_MONTHS,
    HOT_LISTS,
    LIVE_MONTHLY_COUNTS,
    RATING_COUNTS,
    RATINGS,
    SCORE_COUNTS,
    Table,
)

HOT_LIST_LENGTH = 6

# Events outside this month range are treated as producer clock errors and ignored.
_FIRST_MONTH, _LAST_MONTH = 1970_01, 9999_12


def start_movie_statistics(
    events: DataFrame, source: Store, target: Store, live: bool = False
) -> list[StreamingQuery]:
    """Upsert rating events into the ratings table and update each movie's rating count and average score."""

    def rebuild_stats_if_stale() -> None:
        if not target.is_current(SCORE_COUNTS, RATINGS):
            target.commit(
                *_build_movie_stats_changes(
                    replace, _count_scores(target.read(RATINGS), 1)
                )
            )

    target.adopt(source, RATINGS)
    rebuild_stats_if_stale()

    def build_changes(batch_df: DataFrame) -> list[Change]:
        rebuild_stats_if_stale()
        batch = EventBatch(target, batch_df)
        deltas_df = _count_scores(batch.new_ratings, 1).union(
            _count_scores(batch.old_ratings, -1)
        )
        counts_df = apply_count_deltas(batch.state(SCORE_COUNTS, "mid"), deltas_df, "n")
        return [*batch.rating_changes(), *_build_movie_stats_changes(upsert, counts_df)]

    return [start_job("movie_statistics", events, target, build_changes, live)]


def start_hot_movies(
    log: DataFrame, target: Store, live: bool = False
) -> list[StreamingQuery]:
    """Maintain each month's most-rated movies from the raw log.

    Each (user, movie) pair is counted once, in the month of its earliest event.
    """
    key_columns = ["yearmonth", "mid"]

    def build_changes(batch_df: DataFrame) -> list[Change]:
        changed_pairs_df = materialize(
            _get_new_or_backdated_pairs(EventBatch(target, batch_df))
        )
        delta_expr = F.stack(
            F.lit(2), "yearmonth", F.lit(1), "old_month", F.lit(-1)
        ).alias("yearmonth", "n_ratings")
        deltas_df = changed_pairs_df.select("mid", delta_expr).dropna()
        stored_counts_df = make_key_fetcher(deltas_df, "yearmonth")(
            target.read_or_empty(LIVE_MONTHLY_COUNTS)
        )
        updated_counts_df = materialize(
            apply_count_deltas(
                semi_join(stored_counts_df, deltas_df.select(*key_columns)),
                deltas_df,
                "n_ratings",
            )
        )
        monthly_counts_df = anti_join(
            stored_counts_df, deltas_df.select(*key_columns)
        ).unionByName(updated_counts_df)
        top_movies_df = top_k(
            monthly_counts_df,
            ["yearmonth"],
            order_by_score_desc("n_ratings"),
            HOT_LIST_LENGTH,
        )
        return [
            upsert(FIRST_MONTHS, changed_pairs_df),
            upsert(LIVE_MONTHLY_COUNTS, updated_counts_df, clearing=deltas_df),
            upsert(HOT_LISTS, top_movies_df, clearing=deltas_df),
        ]

    return [
        start_job(
            "hot_movies",
            valid_events(parse_rating_log(log)),
            target,
            build_changes,
            live,
        )
    ]


def _count_scores(ratings_df: DataFrame, sign: int) -> DataFrame:
    return ratings_df.groupBy("mid", "score").agg((F.count("*") * sign).alias("n"))


def _build_movie_stats_changes(
    make_change: Callable[[Table, DataFrame], Change], score_counts_df: DataFrame
) -> list[Change]:
    counts_df = materialize(score_counts_df)
    avg_score = (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("avg_score")
    return [
        make_change(SCORE_COUNTS, counts_df),
        make_change(
            RATING_COUNTS, counts_df.groupBy("mid").agg(F.sum("n").alias("n_ratings"))
        ),
        make_change(
            AVERAGE_SCORES,
            counts_df.filter(F.col("score").isNotNull()).groupBy("mid").agg(avg_score),
        ),
    ]


def _get_new_or_backdated_pairs(batch: EventBatch) -> DataFrame:
    """Return ``(uid, mid, yearmonth, old_month)`` for pairs that are new or moved to an earlier month by a late event."""
    events_df = add_rating_month(batch.events).filter(
        F.col("yearmonth").between(_FIRST_MONTH, _LAST_MONTH)
    )
    earliest_months_df = events_df.groupBy(*RATING_KEY).agg(
        F.min("yearmonth").alias("yearmonth")
    )
    stored_months_df = batch.state(FIRST_MONTHS, *RATING_KEY).withColumnRenamed(
        "yearmonth", "old_month"
    )
    is_new_or_backdated = F.col("old_month").isNull() | (
        F.col("yearmonth") < F.col("old_month")
    )
    return earliest_months_df.join(stored_months_df, RATING_KEY, "left").filter(
        is_new_or_backdated
    )
