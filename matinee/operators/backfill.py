"""Backfill the live recommendations for every historical event and evaluate their quality.

Applies the same rules as ``live``, but in arrival order. To handle skew from users with a large share of all events,
each user's events are split into *chunks*, and every step operates per chunk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.months import yearmonth
from matinee.operators.evidence import lookup_evidence
from matinee.operators.joins import semi_join, repartition_across_cores
from matinee.operators.lists import collect_in_order
from matinee.operators.live import (
    CANDIDATE_COUNT,
    RECENT_COUNT,
    ListSimilarity,
    Similarity,
    fetch_trigger_neighbours,
    score_candidates,
)
from matinee.operators.ranking import number_rows
from matinee.operators.ratings import RATING_KEY
from matinee.operators.tiles import assign_block
from matinee.sources.scratch import (
    run_in_waves,
    materialize,
    materialize_step,
    compute_wave_count,
)

# Number of events whose neighbours or evidence are shuffled in one pass. Larger inputs are processed in waves.
EVENTS_PER_PASS = 1_500_000

_TRIGGER_KEY = ["uid", "chunk", "trigger_mid"]


def compute_recs_per_event(
    events: DataFrame, ratings: DataFrame, similarity: Similarity, chunk_size: int = 500
) -> DataFrame:
    """Return ``(seq, uid, mid, score, rank)``: point-in-time recommendations for each event, ignoring later events."""

    def build_triggers() -> DataFrame:
        # Events for the same movie read the same similarity lists, so they share a wave. Events that contribute to
        # the same recommendation list must also share a wave.
        wave_key = F.min("mid").over(Window.partitionBy("seq", "uid")).alias("dealt_by")
        numbered = number_rows(
            events.select("seq", *RATING_KEY, "score", wave_key), "uid", "seq", "number"
        )
        chunked = numbered.withColumns(
            {
                "chunk": F.floor(F.col("number") / chunk_size),
                "trigger_mid": F.col("mid"),
            }
        )
        shortlists = materialize(
            _build_shortlists(chunked, _find_first_ratings(events, ratings), similarity)
        )
        unseen_at_event = F.filter(
            "shortlist",
            lambda entry: F.coalesce(entry.seen_at > F.col("seq"), F.lit(True)),
        )
        candidates = F.slice(unseen_at_event, 1, CANDIDATE_COUNT)["mid"].alias("mids")
        with_shortlists = _add_recent_ratings(chunked, chunk_size).join(
            shortlists, _TRIGGER_KEY
        )
        return with_shortlists.select("seq", "uid", "recent", candidates, "dealt_by")

    triggers = materialize_step(events.sparkSession, build_triggers)
    n_waves = compute_wave_count(triggers.count(), EVENTS_PER_PASS)

    def process_wave(wave: int) -> DataFrame:
        return _score_trigger_candidates(
            triggers.filter(assign_block("dealt_by", n_waves) == wave).drop("dealt_by"),
            similarity,
        )

    return run_in_waves(events.sparkSession, n_waves, process_wave)


def _score_trigger_candidates(triggers: DataFrame, similarity: Similarity) -> DataFrame:
    if isinstance(similarity, ListSimilarity):
        return score_candidates(
            lookup_evidence(triggers, similarity.lists), ["seq", "uid"]
        )
    pairs = repartition_across_cores(triggers, "seq").select(
        "seq", "uid", F.explode_outer("mids").alias("mid"), F.inline("recent")
    )
    return score_candidates(
        similarity.between(pairs, triggers.select(F.explode("mids").alias("mid"))),
        ["seq", "uid"],
    )


def compute_hit_rate(events: DataFrame, recs: DataFrame) -> DataFrame:
    """Compute, per UTC month, how often a user's next rated movie was recommended after their previous rating.

    ``recs`` is the output of ``compute_recs_per_event``. ``n_ratings`` counts events that have a previous event from
    the same user, ``n_offered`` those whose previous event produced recommendations, and ``n_hits`` those whose movie
    was recommended. ``mrr`` is the mean reciprocal rank over all ``n_ratings``, with 0 for a miss.
    """
    numbered = number_rows(events.drop("score"), "uid", "seq", "number")
    previous = numbered.select("uid", (F.col("number") + 1).alias("number"), "seq")
    rec_lists = recs.groupBy("seq").agg(collect_in_order("mid", "rank").alias("listed"))
    with_previous_recs = (
        numbered.drop("seq")
        .join(previous, ["uid", "number"])
        .join(rec_lists, "seq", "left")
    )
    rank = F.array_position("listed", F.col("mid"))
    return with_previous_recs.groupBy(yearmonth(F.col("ts")).alias("yearmonth")).agg(
        F.count("*").alias("n_ratings"),
        F.count("listed").alias("n_offered"),
        F.count_if(rank > 0).alias("n_hits"),
        F.avg(F.when(rank > 0, 1 / rank).otherwise(0.0)).alias("mrr"),
    )


def _add_recent_ratings(chunked: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``recent``, the user's latest ratings as of each event.

    The events preceding a chunk are replicated into it, so the window can look back across chunk boundaries.
    """
    last_chunk = F.floor((F.col("number") + RECENT_COUNT - 1) / chunk_size)
    replicated = chunked.withColumn(
        "serves", F.explode(F.sequence("chunk", last_chunk))
    )
    window = (
        Window.partitionBy("uid", "serves")
        .orderBy("number")
        .rowsBetween(1 - RECENT_COUNT, 0)
    )
    recent = F.collect_list(
        F.struct(F.col("mid").alias("rated_mid"), F.col("score").alias("rated_score"))
    )
    windowed = repartition_across_cores(replicated, "uid", "serves").withColumn(
        "recent", recent.over(window)
    )
    return windowed.filter(F.col("serves") == F.col("chunk"))


def _find_first_ratings(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``(uid, mid, seen_at, stored)``: each rated pair's first ``seq`` and whether it is in ``ratings``."""
    stored_keys = semi_join(ratings.select(*RATING_KEY), events.select("uid"))
    grouped = (
        events.select(*RATING_KEY, "seq")
        .unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
    )
    return materialize(
        grouped.agg(
            F.min("seq").alias("seen_at"),
            F.bool_or(F.col("seq").isNull()).alias("stored"),
        )
    )


def _build_shortlists(
    chunked: DataFrame, first_ratings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return, per chunk and trigger, the neighbours that can be candidates for any of its events, most similar first.

    A shortlist is truncated once it has enough movies that are still unseen at the last of those events. Its other
    entries are rated within the chunk, which bounds its length.
    """
    triggers = materialize(
        chunked.groupBy(*_TRIGGER_KEY).agg(
            F.min("seq").alias("first"), F.max("seq").alias("last")
        )
    )
    n_waves = compute_wave_count(triggers.count(), EVENTS_PER_PASS)

    def process_wave(wave: int) -> DataFrame:
        return _build_trigger_shortlists(
            triggers.filter(assign_block("trigger_mid", n_waves) == wave),
            first_ratings,
            similarity,
        )

    return run_in_waves(chunked.sparkSession, n_waves, process_wave)


def _build_trigger_shortlists(
    triggers: DataFrame, first_ratings: DataFrame, similarity: Similarity
) -> DataFrame:
    neighbours = fetch_trigger_neighbours(
        triggers, first_ratings, similarity, CANDIDATE_COUNT
    ).join(first_ratings, RATING_KEY, "left")
    eligible = neighbours.filter(
        F.col("stored").isNull()
        | (~F.col("stored") & (F.col("seen_at") > F.col("first")))
    )

    stays_unseen = F.col("seen_at").isNull() | (F.col("seen_at") > F.col("last"))
    preceding_window = (
        Window.partitionBy(*_TRIGGER_KEY)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    truncated = eligible.withColumn(
        "safe", F.count_if(stays_unseen).over(preceding_window)
    ).filter(F.col("safe") < CANDIDATE_COUNT)
    return truncated.groupBy(*_TRIGGER_KEY).agg(
        collect_in_order(F.struct("mid", "seen_at"), "rank").alias("shortlist")
    )
