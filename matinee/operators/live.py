"""Live recommendations, computed in response to a user's latest rating.

The *trigger* is the movie just rated. Its nearest neighbours that the user has never rated are the
*candidates*. Each candidate is scored from its *evidence*: the user's recent ratings of similar movies.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import MIN_SIMILARITY, round_score
from matinee.operators.evidence import lookup_evidence
from matinee.operators.joins import (
    semi_join,
    join_skewed,
    anti_join,
    build_pushdown_filter,
    repartition_across_cores,
)
from matinee.operators.lists import (
    WAVE_ENTRIES,
    lookup_top_entries,
    coalesce_to_empty,
    unpack_lists,
)
from matinee.operators.ranking import order_by_score_desc, top_k
from matinee.operators.ratings import RATING_KEY
from matinee.sources.scratch import (
    run_in_waves,
    materialize,
    materialize_all,
    materialize_batch,
    compute_wave_count,
)

HISTORY_LENGTH = 40
RECENT_COUNT = 20
CANDIDATE_COUNT = 20
LIKE_THRESHOLD = 3.0

# Broadcasting this many list entries builds a hash table of about 150 MB.
MAX_BROADCAST_ENTRIES = 2_000_000


class Similarity(Protocol):
    """The movie similarity lookups required by the live recommender."""

    def nearest(self, requests: DataFrame) -> DataFrame:
        """Return the ``depth`` nearest neighbours of each request's ``trigger_mid``, as ``mid, sim, rank``."""

    def between(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """Return the pairs with a known similarity between ``mid`` and ``rated_mid``, adding it as ``sim``.

        ``movies`` lists the ``mid`` values in ``pairs``, so that implementations can skip all other movies.
        """

    def large_lists(self, movies: DataFrame) -> DataFrame | None:
        """Return stored lists covering ``movies`` if backed by lists too large to broadcast, otherwise None."""


class ListSimilarity:
    """A ``Similarity`` backed by stored per-movie lists. It is directed: only the candidate's own list is used.

    The entries are counted once. If there are few enough they are broadcast; otherwise each call reads only the
    lists it needs.
    """

    def __init__(self, lists: DataFrame):
        self._lists = lists
        n_entries = lists.agg(F.sum(F.array_size("recs.mid"))).first()[0] or 0
        self._small = n_entries <= MAX_BROADCAST_ENTRIES
        self._waves = compute_wave_count(n_entries, WAVE_ENTRIES)

    @property
    def lists(self) -> DataFrame:
        """All the stored lists."""
        return self._lists

    def nearest(self, requests: DataFrame) -> DataFrame:
        """See ``Similarity``."""
        lists = self._lists_around(requests.select(F.col("trigger_mid").alias("mid")))
        waves = self._waves if lists is self._lists else 1
        join_inputs = (
            requests if waves == 1 else materialize(requests)
        ), lists.withColumnRenamed("mid", "trigger_mid")
        wave_id = F.pmod(F.xxhash64(F.col("trigger_mid").cast("bigint")), F.lit(waves))

        def process_wave(wave: int) -> DataFrame:
            return lookup_top_entries(
                *(df.filter(wave_id == wave) for df in join_inputs),
                "trigger_mid",
                F.col("depth"),
                "sim",
            )

        return run_in_waves(requests.sparkSession, waves, process_wave)

    def between(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """See ``Similarity``."""
        return pairs.join(self.edges(movies), ["mid", "rated_mid"])

    def large_lists(self, movies: DataFrame) -> DataFrame | None:
        """See ``Similarity``."""
        return None if self._small else self._lists_around(movies)

    def edges(self, movies: DataFrame) -> DataFrame:
        """Return the list entries of ``movies`` as ``(mid, rated_mid, sim)``."""
        edges = unpack_lists(
            semi_join(self._lists_around(movies), movies), "rated_mid", "sim"
        ).drop("rank")
        return edges.hint("broadcast" if self._small else "merge")

    def _lists_around(self, movies: DataFrame) -> DataFrame:
        predicate = None if self._small else build_pushdown_filter(movies)
        return self._lists if predicate is None else self._lists.filter(predicate)


class FilteredSimilarity:
    """A ``Similarity`` that excludes ``movies`` from its lists and backfills with the next nearest neighbours."""

    def __init__(self, similarity: Similarity, movies: DataFrame):
        self._similarity = similarity
        self._movies = materialize(movies)
        self._count = self._movies.count()

    def nearest(self, requests: DataFrame) -> DataFrame:
        """See ``Similarity``. May return more movies than requested, and ranks may have gaps.

        The excluded ranks are computed once per list. Each request's depth is then extended only by the number
        of exclusions it encounters.
        """
        if not self._count:
            return self._similarity.nearest(requests)
        max_depths = requests.groupBy("trigger_mid").agg(
            (F.max("depth") + self._count).alias("depth")
        )
        excluded = semi_join(self._similarity.nearest(max_depths), self._movies)
        gaps = excluded.groupBy("trigger_mid").agg(
            F.sort_array(F.collect_list("rank")).alias("gaps")
        )
        # Allow one extra rank, since the trigger itself may occupy one.
        gaps_in_range = F.filter(
            coalesce_to_empty("gaps"),
            lambda rank, n_prior_gaps: rank - n_prior_gaps <= F.col("depth") + 1,
        )
        extended_requests = join_skewed(
            requests, gaps, "trigger_mid", "left"
        ).withColumn("depth", F.col("depth") + F.size(gaps_in_range))
        return anti_join(
            self._similarity.nearest(extended_requests.drop("gaps")), self._movies
        )

    def between(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """See ``Similarity``."""
        return self._similarity.between(pairs, movies)

    def large_lists(self, movies: DataFrame) -> DataFrame | None:
        """See ``Similarity``."""
        return self._similarity.large_lists(movies)


def get_latest_events(events: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` latest events by ``ts``, then ``seq``, with ``pos`` 1 for the latest.

    Every event counts, including re-ratings. Late-arriving events are positioned by event time.
    """
    return top_k(events, ["uid"], [F.desc("ts"), F.desc("seq")], k, "pos")


def merge_history(history: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into the user histories, skipping any already added by another job on the same feed.

    ``seq`` is unique only within a feed, so events are matched on all columns.
    """
    existing = history.drop("pos")
    return get_latest_events(
        existing.unionByName(events.join(existing, existing.columns, "left_anti")),
        HISTORY_LENGTH,
    )


def fetch_trigger_neighbours(
    triggers: DataFrame, seen: DataFrame, similarity: Similarity, k: int
) -> DataFrame:
    """Fetch each trigger's nearest neighbours, over-fetching by the user's seen count to leave ``k`` unseen."""
    depths = seen.groupBy("uid").agg((F.count("*") + k).alias("depth"))
    return similarity.nearest(
        join_skewed(triggers, depths, "uid", "left").fillna({"depth": k})
    ).drop("depth")


def get_unseen_candidates(
    history: DataFrame,
    seen: DataFrame,
    similarity: Similarity,
    k: int = CANDIDATE_COUNT,
) -> DataFrame:
    """Return ``(uid, trigger_mid, trigger_seq, mid, sim, rank)`` for the latest event in each user's history.

    ``seen`` holds the ``(uid, mid)`` of these users' ratings, which are excluded before the top ``k`` are taken.
    """
    triggers = history.filter(F.col("pos") == 1).select(
        "uid", F.col("mid").alias("trigger_mid"), F.col("seq").alias("trigger_seq")
    )
    seen = seen.select(*RATING_KEY).distinct()
    unseen = anti_join(fetch_trigger_neighbours(triggers, seen, similarity, k), seen)
    return top_k(unseen, ["uid"], ["rank"], k).select(
        *triggers.columns, "mid", "sim", "rank"
    )


def build_candidate_evidence(
    history: DataFrame,
    seen: DataFrame,
    similarity: ListSimilarity,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Pair every candidate with each of the user's recent events, adding their ``sim`` and its ``effect``.

    ``sim`` is 0 where the similarity is unknown. ``effect`` is "none", "liked" or "disliked".
    """
    candidates = materialize(
        get_unseen_candidates(history, seen, similarity).select(*RATING_KEY)
    )
    edges = similarity.edges(candidates.select("mid"))
    evidence = (
        _join_recent_events(candidates, history)
        .join(edges, ["mid", "rated_mid"], "left")
        .fillna({"sim": 0.0})
    )
    effect = (
        F.when(F.col("sim") <= threshold, "none")
        .when(F.col("rated_score") > LIKE_THRESHOLD, "liked")
        .otherwise("disliked")
    )
    return evidence.select(
        *RATING_KEY, "pos", "rated_mid", "rated_score", "sim", effect.alias("effect")
    )


def score_candidates(
    evidence: DataFrame, by: list[str], threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Aggregate evidence into ``(*by, mid, score, rank)``, dropping candidates with no ``sim`` above ``threshold``.

    The score is the mean of similarity times rating, plus the log of the number of liked movies in the
    evidence, minus the log of the number of disliked ones.
    """
    is_liked = F.col("rated_score") > LIKE_THRESHOLD
    boost, penalty = (
        F.log10(F.greatest(F.count_if(condition), F.lit(1)))
        for condition in (is_liked, ~is_liked)
    )
    score = round_score(F.avg(F.col("sim") * F.col("rated_score")) + boost - penalty)
    scores = (
        evidence.filter(F.col("sim") > threshold)
        .groupBy(*by, "mid")
        .agg(score.alias("score"))
    )
    return top_k(scores, by, order_by_score_desc(), None)


def live_recs(history: DataFrame, seen: DataFrame, similarity: Similarity) -> DataFrame:
    """Return recommendations ``(uid, trigger_mid, trigger_seq, mid, score, rank)`` for the users in ``history``."""
    return rescore_candidates(
        materialize_batch(get_unseen_candidates(history, seen, similarity)),
        history,
        similarity,
    )


def rescore_candidates(
    candidates: DataFrame, history: DataFrame, similarity: Similarity
) -> DataFrame:
    """Score and rank the output of ``get_unseen_candidates``, returning the same schema as ``live_recs``."""
    candidates = candidates.drop("sim", "rank")
    by = ["uid", "trigger_mid", "trigger_seq"]
    lists = similarity.large_lists(candidates.select("mid"))
    if lists is None:
        return score_candidates(
            similarity.between(
                _join_recent_events(candidates, history), candidates.select("mid")
            ),
            by,
        )
    rating = F.struct(
        F.col("mid").alias("rated_mid"), F.col("score").alias("rated_score")
    )
    recent = (
        history.filter(F.col("pos") <= RECENT_COUNT)
        .groupBy("uid")
        .agg(F.collect_list(rating).alias("recent"))
    )
    triggers = (
        candidates.groupBy(*by)
        .agg(F.collect_list("mid").alias("mids"))
        .join(recent, "uid")
    )
    return score_candidates(lookup_evidence(materialize_batch(triggers), lists), by)


def seen_movies(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``(uid, mid)`` of all stored and live ratings, regardless of score."""
    return ratings.select(*RATING_KEY).union(events.select(*RATING_KEY))


def build_user_state(events: DataFrame, ratings: DataFrame) -> list[DataFrame]:
    """Build ``history`` and ``seen`` for the users in ``events``, with all events applied, for batch scoring."""
    seen = seen_movies(semi_join(ratings, events.select("uid")), events).distinct()
    return materialize_all(get_latest_events(events, RECENT_COUNT), seen)


def _join_recent_events(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Join candidates to recent events, producing at most ``CANDIDATE_COUNT * RECENT_COUNT`` rows per user."""
    recent = history.filter(F.col("pos") <= RECENT_COUNT).select(
        "uid",
        "pos",
        F.col("mid").alias("rated_mid"),
        F.col("score").alias("rated_score"),
    )
    return repartition_across_cores(candidates, "uid").join(recent, "uid")
