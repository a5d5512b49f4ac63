"""Jobs that compute and refresh the statistics tables."""

from pyspark.sql import DataFrame

from matinee.operators.joins import make_key_fetcher
from matinee.operators.lists import pack_lists
from matinee.operators.ratings import get_inserted_ratings, compute_rating_updates
from matinee.operators.statistics import (
    MovieStatistics,
    apply_count_deltas,
    average_scores,
    genre_top_movies,
    monthly_counts,
    movie_statistics,
)
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, replace, upsert
from matinee.tables import (
    AVERAGE_SCORES,
    GENRE_TOP_LISTS,
    MONTHLY_COUNTS,
    MOVIES,
    RATING_COUNTS,
    RATINGS,
)

_STATISTICS_TABLES = (RATING_COUNTS, MONTHLY_COUNTS, AVERAGE_SCORES)


def refresh_statistics(source: Store, target: Store) -> None:
    """Rebuild the rating counts, monthly counts, average scores and top-rated movies per genre."""
    statistics = movie_statistics(source.read(RATINGS))
    top_by_genre = genre_top_movies(source.read(MOVIES), statistics.averages)
    genre_lists = pack_lists(top_by_genre, ["genre"], score="avg_score")
    target.commit(
        *map(replace, _STATISTICS_TABLES, statistics),
        replace(GENRE_TOP_LISTS, genre_lists)
    )


def current_statistics(source: Store) -> MovieStatistics:
    """Return the stored statistics if they are up to date with the ratings; otherwise recompute them."""
    if all(source.is_current(table, RATINGS) for table in _STATISTICS_TABLES):
        return MovieStatistics(*map(source.read, _STATISTICS_TABLES))
    return movie_statistics(source.read(RATINGS))


def get_current_averages(source: Store) -> DataFrame:
    """Return the stored average scores if they are up to date with the ratings; otherwise recompute them."""
    if source.is_current(AVERAGE_SCORES, RATINGS):
        return source.read(AVERAGE_SCORES)
    return average_scores(source.read(RATINGS))


def add_to_monthly_counts(
    store: Store, ratings: DataFrame, events: DataFrame, batch: str
) -> DataFrame:
    """Increment the monthly counts by the ratings that ``events`` adds to ``ratings``, upserting only changed months.

    Re-ratings are not counted, because they keep their original timestamp. ``batch`` identifies the batch of events,
    which makes retries idempotent. Returns the count deltas.
    """
    count_deltas = materialize(
        monthly_counts(get_inserted_ratings(compute_rating_updates(ratings, events)))
    )
    if store.progress(MONTHLY_COUNTS.name) != batch:
        existing_counts = make_key_fetcher(count_deltas, "yearmonth")(
            store.read(MONTHLY_COUNTS)
        )
        change = upsert(
            MONTHLY_COUNTS,
            apply_count_deltas(existing_counts, count_deltas, "n_ratings"),
        )
        store.commit(change, progress={MONTHLY_COUNTS.name: batch})
    return count_deltas
