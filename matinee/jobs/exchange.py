"""Import and export jobs for sharing neighbour lists and ratings with external systems."""

from matinee.operators.lists import sort_lists
from matinee.operators.rating_log import format_rating_log
from matinee.sources.store import Store, replace
from matinee.tables import (
    MOVIE_NEIGHBOURS,
    NEIGHBOUR_DOCUMENTS,
    RATING_EVENTS,
    RATING_LOG,
    SIMILAR_LISTS,
)


def import_neighbours(source: Store, target: Store) -> None:
    """Sort an external system's neighbour lists and import them as the similar-movie lists."""
    target.commit(replace(SIMILAR_LISTS, sort_lists(source.read(MOVIE_NEIGHBOURS))))


def export_neighbours(source: Store, target: Store) -> None:
    """Export the sorted neighbour lists as one JSON document per movie for a serving store."""
    target.commit(
        replace(NEIGHBOUR_DOCUMENTS, sort_lists(source.read(MOVIE_NEIGHBOURS)))
    )


def export_rating_log(source: Store, target: Store) -> None:
    """Export the rating events as text log files, in arrival order, for replays and backfills."""
    target.commit(
        replace(
            RATING_LOG, format_rating_log(source.read(RATING_EVENTS).orderBy("seq"))
        )
    )
