"""Jobs that precompute the site's pages.

These jobs reuse the outputs of upstream jobs when available in ``source``, and compute them otherwise.
"""

from functools import partial

from pyspark.sql import DataFrame

from matinee.concurrency import run_concurrently
from matinee.jobs.offline import (
    get_current_closest_lists,
    read_model,
    refresh_similar_lists,
)
from matinee.jobs.search import get_current_index
from matinee.jobs.statistics import get_current_averages, current_statistics
from matinee.operators.backtest import find_new_likes, compute_shelf_accuracy
from matinee.operators.blending import (
    SHELF_LENGTH,
    SharedRecs,
    seed_movies,
    shared_hybrid_recs,
)
from matinee.operators.dense import USER_LIST_LENGTH, top_movies
from matinee.operators.lists import sort_lists, unpack_lists
from matinee.operators.live import ListSimilarity, live_recs, build_user_state
from matinee.operators.pages import (
    HomeShelves,
    detail_pages,
    build_home_shelves,
    personal_shelves,
    build_scored_catalogue,
)
from matinee.operators.search import more_like_this
from matinee.operators.statistics import genre_top_movies
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, replace
from matinee.tables import (
    CLOSEST_LISTS,
    DETAIL_PAGES,
    HISTORY,
    HOME_FEED,
    HOME_PAGES,
    LIVE_LISTS,
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    MOVIES,
    PERSONAL_SHELVES,
    RATING_EVENTS,
    RATINGS,
    SIMILAR_LISTS,
    TAGS,
    USER_LISTS,
    USERS,
)

EXPLORE_LIST_LENGTH = 100


def refresh_home_feed(source: Store, target: Store) -> None:
    """Rebuild the home feed: one row per account, with the movie ids of its five shelves."""
    target.commit(replace(HOME_FEED, _build_home_shelves(source).feed()))


def refresh_home_pages(source: Store, target: Store) -> None:
    """Rebuild the home pages: one row per account and shelf entry, enriched with movie details."""
    target.commit(replace(HOME_PAGES, _build_home_shelves(source).pages()))


def refresh_personal_shelves(
    source: Store, target: Store, num: int = EXPLORE_LIST_LENGTH
) -> None:
    """Rebuild each account's two personalised shelves, with movie details and up to ``num`` entries each."""
    if num < 1:
        raise ValueError("A shelf holds at least one entry.")
    movies = source.read(MOVIES)
    averages, *recs = run_concurrently(
        source.spark,
        lambda: materialize(get_current_averages(source)),
        partial(blended_recs, source, num),
        partial(predicted_recs, source, num),
    )
    top_by_genre = genre_top_movies(movies, averages)
    catalogue = build_scored_catalogue(movies, averages)
    shelves = personal_shelves(source.read(USERS), *recs, top_by_genre, catalogue, num)
    target.commit(replace(PERSONAL_SHELVES, shelves, clustered=True))


def refresh_detail_pages(source: Store, target: Store) -> None:
    """Rebuild each movie's detail page with its average score, tags and most similar movies."""
    catalogue = build_scored_catalogue(
        source.read(MOVIES), get_current_averages(source), ["name"]
    )
    target.commit(
        replace(
            DETAIL_PAGES,
            detail_pages(catalogue, source.read(TAGS), get_page_lists(source)),
        )
    )


def get_movie_lists(source: Store) -> DataFrame:
    """Return the full sorted similar-movie lists from the model, falling back to the external neighbour lists.

    If the model was published with only its top-N neighbours, the full lists are computed from its movie factors.
    """
    if (
        source.has(CLOSEST_LISTS)
        and source.has(MOVIE_FACTORS)
        and not source.is_current(SIMILAR_LISTS, MOVIE_FACTORS)
    ):
        scratch_store = Store.scratch(source.spark)
        refresh_similar_lists(source, scratch_store)
        return scratch_store.read(SIMILAR_LISTS)
    return (
        source.read(SIMILAR_LISTS)
        if source.has(SIMILAR_LISTS)
        else sort_lists(source.read(MOVIE_NEIGHBOURS))
    )


def get_page_lists(source: Store, n: int = SHELF_LENGTH) -> DataFrame:
    """Return the same lists as ``get_movie_lists``, possibly truncated after the first ``n`` entries."""
    return (
        get_current_closest_lists(source, n)
        if source.is_current(CLOSEST_LISTS, SIMILAR_LISTS)
        else get_movie_lists(source)
    )


def current_live_recs(source: Store) -> DataFrame:
    """Return the stored live recommendations, one row per entry, or compute them from the rating events if missing."""
    if source.has(LIVE_LISTS) or not source.has(RATING_EVENTS):
        return unpack_lists(source.read_or_empty(LIVE_LISTS))
    user_state = build_user_state(source.read(RATING_EVENTS), source.read(RATINGS))
    return materialize(live_recs(*user_state, ListSimilarity(get_movie_lists(source))))


def blended_recs(
    source: Store, n: int = SHELF_LENGTH, with_events: bool = True
) -> SharedRecs:
    """Compute ``blending.hybrid_recs`` for every user, using only the stored ratings if ``with_events`` is false."""

    def compute_text_neighbours() -> DataFrame:
        return materialize(more_like_this(get_current_index(source), n))

    event_store = source if with_events else Store.scratch(source.spark)
    seeds = seed_movies(
        source.read(RATINGS),
        event_store.read_or_empty(
            HISTORY if event_store.has(HISTORY) else RATING_EVENTS
        ),
    )
    text_neighbours, live = run_concurrently(
        source.spark, compute_text_neighbours, partial(current_live_recs, event_store)
    )
    return shared_hybrid_recs(
        seeds, get_page_lists(source, n), text_neighbours, live, n
    )


def predicted_recs(source: Store, n: int = SHELF_LENGTH) -> DataFrame:
    """Return the model's top ``n`` recommendations for every user as ``(uid, mid, score, rank)``."""
    if source.has(USER_LISTS):
        return unpack_lists(source.read(USER_LISTS), depth=n)
    return top_movies(*read_model(source), min(n, USER_LIST_LENGTH))


def backtest_home_shelves(source: Store) -> DataFrame:
    """Evaluate the home page built without rating events against their likes; see ``backtest.compute_shelf_accuracy``."""
    user_feeds = (
        _build_home_shelves(source, with_events=False)
        .feed()
        .join(source.read(USERS), "username")
    )
    shelf_columns = {
        name: f"{name}_mids" for name in ("guess", "wish", "hot", "most_rated")
    } | {"newest": "new_mids"}
    likes = find_new_likes(source.read(RATING_EVENTS), source.read(RATINGS))
    return compute_shelf_accuracy(
        user_feeds.select("uid", *shelf_columns.values()), shelf_columns, likes
    )


def _build_home_shelves(source: Store, with_events: bool = True) -> HomeShelves:
    loaders = (
        current_statistics,
        partial(blended_recs, with_events=with_events),
        predicted_recs,
    )
    shelf_inputs = run_concurrently(
        source.spark, *(partial(loader, source) for loader in loaders)
    )
    return build_home_shelves(source.read(USERS), source.read(MOVIES), *shelf_inputs)
