"""Build the site's page content from lists of movie ids."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.blending import SHELF_LENGTH, SharedRecs, with_fallback
from matinee.operators.index import SearchIndex
from matinee.operators.joins import join_skewed
from matinee.operators.lists import (
    collect_in_order,
    lookup_top_entries,
    coalesce_to_empty,
    unpack_lists,
)
from matinee.operators.lookups import filter_requests_by_route
from matinee.operators.ranking import first_per_key
from matinee.operators.search import fuzzy_genre_search, text_search
from matinee.operators.statistics import (
    MovieStatistics,
    genre_top_movies,
    top_monthly_movies,
    most_rated,
    newest,
)
from matinee.operators.tags import collect_tag_lists
from matinee.sources.scratch import materialize

PERSONAL_SHELVES = ("guess", "wish")
SHARED_SHELVES = ("hot", "most_rated", "new")


class HomeShelves(NamedTuple):
    """The entries of the home page: ``(shelf, rank, mid, name, genres, avg_score)``.

    Attributes:
        accounts: The ``username`` of every account.
        personal: The entries of the personal shelves, with their ``username``.
        shared: The small set of entries on the shelves shared by all accounts.
    """

    accounts: DataFrame
    personal: DataFrame
    shared: DataFrame

    def feed(self) -> DataFrame:
        """Return one row per account, with an array ``<shelf>_mids`` of each shelf's movies in rank order."""

        def collect_shelf_mids(shelves: Sequence[str]) -> list:
            entries = {
                shelf: F.when(F.col("shelf") == shelf, F.struct("rank", "mid"))
                for shelf in shelves
            }
            return [
                F.sort_array(F.collect_list(entry))["mid"].alias(shelf)
                for shelf, entry in entries.items()
            ]

        personal_mids = self.personal.groupBy("username").agg(
            *collect_shelf_mids(PERSONAL_SHELVES)
        )
        shared_mids = self.shared.agg(
            F.struct(*collect_shelf_mids(SHARED_SHELVES))
        ).scalar()
        joined = (
            self.accounts.join(personal_mids, "username", "left")
            .withColumn("common", shared_mids)
            .select("*", "common.*")
        )
        shelves = (
            coalesce_to_empty(shelf).alias(f"{shelf}_mids")
            for shelf in PERSONAL_SHELVES + SHARED_SHELVES
        )
        return joined.select("username", *shelves)

    def pages(self) -> DataFrame:
        """Return one row per account and home page entry."""
        shared_entries = self.shared.agg(
            F.collect_list(F.struct(*self.shared.columns))
        ).scalar()
        shared_per_account = self.accounts.withColumn("common", shared_entries).select(
            "username", F.inline("common")
        )
        return self.personal.unionByName(shared_per_account)


def build_scored_catalogue(
    movies: DataFrame, averages: DataFrame, fields: Sequence[str] = ("name", "genres")
) -> DataFrame:
    """Return ``(mid, *fields, avg_score)`` for every movie. Unrated movies get an ``avg_score`` of 0."""
    return (
        movies.select("mid", *fields)
        .join(averages, "mid", "left")
        .fillna({"avg_score": 0.0})
    )


def enrich_entries(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the catalogue's columns to list entries. Unknown movies are dropped, and ranks are not renumbered."""
    return join_skewed(entries, catalogue, "mid").select(
        *entries.columns, *catalogue.drop("mid").columns
    )


def deduplicate_entries(entries: DataFrame, *list_key: str) -> DataFrame:
    """Keep only the best-ranked entry of each movie in each list."""
    return first_per_key(entries, [*list_key, "mid"], ["rank"])


def build_personal_shelf(
    users: DataFrame,
    recs: DataFrame | SharedRecs,
    genre_top: DataFrame,
    catalogue: DataFrame,
    n: int = SHELF_LENGTH,
) -> DataFrame:
    """Build each account's shelf of up to ``n`` enriched entries from its ``recs``, falling back to a preferred genre.

    Lists are enriched before they are joined to accounts, so a shelf's rows stay co-located and are never shuffled.
    """
    recs, owners = recs if isinstance(recs, SharedRecs) else (recs, None)
    flagged_catalogue = catalogue.withColumn("known", F.lit(True))
    genre_charts = genre_top.select("genre", "mid", "rank", "score")
    enriched = (
        join_skewed(entries, flagged_catalogue, "mid", "left")
        for entries in (deduplicate_entries(recs, "uid"), genre_charts)
    )
    shelves = with_fallback(
        users,
        *enriched,
        n,
        owners=owners,
        details=flagged_catalogue.drop("mid").columns,
    )
    return shelves.filter("known").drop("known")


def personal_shelves(
    users: DataFrame,
    hybrid: DataFrame | SharedRecs,
    predicted: DataFrame,
    genre_top: DataFrame,
    catalogue: DataFrame,
    n: int,
) -> DataFrame:
    """Build each account's "guess" shelf from the ``hybrid`` list and "wish" shelf from the ``predicted`` list."""
    sources = zip(
        PERSONAL_SHELVES, (hybrid, predicted.withColumn("source", F.lit("model")))
    )
    return _union_shelves(
        {
            shelf: build_personal_shelf(users, recs, genre_top, catalogue, n)
            for shelf, recs in sources
        },
        "*",
    )


def build_home_shelves(
    users: DataFrame,
    movies: DataFrame,
    statistics: MovieStatistics,
    hybrid: DataFrame | SharedRecs,
    predicted: DataFrame,
) -> HomeShelves:
    """Build the five home shelves: the ``hybrid`` list, the model's ``predicted`` list and the three charts."""
    catalogue = materialize(build_scored_catalogue(movies, statistics.averages))
    genre_top = genre_top_movies(movies, statistics.averages)
    personal = personal_shelves(
        users, hybrid, predicted, genre_top, catalogue, SHELF_LENGTH
    )
    charts = {
        "hot": deduplicate_entries(
            top_monthly_movies(statistics.monthly, SHELF_LENGTH)
        ),
        "most_rated": most_rated(statistics.counts, SHELF_LENGTH),
        "new": newest(movies, SHELF_LENGTH),
    }
    return HomeShelves(
        accounts=users.select("username"),
        personal=personal.select("shelf", "username", "rank", *catalogue.columns),
        shared=materialize(
            enrich_entries(_union_shelves(charts, "rank", "mid"), catalogue)
        ),
    )


def get_similar_movie_results(
    requests: DataFrame, lists: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """For each ``(request_id, mid, num)``, return the movie's first ``num`` list entries with catalogue columns."""
    keyed_requests = requests.select("request_id", F.col("mid").alias("asked"), "num")
    entries = lookup_top_entries(
        keyed_requests, lists.withColumnRenamed("mid", "asked"), "asked", F.col("num")
    )
    return enrich_entries(
        entries.select("request_id", "mid", "rank", "score"), catalogue
    )


def get_search_results(
    requests: DataFrame, index: SearchIndex, catalogue: DataFrame
) -> DataFrame:
    """Return the enriched results of every search and genre request. Each distinct query is run only once."""
    route_results = (
        search(index, filter_requests_by_route(requests, route)).withColumn(
            "route", F.lit(route)
        )
        for route, search in {
            "search": text_search,
            "genres": fuzzy_genre_search,
        }.items()
    )
    results = join_skewed(
        requests.drop("mid"), reduce(DataFrame.union, route_results), ["route", "query"]
    )
    return enrich_entries(
        results.select("request_id", "route", "rank", "mid", "score"), catalogue
    )


def detail_pages(
    catalogue: DataFrame, tags: DataFrame, lists: DataFrame, n: int = SHELF_LENGTH
) -> DataFrame:
    """Add each movie's ``tags`` and ``similar_mids``: those of its ``n`` nearest neighbours in the catalogue."""
    catalogue_mids = catalogue.select(F.col("mid").alias("similar"))
    neighbours = unpack_lists(lists, item="similar", depth=n).join(
        catalogue_mids, "similar", "left_semi"
    )
    similar = neighbours.groupBy("mid").agg(
        collect_in_order("similar", "rank").alias("similar_mids")
    )
    pages = catalogue.join(collect_tag_lists(tags), "mid", "left").join(
        similar, "mid", "left"
    )
    return pages.withColumns(
        {name: coalesce_to_empty(name) for name in ("tags", "similar_mids")}
    )


def _union_shelves(shelves: dict[str, DataFrame], *columns: str) -> DataFrame:
    labelled = (
        entries.select(F.lit(shelf).alias("shelf"), *columns)
        for shelf, entries in shelves.items()
    )
    return reduce(DataFrame.union, labelled)
