"""Plans that build, update and query the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.search import (
    get_current_index,
    index_posted_tags,
    read_index,
    rebuild_documents,
    rebuild_index,
)
from matinee.jobs.statistics import get_current_averages
from matinee.operators import search
from matinee.operators.index import TAG_FIELD
from matinee.operators.joins import flag_matches
from matinee.operators.lookups import filter_requests_by_route
from matinee.operators.pages import build_scored_catalogue, get_search_results
from matinee.operators.tags import extract_posted_tags
from matinee.sources.store import Store
from matinee.tables import CHANGE_REQUESTS, MOVIES, PAGE_REQUESTS, SEARCH_DOCUMENTS

# Approximate more-like-this search may miss matches scoring below this fraction of a movie's maximum possible score.
APPROX_TOLERANCE = 0.2


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the search documents: one per movie, with its distinct tags."""
    target = Store.scratch(spark)
    rebuild_documents(Store(spark, data_dir), target)
    return target.read(SEARCH_DOCUMENTS)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index over the six text fields and return its postings with document frequencies."""
    target = Store.scratch(spark)
    rebuild_index(Store(spark, data_dir), target)
    return read_index(target).entries()


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, incrementally add newly posted tags, and return the postings of the tag field."""
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    rebuild_index(source, target)
    posted_tags = extract_posted_tags(source.read(CHANGE_REQUESTS))
    target.commit(*index_posted_tags(target, source.read(MOVIES), posted_tags))
    postings = read_index(target).entries().filter(F.col("field") == TAG_FIELD)
    postings = flag_matches(postings, posted_tags.select("mid"), "touched")
    return postings.select("term", "mid", "tf", "field_len", "df", "touched")


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by title or description relevance for each distinct search query."""
    source = Store(spark, data_dir)
    index = get_current_index(source, search.SEARCH_FIELDS)
    return search.text_search(
        index, filter_requests_by_route(source.read(PAGE_REQUESTS), "search")
    )


def fuzzy_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 movies for each distinct genre query, using fuzzy matching to tolerate typos."""
    source = Store(spark, data_dir)
    index = get_current_index(source, ["genres"])
    return search.fuzzy_genre_search(
        index, filter_requests_by_route(source.read(PAGE_REQUESTS), "genres")
    )


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked results for each search and genre request, enriched with catalogue columns."""
    source = Store(spark, data_dir)
    index = get_current_index(source, [*search.SEARCH_FIELDS, "genres"])
    catalogue = build_scored_catalogue(
        source.read(MOVIES), get_current_averages(source)
    )
    return get_search_results(source.read(PAGE_REQUESTS), index, catalogue)


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most similar movies for each movie, based on text, crew and tags."""
    return search.more_like_this(get_current_index(Store(spark, data_dir)))


def more_like_this_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``more_like_this`` by skipping each movie's most common terms when retrieving candidates."""
    return search.more_like_this(
        get_current_index(Store(spark, data_dir)), slack=APPROX_TOLERANCE
    ).drop("matched")
