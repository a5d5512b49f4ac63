"""Jobs that build and update the search documents and their inverted index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.index import (
    TAG_FIELD,
    SearchIndex,
    build_index,
    build_catalogue_index,
    update_index_statistics,
    build_tag_postings,
    build_text_postings,
)
from matinee.operators.joins import make_key_fetcher
from matinee.operators.tags import search_documents
from matinee.sources.scratch import materialize
from matinee.sources.store import Change, Store, replace, upsert
from matinee.tables import (
    FIELD_STATS,
    MOVIES,
    POSTINGS,
    SEARCH_DOCUMENTS,
    TAGS,
    TERM_STATS,
)

INDEX_TABLES = (POSTINGS, TERM_STATS, FIELD_STATS)


def read_index(store: Store) -> SearchIndex:
    """Read the search index from the store."""
    return SearchIndex(*map(store.read, INDEX_TABLES))


def get_current_index(
    source: Store, fields: Sequence[str] | None = None
) -> SearchIndex:
    """Return the stored index if it is up to date; otherwise build one, limited to the movie ``fields`` if given."""
    if source.is_current(POSTINGS, MOVIES, TAGS):
        return read_index(source)
    movies = source.read(MOVIES)
    return (
        build_index(build_text_postings(movies, fields))
        if fields
        else build_catalogue_index(movies, source.read(TAGS))
    )


def rebuild_documents(source: Store, target: Store) -> None:
    """Rebuild the search documents, each containing a movie and its tags."""
    target.commit(build_documents_change(source.read(MOVIES), source.read(TAGS)))


def rebuild_index(source: Store, target: Store) -> None:
    """Rebuild the inverted index of the movies and their tags."""
    target.commit(*build_index_changes(source.read(MOVIES), source.read(TAGS)))


def refresh_stale_search_tables(source: Store, target: Store, with_index: bool) -> None:
    """Rebuild search tables that lag behind the movies or tags in ``target``. Call before an incremental update."""
    movies = (target if target.has(MOVIES) else source).read(MOVIES)
    tags = target.read(TAGS)
    changes = (
        []
        if target.is_current(SEARCH_DOCUMENTS, MOVIES, TAGS)
        else [build_documents_change(movies, tags)]
    )
    if with_index and not target.is_current(POSTINGS, MOVIES, TAGS):
        changes += build_index_changes(movies, tags)
    if changes:
        target.commit(*changes)


def build_documents_change(movies: DataFrame, tags: DataFrame) -> Change:
    """Return the change that rebuilds the search documents."""
    return replace(SEARCH_DOCUMENTS, search_documents(movies, tags))


def build_index_changes(movies: DataFrame, tags: DataFrame) -> list[Change]:
    """Return the changes that rebuild the index."""
    return list(map(replace, INDEX_TABLES, build_catalogue_index(movies, tags)))


def index_posted_tags(
    store: Store, movies: DataFrame, new_tags: DataFrame
) -> list[Change]:
    """Return the changes that add newly posted tags to the stored index. Only the new tags are tokenised."""
    old_postings = make_key_fetcher(new_tags, "mid")(
        store.read(POSTINGS).filter(F.col("field") == TAG_FIELD)
    )
    return build_index_update_changes(
        store,
        old_postings,
        build_tag_postings(movies, new_tags, extending=old_postings),
    )


def build_index_update_changes(
    store: Store, old_postings: DataFrame, new_postings: DataFrame
) -> list[Change]:
    """Return the changes that replace ``old_postings`` with ``new_postings``. Both must cover entire movie fields."""
    new_postings = materialize(new_postings)
    term_stats, field_stats = update_index_statistics(
        read_index(store), old_postings, new_postings
    )
    return [
        upsert(POSTINGS, new_postings, clearing=old_postings),
        upsert(TERM_STATS, term_stats, clearing=old_postings),
        replace(FIELD_STATS, field_stats),
    ]
