"""Build and incrementally update the catalogue's inverted index, which is stored as three tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import extract_search_terms
from matinee.operators.joins import semi_join, join_skewed, repartition_across_cores
from matinee.operators.statistics import apply_count_deltas
from matinee.operators.tags import get_searchable_tags
from matinee.sources.scratch import materialize

TEXT_FIELDS = ("name", "descri", "genres", "actors", "directors")
TAG_FIELD = "tags"
TERM_KEY = ["field", "term"]

_POSTING_COLUMNS = (*TERM_KEY, "mid", "tf", "field_len")


class SearchIndex(NamedTuple):
    """The postings and the statistics needed for ranking.

    The statistics are stored separately so that updating one movie never rewrites the postings of another.

    Attributes:
        postings: ``(field, term, mid, tf, field_len)``.
        terms: ``(field, term, df)``, where the document frequency ``df`` counts movies with the term in the field.
        fields: ``(field, n_movies, n_terms, avg_len)``, over the movies with at least one term in the field.
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame

    def entries(self) -> DataFrame:
        """Return the postings joined with each term's document frequency ``df``."""
        return join_skewed(self.postings, self.terms, TERM_KEY)


def build_text_postings(
    movies: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Build the postings for the movies' text fields.

    The texts are repartitioned by movie before tokenization, so counting terms needs no further shuffle.
    """
    texts = repartition_across_cores(
        movies.unpivot("mid", list(fields), "field", "text"), "mid"
    )
    tokenized = texts.select(
        "mid", "field", extract_search_terms("text").alias("terms")
    ).withColumn("field_len", F.size("terms"))
    # A plain explode would make Spark filter out empty arrays first, tokenizing every text two more times.
    terms = tokenized.withColumn("term", F.explode_outer("terms")).dropna(subset="term")
    return (
        terms.groupBy(*TERM_KEY, "mid", "field_len")
        .agg(F.count("*").alias("tf"))
        .select(*_POSTING_COLUMNS)
    )


def build_tag_postings(
    movies: DataFrame, tags: DataFrame, extending: DataFrame | None = None
) -> DataFrame:
    """Build the tag postings for catalogued movies, merged with the existing postings ``extending`` if given.

    Tags are tokenized row by row, so that a hot movie's tags are never collected in a single task.
    """
    terms = get_searchable_tags(tags).select(
        F.explode(extract_search_terms("tag")).alias("term"),
        "mid",
        F.lit(1).alias("tf"),
    )
    if extending is not None:
        terms = terms.unionByName(extending.select(*terms.columns))
    counts = terms.groupBy("term", "mid").agg(F.sum("tf").alias("tf"))
    lengths = (
        counts.groupBy("mid")
        .agg(F.sum("tf").alias("field_len"))
        .join(movies, "mid", "left_semi")
    )
    return (
        join_skewed(counts, lengths, "mid")
        .withColumn("field", F.lit(TAG_FIELD))
        .select(*_POSTING_COLUMNS)
    )


def build_index(postings: DataFrame) -> SearchIndex:
    """Materialize the postings and compute their term and field statistics."""
    postings = materialize(postings)
    return SearchIndex(
        postings, _term_counts(postings, 1), _field_stats(_field_lengths(postings, 1))
    )


def build_catalogue_index(movies: DataFrame, tags: DataFrame) -> SearchIndex:
    """Build the index over all six searchable fields. Movie ids must be unique."""
    return build_index(
        build_text_postings(movies).union(build_tag_postings(movies, tags))
    )


def update_index_statistics(
    index: SearchIndex, old_postings: DataFrame, new_postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Incrementally update the statistics when ``new_postings`` replace the ``old_postings`` of some fields.

    Returns the statistics of the terms in either input that still occur, and the complete field statistics.
    """
    deltas = _term_counts(new_postings, 1).unionByName(_term_counts(old_postings, -1))
    terms = apply_count_deltas(
        semi_join(index.terms, deltas.select(*TERM_KEY)), deltas, "df"
    )
    lengths = (
        index.fields.drop("avg_len")
        .union(_field_lengths(new_postings, 1))
        .union(_field_lengths(old_postings, -1))
    )
    return terms, _field_stats(lengths)


def _term_counts(postings: DataFrame, sign: int) -> DataFrame:
    return postings.groupBy(*TERM_KEY).agg((F.count("*") * sign).alias("df"))


def _field_lengths(postings: DataFrame, sign: int) -> DataFrame:
    lengths = postings.select("field", "mid", "field_len").distinct()
    return lengths.select(
        "field",
        F.lit(sign).alias("n_movies"),
        (F.col("field_len") * sign).alias("n_terms"),
    )


def _field_stats(lengths: DataFrame) -> DataFrame:
    totals = lengths.groupBy("field").agg(
        F.sum("n_movies").alias("n_movies"), F.sum("n_terms").alias("n_terms")
    )
    return totals.filter(F.col("n_movies") > 0).withColumn(
        "avg_len", F.col("n_terms") / F.col("n_movies")
    )
