"""Validate and aggregate movie tags, and add them to search documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import join_skewed
from matinee.operators.lists import concat_arrays_in_order


def _is_complete() -> Column:
    return (
        F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("tag").isNotNull()
    )


def extract_posted_tags(requests: DataFrame) -> DataFrame:
    """Extract tag rows from complete ``newtag`` requests. Tags are kept as is, including empty strings."""
    posted_tags = requests.filter((F.col("action") == "newtag") & _is_complete())
    return posted_tags.select("uid", "mid", "tag", "ts", "seq")


def refused_tags(requests: DataFrame) -> DataFrame:
    """Return the ``newtag`` requests with a null user, movie or tag, adding a rejection ``reason``."""
    rejected = requests.filter((F.col("action") == "newtag") & ~_is_complete())
    return rejected.withColumn("reason", F.lit("incomplete"))


def get_searchable_tags(tags: DataFrame) -> DataFrame:
    """Return ``(mid, seq, tag)`` for search, deduplicating loaded tags but keeping repeats of posted tags."""
    return tags.filter(F.col("tag").isNotNull()).select("mid", "seq", "tag").distinct()


def build_tag_texts(tags: DataFrame) -> DataFrame:
    """Return pipe-delimited ``(mid, tags)``: loaded tags in code point order, then posted tags in arrival order."""
    tag_arrays = concat_arrays_in_order(
        get_searchable_tags(tags), "mid", ["seq", "tag"], F.array("tag"), "tags"
    )
    return tag_arrays.withColumn("tags", F.array_join("tags", "|"))


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Left join movies to their ``tags`` text, which is null for untagged movies."""
    return join_skewed(movies, build_tag_texts(tags), "mid", "left")


def append_tags_to_documents(documents: DataFrame, posted_tags: DataFrame) -> DataFrame:
    """Append newly posted tags to the ``tags`` text, returning only the affected documents."""
    joined = documents.join(
        build_tag_texts(posted_tags).withColumnRenamed("tags", "added"), "mid"
    )
    return joined.withColumn("tags", F.concat_ws("|", "tags", "added")).drop("added")


def collect_tag_lists(tags: DataFrame) -> DataFrame:
    """Return ``(mid, tags)`` with each movie's non-null tags in code point order, including duplicates.

    Duplicates are shuffled as counts and only expanded in the output row.
    """
    tag_counts = (
        tags.filter(F.col("tag").isNotNull())
        .groupBy("mid", "tag")
        .agg(F.count("*").alias("n"))
    )
    return concat_arrays_in_order(
        tag_counts,
        "mid",
        ["tag"],
        F.array_repeat("tag", F.col("n").cast("int")),
        "tags",
    )
