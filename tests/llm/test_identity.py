"""Test that documents with null ids remain distinct even when their 32-bit text hashes collide. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from matinee.llm.repeats import remove_repeats
from matinee.llm.sanitising import sanitise
from matinee.llm.simhash import drop_near_duplicates
from tests.llm.corpora import sort_rows, corpus, with_conflicting_columns


@pytest.fixture(scope="module")
def colliding(spark) -> tuple[str, str]:
    """Return an email address and a plain word with the same ``F.hash`` value."""
    word = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    addresses = spark.range(150_000).select(
        F.concat(word, F.lit("@example.org")).alias("address")
    )
    words = spark.range(150_000, 300_000).select(word.alias("word"))
    return min(
        map(tuple, addresses.join(words, F.hash("address") == F.hash("word")).collect())
    )


def test_deduplication_keeps_both_colliding_documents(spark, colliding):
    rows = [(None, text) for text in colliding]
    assert sort_rows(
        drop_near_duplicates(corpus(spark, rows))
    ) == with_conflicting_columns(rows)


def test_sanitise_masks_colliding_documents_independently(spark, colliding):
    address, word = colliding
    sanitised_df = sanitise(corpus(spark, [(None, address), (None, word)]))
    assert sort_rows(sanitised_df) == with_conflicting_columns(
        [(None, "[email]"), (None, word)]
    )


def test_remove_repeats_distinguishes_colliding_documents_and_orders_null_ids_last(
    spark, colliding
):
    address, word = colliding
    deduplicated_df = remove_repeats(
        corpus(spark, [(2**62, word), (None, word), (None, address)]), length=20
    )
    assert sort_rows(deduplicated_df) == with_conflicting_columns(
        [(2**62, word), (None, ""), (None, address)]
    )
