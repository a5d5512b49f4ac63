"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm import arrays
from matinee.llm.components import connected_components
from matinee.llm.corpus import (
    IDENTITY_COLUMNS,
    doc_id,
    build_identity_columns,
    stored,
    materialise_step,
    text,
    wrap_rows,
)
from matinee.llm.hamming import find_hamming_links
from matinee.llm.words import is_whitespace, lower_ascii, iter_text_chunks

SEED = 42


def _hash_shingles(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    data, offsets = arrays.from_binary(texts)
    word_mask = ~is_whitespace(data)
    starts, ends = arrays.find_true_runs(word_mask, offsets)
    normalised = np.insert(
        lower_ascii(data[word_mask]), np.cumsum(ends - starts), ord(" ")
    ).tobytes()
    word_offsets = arrays.lengths_to_offsets(ends - starts + 1)
    text_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(text_offsets)
    widths = np.clip(word_counts, 1, shingle)
    counts = word_counts - widths + 1
    first_words = arrays.concat_ranges(text_offsets[:-1], counts)
    spans = map(
        slice,
        memoryview(word_offsets[first_words]),
        memoryview(word_offsets[first_words + np.repeat(widths, counts)] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalised.__getitem__, spans), repeat(SEED)
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each text, the bits set in more than half of its hashes. Bits are counted one byte at a time."""
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view(np.int64)


def fingerprint(text_col: Column, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column, as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. Each window of ``shingle`` words is joined with spaces
    and hashed with XXH64. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle has at least one word.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunk_fingerprints = [
            _majority_bits(*_hash_shingles(chunk, shingle))
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(chunk_fingerprints))

    return simhash(text_col)


def _group_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Map each distinct fingerprint to its group's ``first`` document, deduplicating before the Hamming search."""
    first_doc = F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
    distinct_fingerprints = stored(prints.groupBy("fingerprint").agg(first_doc))
    roots = connected_components(
        find_hamming_links(distinct_fingerprints, distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return (
        with_roots.drop("first")
        .join(representatives, "root")
        .select("fingerprint", "first")
    )


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    fingerprints = stored(
        docs.select(
            *build_identity_columns(),
            doc_id(),
            fingerprint(text(), shingle).alias("fingerprint")
        )
    )
    return fingerprints, materialise_step(
        docs.sparkSession, partial(_group_fingerprints, fingerprints, distance)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the smallest id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``distance``. Null and empty texts have fingerprint
    0 and are linked like any other. Rows with a null id are linked too, but a component containing only such rows
    has a null component_id. Rows that share an id are linked only through their texts.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(docs, shingle, distance)
    grouped = fingerprints.join(groups, "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Deduplicate the corpus, keeping the row with the smallest id in each group from ``near_duplicate_groups``.

    Null ids sort last. Among rows with the same id and text, exactly one is kept, using the other columns as a
    tiebreaker.
    """
    _, groups = _compute_fingerprints_and_groups(docs, shingle, distance)
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(tiebreaker)
    )
    deduplicated = wrap_rows(docs).withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(
        groups.select("first.*").distinct(), IDENTITY_COLUMNS, "left_semi"
    ).select("row.*")
