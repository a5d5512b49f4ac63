"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "version",
    "doc_key",
    "steps",
    "spans",
    "place",
    "fingerprint",
    "ids",
    "key",
    "a.b",
]

_SYLLABLES = ["ka", "lo", "mi", "ren", "sû", "ta", "vel", "or", "ne", "dí", "pa", "shu"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, in which short words repeat most often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).capitalize()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, extreme ids and unusual characters."""
    return [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, generate_text(2, 40)),
        (2, generate_text(3, 50)),
        (3, None),
        (4, ""),
        (5, " \t\r\n\x0b\x0c "),
        (6, "One"),
        (7, "ONE\ttwo"),
        (
            8,
            "ÉCOLE İi ß 映画の話 🎬🎬 é nul\x00byte nbsp em \x1c it's 12345 <|endoftext|>  \n\n x",
        ),
        (9, generate_text(4, 25_000)),
        (10, "a" * 5000),
        (11, "spam " * 1500),
        (None, generate_text(5, 70)),
        (None, None),
        (-(2**63), generate_text(6, 45)),
        (2**62, generate_text(6, 45)),
    ]


def corpus(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a corpus DataFrame from the rows and add all ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def with_conflicting_columns(rows: list[tuple]) -> list[tuple]:
    """Append the conflicting column values and sort, matching ``sort_rows(corpus(spark, rows))``."""
    return sort_rows((*row, *CONFLICTING_COLUMNS) for row in rows)
