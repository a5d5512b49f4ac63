"""Column expressions for computing, rounding and formatting scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed scores are compared at this precision, so floating-point summation order does not affect rankings.
DECIMALS = 6

# Two movies count as similar when their similarity is strictly above this threshold.
MIN_SIMILARITY = 0.6


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for rankings and thresholds."""
    return F.round(score, DECIMALS)


def format_shortest_decimal(score: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as 4.0, 3.25 or 2.0E23.

    A cast is enough for ordinary magnitudes, but some JVMs print redundant digits in scientific notation.
    """
    cast_string = score.cast("string")
    candidates = F.array(
        *(F.format_string(f"%.{digits}E", score) for digits in range(1, 17))
    )
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == score), 0
    )
    return F.when(
        cast_string.contains("E"), F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(cast_string)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the double-precision dot product of two equal-length arrays, or null if either is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
