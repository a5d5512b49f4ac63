"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import stored


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing the edges between them."""
    joined = edges.join(_find_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges are undirected and may be duplicated; self-loops and nulls are ignored. The edge count never grows, and a
    path graph converges in a logarithmic number of iterations. A high-degree node's neighbours are only aggregated
    and joined, never collected.
    """
    ordered_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = stored(ordered_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
