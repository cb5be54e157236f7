"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is polylogarithmic in component size, even for a path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup
from ratesieve.sources.scratch import iterate, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node of its component.

    ``input_edges`` has two columns of the same orderable type. Roots get no row of their own.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct())
    return iterate(
        edges, lambda df: None if _is_star_forest(df) else _small_star(_large_star(df))
    )


def _get_min_neighbors(edges: DataFrame, key_col: str) -> Lookup:
    """Return each node's minimum lower neighbour, materialised so joins can split skewed keys."""
    return Lookup(
        edges.groupBy("node").agg(F.min("root")).toDF(key_col, "least"), [key_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour."""
    joined = _get_min_neighbors(edges, "root").join(edges, "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    min_neighbors = _get_min_neighbors(edges, "node")
    siblings = min_neighbors.join(edges).where(F.col("root") != F.col("least"))
    return (
        siblings.select("root", "least")
        .union(min_neighbors.table)
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("end", "vertex")
    )
    has_extra_edges = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("vertex")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
