"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of iterations is logarithmic in the size of the
largest component, regardless of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from wattsieve.functions.skew import with_group_totals
from wattsieve.sources.scratch import materialize, release


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], "other", smallest=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    to_larger = _with_min_neighbour(symmetric_edges).filter(col("other") > col("node"))
    return (
        to_larger.select("other", least("node", "smallest"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    relinked_edges = _with_min_neighbour(edges).select(source, "smallest")
    return relinked_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    larger_endpoints = edges.select("node", lit(True).alias("is_larger"))
    endpoints = larger_endpoints.union(edges.select("other", lit(False)))
    has_extra_edges = bool_or("is_larger") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a two-column edge list.

    Each component is identified by its smallest node. Self-loops are ignored, so a node appears
    only if it has a neighbour.
    """
    columns = edges.columns
    oriented_edges = edges.select(
        greatest(*columns).alias("node"), least(*columns).alias("other")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        small_star_edges = materialize(_small_star(edges))
        edges = materialize(_large_star(small_star_edges))
        release(previous_edges, small_star_edges)
    roots = edges.select("other").distinct()
    return edges.union(roots.select("other", "other")).toDF("node", "component")
