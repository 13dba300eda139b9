"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the path length, and no step increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, nvl, when

from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    The roots themselves have no row in the result.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = scratch.stage(
        edge_list.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            edges = scratch.stage(step(edges).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if any."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_roots, ["root"]).select(
        "node", nvl("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest root and point its other roots to that one."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_roots, ["node"])
        .select(node, "lowest")
        .toDF("node", "root")
    )
