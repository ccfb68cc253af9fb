"""Per-tenant graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize_as_table


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each ``node`` with the shortest ``distance`` to it.

    ``edges`` must have at most one ``parent`` per node. A node in a cycle is its own ancestor. Each
    iteration doubles the depth by extending a node's longest path with all paths from its endpoint.
    """
    paths = edges.selectExpr("tenant_id", "node", "parent AS ancestor", "1 AS distance")
    depth = 1
    while True:
        paths = materialize_as_table(paths)
        frontier = paths.filter(f"distance = {depth}").selectExpr(
            "tenant_id", "node", "ancestor AS via"
        )
        if frontier.isEmpty():
            return paths
        extensions = paths.selectExpr(
            "tenant_id", "node AS via", "ancestor", f"distance + {depth} AS distance"
        )
        paths = (
            union_by_name(
                paths,
                skew_safe_join(frontier, extensions, ["tenant_id", "via"], "inner"),
            )
            .groupBy("tenant_id", "node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge links a ``high`` node to a smaller ``low`` node. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and high-degree nodes need only a min aggregation and a join rather
    than an adjacency list.
    """
    while True:
        edges = materialize_as_table(
            edges.select("tenant_id", "high", "low").distinct()
        )
        if _has_converged(edges):
            return edges.toDF("tenant_id", "node", "root")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("tenant_id", "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["tenant_id", "low"]).selectExpr(
        "tenant_id", "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    return skew_safe_join(
        edges, _min_neighbours(edges), ["tenant_id", "high"]
    ).selectExpr("tenant_id", "IF(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "tenant_id", "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes = endpoints.groupBy("tenant_id", "node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
