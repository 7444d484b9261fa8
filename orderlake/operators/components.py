"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlake.operators.skew import with_group_aggregates
from orderlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to its root, the minimum node of its component.

    Input and result both have the columns ``node`` and ``parent``, with ``parent < node``. The
    result has one row per node, excluding the roots.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", lowest=F.min("neighbour")
    )
    return (
        edges_with_min.filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "parent", lowest=F.min("parent")
    )
    return edges_with_min.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("neighbours"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("neighbours > 1 AND lowest < node").isEmpty()
