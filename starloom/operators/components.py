"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup_join
from starloom.scratch import IterationCheckpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    endpoints = edge_list.toDF("a", "b").where("a <> b")
    checkpoint = IterationCheckpoint()
    edges = endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges = checkpoint.replace(edges.distinct())
    while True:
        next_edges = checkpoint.replace(
            _small_star(checkpoint.replace(_large_star(edges)))
        )
        edges = next_edges.drop("moved")
        if next_edges.where("moved").isEmpty():
            return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    next_edges = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
