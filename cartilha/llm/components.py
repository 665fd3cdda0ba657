"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), until each component is a star centered on its smallest node. Neither step increases the edge count. Each is
an aggregation and a join, so a high-degree node is aggregated map-side and split across tasks in the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import join_aggregate
from cartilha.sources.scratch import materialize, release_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edge_list`` has two integer columns. Direction, duplicate edges, self-loops and null endpoints are ignored.
    Each iteration is materialized to shared storage, so losing an executor recomputes at most the current one.
    """
    endpoints = [edge_list[name] for name in edge_list.columns]
    edges = materialize(
        edge_list.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        .filter("node > parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent, with a sort-merge join hint to prevent a broadcast.

    Ids compress so well that files below Spark's broadcast threshold can hold millions of edges.
    """
    return edges.groupBy("node").agg(F.min("parent").alias("lowest")).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparent = join_aggregate(edges, grandparents, ["parent"], "left")
    return with_grandparent.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    child = F.when(parent == min_parent, node).otherwise(parent)
    with_min_parent = join_aggregate(edges, _min_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), min_parent.alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    roles = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node")
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum(1 - F.col("is_parent")) + F.max("is_parent")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
