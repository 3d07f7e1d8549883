"""Connected components and tree roots, in a number of iterations logarithmic in the depth.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import skew_join
from tillwatch.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for a two-column undirected edge list.

    A component's ID is its smallest node, which has no row of its own in the output.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, and a node's neighbours are aggregated to their
    minimum rather than collected, so high-degree nodes are not a bottleneck.
    """
    endpoint_cols = edges.columns
    current_edges = edges.na.drop().select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    current_edges = materialize(
        current_edges.filter(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return current_edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _get_min_neighbours(edges), "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Return (``node``, ``root``, ``depth``) given unique ``node`` IDs and their ``parent``.

    A node whose parent is null or missing is a root. Nodes in a cycle and their descendants are
    omitted.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own,
    doubling the distance covered. Once an iteration resolves no new nodes, only cycles and their
    descendants remain.
    """
    known_parents = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    pointers = skew_join(nodes, known_parents, "parent").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )
    pointers = materialize(pointers, "ancestors")
    resolved = pointers.filter("arrived")
    while True:
        unresolved = pointers.filter(~F.col("arrived"))
        pointers = materialize(
            _jump_pointers(unresolved, unresolved.unionByName(resolved)), "ancestors"
        )
        resolved_flags = {
            row.arrived for row in pointers.select("arrived").distinct().collect()
        }
        resolved = resolved.unionByName(pointers.filter("arrived"))
        if resolved_flags != {True, False}:
            return resolved.select("node", F.col("ancestor").alias("root"), "depth")


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestor_pointers = pointers.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "arrived").alias("onward"),
    )
    return skew_join(unresolved, ancestor_pointers, "ancestor", "inner").select(
        "node",
        "onward.ancestor",
        (F.col("depth") + F.col("onward.depth")).alias("depth"),
        "onward.arrived",
    )
