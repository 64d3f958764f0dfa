"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelkit.operators.joins import ROWS_PER_SALT, look_up
from panelkit.storage.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, given a materialized two-column edge list.

    Adjacency lists are never collected: each node's minimum neighbour is an aggregate, and the join back is salted
    for high-degree nodes. Each iteration is written to shared storage, and a chain of n nodes takes O(log n) iterations.
    """
    stars = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while (stats := _compute_graph_stats(stars)).unsettled:
        symmetric_edges = stars.union(stars.select("root", "node"))
        is_skewed = stats.most_edges > ROWS_PER_SALT
        larger_neighbours = _with_min_neighbour(symmetric_edges, is_skewed).filter(
            "root > node"
        )
        large_star = materialize(
            larger_neighbours.selectExpr("root AS node", "least(node, least) AS root")
        )
        small_star = _with_min_neighbour(large_star, is_skewed).selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
        stars = materialize(small_star.distinct())
    return stars


def _with_min_neighbour(edges: DataFrame, crowded: bool) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        look_up(edges, min_neighbours, ["node"], ["root"])
        if crowded
        else edges.join(min_neighbours, "node", "left")
    )


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the number of nodes that are neither the centre nor a leaf of a star, and the maximum node degree."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS parents), (root AS id, 0 AS parents)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("parents").alias("parents"), count("*").alias("edges")
    )
    return degrees.selectExpr(
        "count_if(parents > 0 AND edges > 1) AS unsettled", "max(edges) AS most_edges"
    ).first()
