"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import lookup, stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`node`, `parent`) to one edge from each node to its component's minimum node.

    The minimum node itself has no output row. Large-star and small-star steps alternate (Kiveris
    et al., 2014), so even long chains converge in few iterations. Neighbors are aggregated to their
    minimum, never collected into a list.
    """
    edges = stored(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        min_parents = lookup(
            _min_parent_per_node(edges).withColumnRenamed("node", "parent")
        )
        new_parent = F.coalesce("lowest", "parent").alias("parent")
        large_stars = edges.join(min_parents, "parent", "left").select(
            "node", new_parent
        )

        small_stars = large_stars.join(
            lookup(_min_parent_per_node(large_stars)), "node"
        ).select(
            F.explode(F.array("node", "parent")).alias("node"),
            F.col("lowest").alias("parent"),
        )
        edges = stored(_canonicalize_edges(small_stars))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    return edges.filter("node <> parent").select(*endpoints).distinct()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
