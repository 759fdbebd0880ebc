"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from farehouse.llm.tables import materialize
from farehouse.session import checkpoint_dataframe


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum, ``root``, given (``node``, ``other``) edges.

    Root nodes have no output row. Each iteration (Liu and Tarjan, 2019) links every node to its
    minimum neighbour, moves its other edges to that neighbour, and halves all paths. The edge count
    never grows, and adjacency lists are never collected: one node may have a third of all edges.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    edges = checkpoint_dataframe(
        _orient_edges(input_edges, node, col("other"), lit(True))
    )
    while edges.filter("moved").count():
        # Materialize so that AQE can split the skewed join on high-degree parents. A checkpoint
        # would retain Spark's size estimate, whose digit count then triples on every iteration.
        min_parents_df = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined_df = edges.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "beyond"), "parent", "left"
        )
        new_src = when(parent == min_parent, node).otherwise(min_parent)
        moved = (parent != min_parent) | col("beyond").isNotNull()
        edges = checkpoint_dataframe(
            _orient_edges(joined_df, new_src, coalesce("beyond", parent), moved)
        )
    return edges.select("node", parent.alias("root"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Return distinct edges from the larger endpoint (``node``) to the smaller (``parent``)."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
