"""Graph algorithms over edges with non-null ``source``, ``target`` and ``weight`` columns.

Each iteration joins node values to the edges and aggregates by target. Several iterations run as
one Spark query, followed by a checkpoint to truncate lineage and a convergence check on the last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, try_divide, when

from farehouse.operators.frames import broadcast_if_small
from farehouse.session import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and normalized, weighted PageRank ``score``.

    With probability ``damping`` the random walk follows an edge, chosen by weight. Otherwise, and
    always at a dangling node, it teleports to a random node. ``tolerance`` bounds the L1 error.

    Teleports go through a virtual null node with an edge to every other node. This preserves the
    relative scores of the real nodes and avoids a global sum in each iteration.
    """
    edges = checkpoint_dataframe(_with_self_loops(edges))
    nodes = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    virtual_edges = nodes.selectExpr(
        "NULL AS source", "source AS target", "1 AS weight"
    )
    out_edges = edges.join(nodes, "source").unionByName(
        virtual_edges.withColumn("out_weight", lit(nodes.count()))
    )
    edge_prob = coalesce(damping * try_divide("weight", "out_weight"), lit(0.0))
    teleport_prob = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    teleport_edges = out_edges.select(
        "source", lit(None).alias("target"), teleport_prob.alias("weight")
    ).distinct()

    # Each iteration shrinks the error by at least the damping factor; normalization may double it.
    error = F.sum(F.abs(col("value") - col("previous"))) * (2 * damping / (1 - damping))
    total_rank = F.sum(when(col("node").isNotNull(), col("value")))
    ranks = _iterate(
        teleport_edges.select(col("source").alias("node"), lit(1.0).alias("value")),
        out_edges.select("source", "target", edge_prob.alias("weight")).unionByName(
            teleport_edges
        ),
        combine=lambda value, weight: F.sum(value * weight),
        unsettled=error > tolerance * total_rank,
    )
    score = (col("value") / ranks.agg(total_rank).scalar()).alias("score")
    ranked_nodes = nodes.withColumnRenamed("source", "node").join(ranks, "node")
    return ranked_nodes.select("node", "out_weight", score)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from any ``node`` in ``origins`` to each reachable node.

    Weights must be non-negative. Iteration stops when no distance improves.
    """
    self_loops = origins.selectExpr("node AS source", "node AS target", "0 AS weight")
    distances = _iterate(
        origins.select("node", lit(0.0).alias("value")),
        _with_self_loops(edges.unionByName(self_loops)),
        combine=lambda value, weight: F.min(value + weight),
        unsettled=bool_or(~col("value").eqNullSafe(col("previous"))),
    )
    return distances.withColumnRenamed("value", "distance")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to each node so that it is retained across iterations."""
    return edges.selectExpr(
        "stack(3, source, target, weight, source, source, weight * 0, target, target, weight * 0)"
        " AS (source, target, weight)"
    ).distinct()


def _iterate(
    node_values: DataFrame,
    edges: DataFrame,
    combine: Callable[[Column, Column], Column],
    unsettled: Column,
) -> DataFrame:
    """Propagate values along the edges while ``unsettled``, an aggregate over all nodes, is true.

    Each iteration shuffles the values by node. The edges are broadcast if small enough.
    """
    edges = broadcast_if_small(edges)
    target = col("target").alias("node")
    new_value = combine(col("value"), col("weight")).alias("value")
    previous_value = expr("max(value) FILTER (WHERE source <=> target)").alias(
        "previous"
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            messages = node_values.join(edges, expr("node <=> source"))
            node_values = messages.groupBy(target).agg(new_value, previous_value)
        node_values = checkpoint_dataframe(node_values)
        if not node_values.agg(unsettled).first()[0]:
            return node_values.drop("previous")
