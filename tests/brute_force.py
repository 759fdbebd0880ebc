"""Brute-force reference implementations of the graph algorithms for small in-memory graphs."""

import math
from collections.abc import Sequence

import numpy as np

Edges = Sequence[tuple[int, int, float]]


def page_rank(edges: Edges, damping: float = 0.85) -> dict[int, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def shortest_distances(edges: Edges, origin: int) -> dict[int, float]:
    """Compute the shortest-path distance to each reachable node using Dijkstra's algorithm."""
    distances, frontier = {}, {origin: 0.0}
    while frontier:
        node = min(frontier, key=frontier.get)
        distances[node] = frontier.pop(node)
        for source, target, weight in edges:
            if source == node and target not in distances:
                frontier[target] = min(
                    frontier.get(target, math.inf), distances[node] + weight
                )
    return distances
