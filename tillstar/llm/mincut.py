"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximise total gain minus the capacity of the cut edges.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the sink. ``edges``
    are undirected ``(node, node, capacity)`` tuples. Ties are resolved in favour of the largest node set.

    Each round runs a BFS over the residual graph and pushes excess flow towards the nearest node with remaining
    sink capacity. Once no excess can reach the sink, the nodes with no residual path to it form the source side
    of a minimum cut.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        bfs_order = [node for node, flow in enumerate(excess) if flow < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbour in residual[node]:
                if neighbour not in distance and residual[neighbour][node]:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(gains))]
        for node in reversed(bfs_order):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbour) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
                    excess[node] -= flow
                    excess[neighbour] += flow
