"""Optimal binary labeling of a small graph via minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

ResidualGraph = list[dict[int, int]]


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize total `gains` minus the weight of the cut `edges`.

    A positive gain becomes an edge from the source and a negative gain an edge to the sink. After
    computing the maximum flow with Dinic's algorithm, the selected nodes are those reachable from
    the source in the residual graph. If several selections are optimal, this gives the smallest.
    """
    source, sink = len(gains), len(gains) + 1
    residuals: ResidualGraph = [{} for _ in range(sink + 1)]
    for node, gain in enumerate(gains):
        tail, head = (source, node) if gain > 0 else (node, sink)
        residuals[tail][head], residuals[head][tail] = abs(gain), 0
    for u, v, weight in edges:
        residuals[u][v] = residuals[v][u] = residuals[u].get(v, 0) + weight
    while sink in (levels := _compute_bfs_levels(residuals, source)):
        _push_blocking_flow(residuals, levels, source, sink)
    return [node in levels for node in range(len(gains))]


def _compute_bfs_levels(residuals: ResidualGraph, source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbor, capacity in residuals[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    residuals: ResidualGraph, levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [
            neighbor
            for neighbor in residuals[node]
            if levels.get(neighbor) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residuals[tail][head] for tail, head in edges)
            for tail, head in edges:
                residuals[tail][head] -= flow
                residuals[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residuals[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
