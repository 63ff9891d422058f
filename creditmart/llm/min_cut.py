"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def source_side(
    net_capacity: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source-side nodes of the minimum cut with the smallest source side.

    ``net_capacity`` is each node's capacity from the source minus its capacity to the sink.
    ``edges`` are undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest augmenting
    paths. Once a node with positive net capacity has no augmenting path, all nodes reachable from
    it are permanently on the source side. Later searches skip them, so the run time is nearly
    linear on typical web page graphs.
    """
    net_capacity = list(net_capacity)
    residual = [{} for _ in net_capacity]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(net_capacity)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if net_capacity[node] < 0:
                return node, parents
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        return None, parents

    for start in range(len(net_capacity)):
        while net_capacity[start] > 0 and not on_source_side[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                net_capacity[start],
                -net_capacity[end],
                *(residual[u][v] for u, v in path)
            )
            net_capacity[start] -= flow
            net_capacity[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
