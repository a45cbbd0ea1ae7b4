"""Dinic's maximum flow algorithm for small networks with integer capacities."""

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


class FlowNetwork:
    """A flow network with zero-indexed nodes. Edges are stored in pairs, so ``edge ^ 1`` is the reverse of ``edge``."""

    def __init__(self, num_nodes: int):
        self._leaving = [[] for _ in range(num_nodes)]
        self._head, self._spare = [], []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int = 0
    ) -> int:
        """Add an edge from ``tail`` to ``head`` and return its index."""
        edge = len(self._head)
        self._leaving[tail].append(edge)
        self._leaving[head].append(edge + 1)
        self._head += head, tail
        self._spare += capacity, reverse_capacity
        return edge

    def widen(self, edge: int, extra_capacity: int) -> None:
        self._spare[edge] += extra_capacity

    def flow(self, edge: int) -> int:
        """Return the flow on an edge. Only valid for edges added with no reverse capacity."""
        return self._spare[edge ^ 1]

    def saturate(self, source: int, sink: int) -> set[int]:
        """Augment the current flow to a maximum flow and return the nodes on the source side of a minimum cut."""
        while sink in (level_graph := self._level_graph(source)):
            self._block(level_graph, source, sink)
        return set(level_graph)

    def _level_graph(self, source: int) -> dict[int, list[int]]:
        """Map each node reachable in the residual graph to its edges into the next BFS level."""
        head, residual = self._head, self._spare
        level_graph, frontier = {}, {source}
        while frontier:
            level_graph.update(dict.fromkeys(frontier))
            for node in frontier:
                level_graph[node] = [
                    edge
                    for edge in self._leaving[node]
                    if residual[edge] and head[edge] not in level_graph
                ]
            frontier = {head[edge] for node in frontier for edge in level_graph[node]}
        return level_graph

    def _block(self, level_graph: dict[int, list[int]], source: int, sink: int) -> None:
        """Push a blocking flow, so that every source-to-sink path in the level graph has a saturated edge."""
        head, residual = self._head, self._spare
        path, node = [], source
        while path or level_graph[source]:
            edges = level_graph[node]
            if node == sink:
                bottleneck = min(residual[edge] for edge in path)
                for edge in path:
                    residual[edge] -= bottleneck
                    residual[edge ^ 1] += bottleneck
                path, node = [], source
            elif not edges:
                node = head[path.pop() ^ 1]
                level_graph[node].pop()
            elif residual[edges[-1]]:
                path.append(edges[-1])
                node = head[edges[-1]]
            else:
                edges.pop()
