"""A hierarchical navigable small-world (HNSW) graph over one shard of vectors (Malkov and Yashunin, 2018).

Nodes are in random order and each layer holds a prefix of the nodes in the layer below, so node 0 is the entry point.
Each layer is an adjacency table with one row of neighbours per node, padded with -1. Searches and insertions run
in batches so that each step is vectorized with NumPy. All distances are squared Euclidean.
"""

import numpy as np

from langcensus.llm import arrays
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

LOCKSTEP_BATCH_SIZE = 128

_EXPANSIONS_PER_STEP = 4

# Candidate nodes and their distances per query, nearest first. Short rows are padded with -1 at infinite distance.
Beam = tuple[np.ndarray, np.ndarray]


class SmallWorldGraph:
    """An HNSW graph over ``vectors``. Layers are views into the flat ``neighbours`` array, base layer first."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([num_nodes * width for num_nodes, width in shapes])
        self.vectors, self.degree = vectors, degree
        self.neighbours = (
            np.full(ends[-1], -1, np.int32) if neighbours is None else neighbours
        )
        self.layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.neighbours, ends[:-1]), shapes)
        ]

    def build(self, breadth: int) -> None:
        """Insert all nodes, selecting each node's neighbours from ``breadth`` candidates."""
        num_inserted = 1
        for layer in reversed(self.layers):
            while num_inserted < len(layer):
                new_nodes = np.arange(
                    num_inserted,
                    min(
                        len(layer),
                        num_inserted + min(num_inserted, LOCKSTEP_BATCH_SIZE),
                    ),
                )
                self._insert(new_nodes, breadth)
                num_inserted += len(new_nodes)

    def search(self, queries: np.ndarray, breadth: int) -> Beam:
        """Descend greedily through the upper layers, then run a beam search of width ``breadth`` on the base layer."""
        beam = self._entry(queries)
        for layer in reversed(self.layers):
            beam = self._search_layer(
                layer, queries, beam, breadth if layer is self.layers[0] else 1
            )
        return beam

    def _entry(self, queries: np.ndarray) -> Beam:
        nodes = np.zeros((len(queries), 1), np.int32)
        return nodes, self._distances(queries, nodes)

    def _insert(self, new_nodes: np.ndarray, breadth: int) -> None:
        points = self.vectors[new_nodes]
        # Nodes in the same batch cannot reach each other through the graph yet, so add them as explicit candidates.
        peers = np.where(new_nodes[:, None] == new_nodes, -1, new_nodes)
        peer_distances = np.where(
            peers < 0, np.inf, _pairwise_distances(points[None] - points[0])[0]
        )
        beam = self._entry(points)
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            beam = self._search_layer(layer, points, beam, breadth if in_layer else 1)
            if in_layer:
                candidates = _select_nearest(
                    np.hstack([beam[0], peers]),
                    np.hstack([beam[1], peer_distances]),
                    breadth,
                )
                layer[new_nodes, : self.degree] = self._diverse(
                    points, candidates, self.degree
                )
                self._link_back(layer, new_nodes)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, beam: Beam, breadth: int
    ) -> Beam:
        nodes, distances = _select_nearest(*beam, breadth)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        expanded = nodes < 0
        while len(active := np.flatnonzero(~expanded.all(axis=1))):
            candidates = []
            for beam_idx in np.argsort(expanded[active], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ].T:
                neighbours = np.where(
                    expanded[active, beam_idx, None], -1, layer[nodes[active, beam_idx]]
                )
                candidates.append(
                    np.where(visited[active[:, None], neighbours], -1, neighbours)
                )
                expanded[active, beam_idx] = visited[active[:, None], neighbours] = True
            candidates = np.hstack(candidates)
            merged_distances = np.hstack(
                [distances[active], self._distances(queries[active], candidates)]
            )
            nearest_idx = np.argsort(merged_distances, axis=1)[:, :breadth]
            distances[active] = np.take_along_axis(
                merged_distances, nearest_idx, axis=1
            )
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), nearest_idx, axis=1
            )
            expanded[active] = np.take_along_axis(
                np.hstack([expanded[active], candidates < 0]), nearest_idx, axis=1
            )
        return nodes, distances

    def _diverse(self, points: np.ndarray, candidates: Beam, count: int) -> np.ndarray:
        """Select ``count`` neighbours per point with the HNSW diversity heuristic.

        Candidates closer to the point than to any already selected are preferred, which keeps clusters connected.
        """
        nodes, distances = _select_nearest(
            *candidates, max(count, np.count_nonzero(candidates[0] >= 0, axis=1).max())
        )
        pairwise = _pairwise_distances(self.vectors[nodes] - points[:, None])
        pruned = nodes < 0
        for i in range(nodes.shape[1] - 1):
            remaining = slice(i + 1, None)
            pruned[:, remaining] |= ~pruned[:, i, None] & (
                pairwise[:, i, remaining] < distances[:, remaining]
            )
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add the reverse of each new edge. Overflowing rows are pruned below capacity to leave room for more edges."""
        sources = np.repeat(new_nodes, self.degree)
        targets = layer[new_nodes, : self.degree].ravel()
        is_missing = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        run_starts, new_edge_counts = arrays.find_runs(targets[order])
        unique_targets = targets[order][run_starts]
        max_degree = layer.shape[1]
        edge_counts = np.count_nonzero(layer[unique_targets] >= 0, axis=1)
        rows = np.pad(
            layer[unique_targets],
            [(0, 0), (0, new_edge_counts.max(initial=0))],
            constant_values=-1,
        )
        rows[
            arrays.parent_indices(new_edge_counts),
            arrays.concat_ranges(edge_counts, new_edge_counts),
        ] = sources[order]
        overflowing = np.flatnonzero(edge_counts + new_edge_counts > max_degree)
        for start in range(0, len(overflowing), LOCKSTEP_BATCH_SIZE):
            batch = overflowing[start : start + LOCKSTEP_BATCH_SIZE]
            points = self.vectors[unique_targets[batch]]
            pruned_degree = max_degree - max_degree // 4
            rows[batch, :pruned_degree] = self._diverse(
                points,
                (rows[batch], self._distances(points, rows[batch])),
                pruned_degree,
            )
            rows[batch, pruned_degree:] = -1
        layer[unique_targets] = rows[:, :max_degree]

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.full(nodes.shape, np.inf)
        is_node = nodes >= 0
        differences = self.vectors.take(nodes[is_node], axis=0)
        differences -= np.repeat(queries, np.count_nonzero(is_node, axis=1), axis=0)
        distances[is_node] = np.einsum("ij,ij->i", differences, differences)
        return distances


def _pairwise_distances(groups: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the vectors in each group."""
    dot_products = groups @ groups.transpose(0, 2, 1)
    squared_norms = np.diagonal(dot_products, axis1=1, axis2=2)
    return squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products


def _select_nearest(nodes: np.ndarray, distances: np.ndarray, count: int) -> Beam:
    nearest_idx = np.argsort(distances, axis=1)[:, :count]
    padding = [(0, 0), (0, max(0, count - nodes.shape[1]))]
    return (
        np.pad(
            np.take_along_axis(nodes, nearest_idx, axis=1), padding, constant_values=-1
        ),
        np.pad(
            np.take_along_axis(distances, nearest_idx, axis=1),
            padding,
            constant_values=np.inf,
        ),
    )
