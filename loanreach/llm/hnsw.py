"""A per-shard hierarchical navigable small-world graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are expected in random order, and each layer holds a prefix of them. Searches are vectorized across
queries. Inserts are also batched, with batches kept small relative to the current graph size.
"""

from typing import NamedTuple, Self

import numpy as np

from loanreach.llm.arrays import RaggedArray, sizes_to_offsets, mark_run_starts

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

# Each search iteration expands one node per this many beam slots before pruning the beam.
BEAM_PER_EXPANSION = 16


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, neighbour slots) per layer. The base has twice the degree; layers shrink ``degree``-fold."""
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


class HnswGraph(NamedTuple):
    """An HNSW index. ``layers[level][node]`` is the node's adjacency list, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        n_indexed = 1
        for top_level, layer in reversed(list(enumerate(graph.layers))):
            while n_indexed < len(layer):
                batch = np.arange(
                    n_indexed,
                    min(
                        n_indexed + min(n_indexed // 8 + 1, SEARCH_BATCH_SIZE),
                        len(layer),
                    ),
                )
                graph._insert(batch, top_level, degree, beam)
                n_indexed += len(batch)
        return graph

    @classmethod
    def of_flat(cls, vectors: np.ndarray, neighbours: RaggedArray) -> Self:
        """Invert ``flat_neighbours``. The degree is inferred from the last node, which is only in the base layer."""
        layers, first_slot = [], 0
        for n_nodes, n_slots in _layer_shapes(len(vectors), neighbours.sizes[-1] // 2):
            layers.append(
                neighbours.values[
                    neighbours.offsets[:n_nodes, None] + first_slot + np.arange(n_slots)
                ]
            )
            first_slot += n_slots
        return cls(vectors, layers)

    def flat_neighbours(self) -> RaggedArray:
        """Concatenate each node's padded adjacency lists, from the base layer up."""
        node_ids = np.concatenate(
            [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in self.layers]
        )
        slots = np.concatenate([layer.ravel() for layer in self.layers])
        return RaggedArray(
            slots[np.argsort(node_ids, kind="stable")],
            sizes_to_offsets(np.bincount(node_ids)),
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours, unsorted, and their inner products."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(layer, queries, nodes, 1)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded nodes until none remain in the beam."""
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, beam - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        unexpanded = scores.copy()
        n_expand = max(beam // BEAM_PER_EXPANSION, 1)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.max(axis=1) > -np.inf)):
            rows, active_queries, new_nodes = active[:, None], queries[active], []
            best = np.argpartition(unexpanded[active], -n_expand, axis=1)[:, -n_expand:]
            unexpanded[rows, best] = -np.inf
            for node in nodes[rows, best].T:
                neighbours = np.where(node[:, None] == NO_NODE, NO_NODE, layer[node])
                new_nodes.append(
                    np.where(visited[rows, neighbours], NO_NODE, neighbours)
                )
                visited[rows, neighbours] = True
            new_scores = [
                self._scores(active_queries, neighbours) for neighbours in new_nodes
            ]
            candidate_scores = np.hstack([scores[active], *new_scores])
            nearest = np.argpartition(candidate_scores, -beam, axis=1)[:, -beam:]
            nearest += np.arange(len(active))[:, None] * candidate_scores.shape[1]
            for beam_values, new_values in (
                (nodes, new_nodes),
                (scores, new_scores),
                (unexpanded, new_scores),
            ):
                beam_values[active] = np.hstack(
                    [beam_values[active], *new_values]
                ).take(nearest)
        return nodes, scores

    def _insert(
        self, batch: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nearest, _ = self._search_layer(
                layer, self.vectors[batch], nearest, beam if level <= top_level else 1
            )
            if level <= top_level:
                layer[batch, :degree] = self._choose(batch, nearest, degree)
                self._link_back(layer, batch)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, n_slots: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with the nearest."""
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :n_slots], 1
        )

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges for the new nodes, pruning any adjacency list that overflows."""
        n_slots = layer.shape[1]
        source, slot = np.nonzero(layer[batch] != NO_NODE)
        order = np.lexsort([slot, layer[batch[source], slot]])
        sources = batch[source[order]]
        targets = layer[batch[source[order]], slot[order]]
        incoming = RaggedArray(
            sources, np.append(np.flatnonzero(mark_run_starts(targets)), len(targets))
        )
        targets = targets[incoming.offsets[:-1]]
        incoming = incoming.where(incoming.positions() < n_slots)
        out_degrees = (layer[targets] != NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[targets], [(0, 0), (0, incoming.sizes.max())], constant_values=NO_NODE
        )
        adjacency[
            incoming.rows(), incoming.spread(out_degrees) + incoming.positions()
        ] = incoming.values
        overflow_mask = adjacency[:, n_slots] != NO_NODE
        adjacency[overflow_mask, :n_slots] = self._choose(
            targets[overflow_mask], adjacency[overflow_mask], n_slots
        )
        layer[targets] = adjacency[:, :n_slots]
