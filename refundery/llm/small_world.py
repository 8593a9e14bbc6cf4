"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Inserts and queries are processed in batches that advance in lockstep, so every step of the graph
traversal is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from refundery.llm.batches import enumerate_groups, sizes_to_offsets

NO_NODE = -1
BATCH_SIZE = 256

_EXPANDED_PER_STEP = 4
_EXPANDED_FLAG = 1


@dataclass(frozen=True)
class Graph:
    """An HNSW graph over float32 `vectors`, using inner product similarity (higher is nearer).

    Adjacency lists are stored in the flat `neighbours` array. Node `i` uses `offsets[i]:offsets[i + 1]`:
    `2 * degree` slots for the base layer, then `degree` for each higher layer it belongs to.
    Nodes are sorted by descending level, so node 0 is the entry point for every search.
    """

    vectors: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph using `beam` candidates per node. `vectors` must be distinct and in random order."""
        levels = np.sort(
            np.random.default_rng(0).geometric(1 - 1 / degree, len(vectors)) - 1
        )[::-1]
        offsets = sizes_to_offsets((levels + 2) * degree)
        graph = cls(vectors, offsets, np.full(offsets[-1], NO_NODE, np.int32), degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            nodes = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + BATCH_SIZE, len(vectors))
            )
            graph._insert(nodes, beam)
            n_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per query, nearest first and padded with `NO_NODE`."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for layer in range(self._level(0), -1, -1):
            nearest = self._walk(queries, nearest[:, 0], layer, 1 if layer else beam)
        return nearest

    def _level(self, nodes: np.ndarray | int) -> np.ndarray:
        return (self.offsets[nodes + 1] - self.offsets[nodes]) // self.degree - 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_slots = np.arange(
            (layer + 1) * self.degree if layer else 0, (layer + 2) * self.degree
        )
        return self.offsets[nodes][:, None] + layer_slots

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, similarities)

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the best unexpanded nodes until the top `beam` are all expanded."""
        results = _pack_beam_entries(
            np.full((len(queries), beam), NO_NODE),
            np.full((len(queries), beam), -np.inf, np.float32),
        )
        results[:, :1] = _pack_beam_entries(
            entry_points[:, None], self._scores(queries, entry_points[:, None])
        )
        # Each query has one visited flag per node, preceded by a sentinel slot for NO_NODE.
        visited = np.zeros(len(queries) * (len(self.vectors) + 1), bool)
        visited_offsets = np.arange(1, len(visited), len(self.vectors) + 1)
        active = np.arange(len(queries))
        visited[visited_offsets + entry_points] = True
        while len(active):
            beams = results[active]
            rows = np.arange(len(active))
            discovered = []
            is_unexpanded = beams & _EXPANDED_FLAG == 0
            for _ in range(min(beam, _EXPANDED_PER_STEP)):
                # A fully expanded beam re-expands its best node, a no-op since all its neighbours are visited.
                best = is_unexpanded.argmax(axis=1)
                is_unexpanded[rows, best] = False
                beams[rows, best] |= _EXPANDED_FLAG
                neighbours = self.neighbours.take(
                    self._slots(_unpack_nodes(beams[rows, best]), layer)
                )
                visited_indices = visited_offsets[active, None] + neighbours
                discovered.append(
                    np.where(visited.take(visited_indices), NO_NODE, neighbours)
                )
                visited[visited_indices] = True
            candidates = _compact_rows(np.hstack(discovered))
            merged = np.hstack(
                [
                    beams,
                    _pack_beam_entries(
                        candidates, self._scores(queries[active], candidates)
                    ),
                ]
            )
            results[active] = beams = np.sort(merged, axis=1)[:, :beam]
            active = active[(beams & _EXPANDED_FLAG == 0).any(axis=1)]
        return _unpack_nodes(results)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in range(self._level(0), -1, -1):
            in_layer = self._level(nodes) >= layer
            entry_points[~in_layer] = self._walk(
                self.vectors[nodes[~in_layer]], entry_points[~in_layer], layer, 1
            )[:, 0]
            if in_layer.any():
                layer_nodes = nodes[in_layer]
                nearest = self._walk(
                    self.vectors[layer_nodes], entry_points[in_layer], layer, beam
                )
                entry_points[in_layer] = nearest[:, 0]
                selected = self._select(
                    layer_nodes,
                    np.hstack([nearest, self._batch_mates(layer_nodes)]),
                    self.degree,
                )
                self.neighbours[
                    self._slots(layer_nodes, layer)[:, : selected.shape[1]]
                ] = selected
                self._link_back(layer_nodes, selected, layer)

    def _batch_mates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's nearest neighbours within its batch, which graph search cannot reach yet."""
        similarities = self.vectors[nodes] @ self.vectors[nodes].T
        np.fill_diagonal(similarities, -np.inf)
        return nodes[
            np.argsort(-similarities, axis=1)[:, : min(self.degree, len(nodes) - 1)]
        ]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to `limit` neighbours per node, preferring candidates nearer to it than to any already selected.

        This heuristic diversifies edge directions, which keeps dense clusters connected to the rest of the graph.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        dominated = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~dominated[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(dominated, axis=1, kind="stable")[:, :limit], 1
        )

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that exceeds its capacity."""
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.lexsort([columns, selected[rows, columns]])
        targets, counts = np.unique(selected[rows, columns], return_counts=True)
        reverse_edges = np.full((len(targets), counts.max()), NO_NODE)
        reverse_edges[enumerate_groups(counts)] = nodes[rows[order]]
        count_order = np.argsort(counts)
        for start in range(0, len(targets), BATCH_SIZE):
            batch = count_order[start : start + BATCH_SIZE]
            slots = self._slots(targets[batch], layer)
            capacity = slots.shape[1]
            edges = np.sort(
                np.hstack([self.neighbours[slots], reverse_edges[batch, :capacity]]),
                axis=1,
            )
            # Deduplicate edges, since two nodes in the same batch may already have selected each other.
            edges = _compact_rows(
                np.where(np.diff(edges, prepend=NO_NODE) == 0, NO_NODE, edges)
            )
            if edges.shape[1] > capacity:
                overflows = edges[:, capacity] != NO_NODE
                edges[overflows, :capacity] = self._select(
                    targets[batch][overflows], edges[overflows], capacity
                )
            self.neighbours[slots[:, : edges.shape[1]]] = edges[:, :capacity]


def _pack_beam_entries(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack beam entries into integers that sort nearest first: score, then node, then the `_EXPANDED_FLAG` bit."""
    bits = (-scores).view(np.int32)
    # Flip the non-sign bits of negative floats so that integer order matches float order.
    distances = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return distances.astype(np.int64) << 32 | ((nodes + 1) << 1 | (nodes == NO_NODE))


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return ((entries & 0xFFFFFFFF) >> 1) - 1


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Move valid nodes to the front of each row and drop columns that contain only padding."""
    return np.sort(nodes, axis=1)[:, ::-1][:, : (nodes != NO_NODE).sum(axis=1).max()]
