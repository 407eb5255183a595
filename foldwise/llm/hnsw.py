"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin 2018).

Searches are vectorized, with one array row per query, and nodes are inserted in batches. Nodes are
numbered from the highest level down, so each layer is a dense adjacency array for a prefix of the
nodes, padded with ``NO_NODE``, and node 0 is the entry point.
"""

from dataclasses import dataclass

import numpy as np

from foldwise.llm.texts import ranges

NO_NODE = -1
BATCH_ROWS = 256
EXPANSIONS_PER_STEP = 4
GATHER_VALUES = 1 << 17
MAX_DOUBLINGS = 4

_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """HNSW graph using inner product similarity. ``layers[0]`` contains all ``vectors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build a graph from randomly ordered vectors. The bottom layer uses ``2 * degree``."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] // degree > 1:
            layer_sizes.append(layer_sizes[-1] // degree)
        degrees = [2 * degree, *[degree] * len(layer_sizes)]
        graph = cls(
            vectors,
            [np.full(shape, NO_NODE, np.int32) for shape in zip(layer_sizes, degrees)],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            stop = min(n_inserted + min(n_inserted, BATCH_ROWS), len(vectors))
            graph._insert(np.arange(n_inserted, stop), beam_width)
            n_inserted = stop
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's approximate neighbours, nearest first. Pass at most one batch."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(
                layer, queries, entry_points, EXPANSIONS_PER_STEP
            )
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def recall(self, queries: np.ndarray, k: int, beam_width: int) -> float:
        """Return recall@k for a batch of queries. Ties with the k-th best score count as hits."""
        k = min(k, len(self.vectors))
        similarities = queries @ self.vectors.T
        kth_score = np.partition(similarities, -k, axis=1)[:, [-k]]
        nodes = self.search(queries, beam_width)[:, :k]
        scores = np.take_along_axis(similarities, nodes, axis=1)
        return float(
            np.mean(
                (nodes != NO_NODE) & (scores >= kth_score - 1e-6 * np.abs(kth_score))
            )
        )

    def sufficient_beam(
        self, probes: np.ndarray, k: int, beam_width: int, target_recall: float
    ) -> int:
        """Double the beam width, up to ``MAX_DOUBLINGS`` times, to meet ``target_recall``."""
        for _ in range(MAX_DOUBLINGS):
            if (
                beam_width >= len(self.vectors)
                or self.recall(probes, k, beam_width) >= target_recall
            ):
                break
            beam_width *= 2
        return beam_width

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            width = beam_width if len(layer_nodes) else EXPANSIONS_PER_STEP
            nearest = self._search_layer(layer, self.vectors[nodes], nearest, width)
            if len(layer_nodes):
                # Nodes in this batch are not reachable in the graph yet, so compare them directly.
                similarities = self.vectors[layer_nodes] @ self.vectors[layer_nodes].T
                batch_neighbours = layer_nodes[
                    np.argsort(-similarities, axis=1)[:, : layer.shape[1] // 2]
                ]
                candidates = np.hstack([nearest[: len(layer_nodes)], batch_neighbours])
                self._relink(layer, layer_nodes, candidates, layer.shape[1] // 2)
                self._link_back(layer, layer_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search until every node in each query's beam has been expanded."""
        stride = len(layer) + 1
        visited = np.zeros((len(queries), stride), bool)
        visited[:, NO_NODE] = True
        visited = visited.ravel()
        beams = np.full((len(queries), beam_width), _EMPTY_KEY)
        active = np.arange(len(queries))
        frontier = [entry_points]
        while len(active):
            unvisited = []
            for nodes in frontier:
                flat_indices = active[:, None] * stride + nodes
                unvisited.append(np.where(visited.take(flat_indices), NO_NODE, nodes))
                visited[flat_indices] = True
            keys = self._keys(queries[active], np.hstack(unvisited))
            merged = np.sort(np.hstack([beams[active], keys]), axis=1)[:, :beam_width]
            is_unexpanded = merged & 1 == 0
            rows = np.arange(len(active))
            frontier = []
            still_active = is_unexpanded.any(axis=1)
            for _ in range(EXPANSIONS_PER_STEP):
                best = is_unexpanded.argmax(axis=1)
                neighbours = layer.take(_decode_node_ids(merged[rows, best]), axis=0)
                frontier.append(neighbours[still_active])
                is_unexpanded[rows, best] = False
                merged[rows, best] |= 1
            beams[active] = merged
            active = active[still_active]
        return _decode_node_ids(beams)

    def _keys(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack the score, node id and an 'expanded' bit into keys that sort nearest first."""
        positions = np.flatnonzero(nodes != NO_NODE)
        node_ids = nodes.ravel().take(positions)
        query_indices = positions // nodes.shape[1]
        scores = np.empty(len(positions), np.float32)
        chunk_size = max(1, GATHER_VALUES // self.vectors.shape[1])
        for start in range(0, len(positions), chunk_size):
            chunk = slice(start, start + chunk_size)
            pairs = self.vectors.take(node_ids[chunk], axis=0), queries.take(
                query_indices[chunk], axis=0
            )
            np.einsum("ij,ij->i", *pairs, out=scores[chunk])
        bits = (-scores).view(np.int32).astype(np.int64)
        keys = np.full(nodes.size, _EMPTY_KEY)
        keys[positions] = (bits ^ bits >> 31 & 0x7FFFFFFF) << 32 | node_ids << 1
        return keys.reshape(nodes.shape)

    def _relink(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> None:
        """Replace each node's neighbours using the HNSW neighbour selection heuristic.

        A candidate is preferred if it is closer to the node than to any higher-ranked candidate
        already selected, which preserves links out of dense clusters. Any remaining slots are
        filled with the nearest pruned candidates.
        """
        sorted_ids = np.sort(candidates, axis=1)
        is_redundant = (np.diff(sorted_ids, axis=1, prepend=NO_NODE) == 0) | (
            sorted_ids == nodes[:, None]
        )
        keys = self._keys(
            self.vectors[nodes], np.where(is_redundant, NO_NODE, sorted_ids)
        )
        candidates = _decode_node_ids(np.sort(keys, axis=1))
        vectors = self.vectors.take(candidates, axis=0)
        similarity_to_node = (vectors @ self.vectors[nodes][:, :, None]).transpose(
            0, 2, 1
        )
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > similarity_to_node
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, i, remaining] & ~is_pruned[:, i, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :n_links]
        layer[nodes] = NO_NODE
        layer[nodes, : order.shape[1]] = np.take_along_axis(candidates, order, axis=1)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse links to new nodes, pruning overflowing neighbour lists to leave headroom."""
        sources, positions = np.nonzero(layer[nodes] != NO_NODE)
        targets = layer[nodes[sources], positions]
        max_degree = layer.shape[1]
        by_target = np.argsort(targets, kind="stable")
        sources = nodes[sources[by_target]]
        targets, starts, counts = np.unique(
            targets[by_target], True, return_counts=True
        )
        n_links = np.count_nonzero(layer[targets] != NO_NODE, axis=1)
        fits = n_links + counts <= max_degree
        free_slots = ranges(targets[fits] * max_degree + n_links[fits], counts[fits])
        layer.put(free_slots, sources[ranges(starts[fits], counts[fits])])

        padded_sizes = np.where(fits, 0, 1 << np.frexp(counts - 1)[1])
        for size in np.unique(padded_sizes[~fits]):
            bucket = np.flatnonzero(padded_sizes == size)
            slots = np.arange(size)
            for rows in np.array_split(bucket, -(-len(bucket) // BATCH_ROWS)):
                new_neighbours = sources.take(starts[rows, None] + slots, mode="clip")
                new_neighbours[slots >= counts[rows, None]] = NO_NODE
                candidates = np.hstack([layer[targets[rows]], new_neighbours])
                self._relink(
                    layer, targets[rows], candidates, max_degree - max_degree // 8
                )


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _EMPTY_KEY, NO_NODE, (keys & 0xFFFFFFFF) >> 1)
