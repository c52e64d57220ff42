"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and searches are vectorized over whole batches. The vectors must have unit length and be
in random order, so each layer can simply hold a prefix of the one below it. Each row of a layer is
a node's adjacency list, with unused slots padded by the node's own ID.
"""

from dataclasses import dataclass

import numpy as np

# A beam entry is a packed integer that sorts by distance: distance, node ID, and a flag bit that is
# set once the node has been expanded.
_EMPTY_ENTRY = 0x7F000000_00000001
_MAX_WORKING_CELLS = 2**22


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph. Per layer, a node starts with `degree` links and can hold twice that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.tile(np.arange(size, dtype=np.int32)[:, None], 2 * degree)
            for size in layer_sizes
        ]
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            top_level = sum(size > start for size in layer_sizes) - 1
            end = min(
                start + start // 4 + 1,
                start + graph._batch_rows(beam),
                layer_sizes[top_level],
            )
            graph._insert(np.arange(start, end), top_level, degree, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `beam` nearest nodes per query and their cosine similarities, best first.

        Unused slots have a similarity below -1.
        """
        batch_size = self._batch_rows(beam)
        results = [np.empty((0, beam), np.int64)]
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            results.append(
                self._search_layer(batch, self._descend(batch, 0), self.layers[0], beam)
            )
        entries = np.concatenate(results)
        return _nodes(entries), 1 - (entries >> 32).astype(np.int32).view(np.float32)

    def _batch_rows(self, beam: int) -> int:
        cells_per_row = max(
            beam,
            self.layers[0].shape[1] * self.vectors.shape[1],
            len(self.vectors) // 8,
        )
        return min(1024, max(1, _MAX_WORKING_CELLS // cells_per_row))

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        distances = np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64)
        return distances << 32 | nodes << 1

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find entry points by searching greedily from node 0 through the layers above `level`."""
        entries = self._entries(queries, np.zeros((len(queries), 1), np.int32))
        for layer in self.layers[:level:-1]:
            entries = self._search_layer(queries, entries, layer, beam=1)
        return entries

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search, expanding each query's nearest unexpanded node until none remain."""
        entries = np.full((len(queries), beam), _EMPTY_ENTRY)
        entries[:, 0] = entry_points[:, 0] & ~1
        active = np.arange(len(queries))
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[active * len(layer) + _nodes(entries[:, 0])] = True
        while len(active):
            beams = entries[active]
            rows = np.arange(len(active))
            nearest = (beams & 1).argmin(axis=1)
            beams[rows, nearest] |= 1
            neighbours = layer[_nodes(beams[rows, nearest])]
            flat_indices = active[:, None] * len(layer) + neighbours
            new_entries = np.where(
                visited[flat_indices],
                _EMPTY_ENTRY,
                self._entries(queries[active], neighbours),
            )
            visited[flat_indices] = True
            entries[active] = beams = np.sort(np.hstack([beams, new_entries]), axis=1)[
                :, :beam
            ]
            active = active[~(beams & 1).all(axis=1)]
        return entries

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        queries = self.vectors[nodes]
        # Nodes in the same batch are not reachable through the graph yet, so compare them directly.
        batch_neighbours = nodes[np.argsort(-queries @ queries.T, axis=1)[:, :degree]]
        entries = self._descend(queries, top_level)
        for layer in self.layers[top_level::-1]:
            entries = self._search_layer(queries, entries, layer, beam)
            candidates = np.hstack([_nodes(entries), batch_neighbours])
            layer[nodes, :degree] = self._diverse(nodes, candidates, degree)
            self._link_back(
                layer, np.repeat(nodes, degree), layer[nodes, :degree].ravel()
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges by reselecting each target's neighbours with its sources included."""
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        round_ids, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), 8
        )
        for in_round in (
            round_ids == round_id for round_id in range(round_ids.max() + 1)
        ):
            nodes, rows = np.unique(targets[in_round], return_inverse=True)
            candidates = np.tile(nodes[:, None], 8)
            candidates[rows, slots[in_round]] = sources[in_round]
            layer[nodes] = self._diverse(
                nodes, np.hstack([layer[nodes], candidates]), layer.shape[1]
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.

        This preserves edges out of dense clusters. The nearest pruned candidates fill the rest.
        """
        batch_size = max(
            1, _MAX_WORKING_CELLS // (candidates.shape[1] * self.vectors.shape[1])
        )
        selected = []
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ):
            node_ids = nodes[batch, None]
            entries = np.sort(
                self._entries(self.vectors[nodes[batch]], candidates[batch]), axis=1
            )
            candidate_ids = _nodes(entries)
            is_invalid = (candidate_ids == node_ids) | (
                np.diff(candidate_ids, axis=1, prepend=-1) == 0
            )
            vectors = self.vectors.take(candidate_ids, axis=0)
            node_similarities = 1 - (entries >> 32).astype(np.int32).view(np.float32)
            dominates = (
                vectors @ vectors.transpose(0, 2, 1) >= node_similarities[:, None, :]
            )
            is_pruned = is_invalid.copy()
            for column in range(candidate_ids.shape[1] - 1):
                is_dominated = dominates[:, column, column + 1 :]
                is_pruned[:, column + 1 :] |= is_dominated & ~is_pruned[:, column, None]
            top_indices = np.argsort(
                is_pruned.view("u1") + is_invalid, axis=1, kind="stable"
            )[:, :num_neighbours]
            selected.append(
                np.take_along_axis(
                    np.where(is_invalid, node_ids, candidate_ids), top_indices, axis=1
                )
            )
        return np.concatenate(selected)


def _nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
