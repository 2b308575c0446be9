"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) over unit vectors.

Searches and inserts are batched so that all work is vectorized. Each candidate is packed into a 64-bit key holding,
from high to low bits, its distance, node index and an expanded flag. Sorting the keys therefore sorts a beam by
distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS_PER_INSERT = 16
MAX_DEGREE = 2 * LINKS_PER_INSERT

_EF_CONSTRUCTION = 48
_BATCH_SIZE = 256
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index of single-precision unit ``vectors``, with adjacency arrays in ``layers`` (top layer first).

    The vectors must be in random order, because each layer holds the first sixteenth of the nodes in the layer below.
    A layer has one row of ``MAX_DEGREE`` neighbours per node, with unused slots padded with the node's own index.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Build an index over one or more vectors. Each layer is initialized with the links of the layer above."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 1:
            layer_sizes.insert(0, -(-layer_sizes[0] // LINKS_PER_INSERT))
        graph = cls(vectors, [np.zeros((1, MAX_DEGREE), np.int32)])
        for size in layer_sizes[1:]:
            n_inserted = len(graph.layers[-1])
            self_loops = np.arange(n_inserted, size, dtype=np.int32)[:, None].repeat(
                MAX_DEGREE, axis=1
            )
            graph.layers.append(np.vstack([graph.layers[-1], self_loops]))
            while n_inserted < size:
                batch = np.arange(
                    n_inserted, min(size, n_inserted + _BATCH_SIZE, 2 * n_inserted)
                )
                graph._insert(batch)
                n_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of matches at or above ``min_cosine``, up to ``beam`` per query."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(queries), _BATCH_SIZE):
            keys = self._descend(queries[start : start + _BATCH_SIZE], beam)
            is_match = (keys != _EMPTY_KEY) & (_unpack_cosines(keys) >= min_cosine)
            matches.append(
                (start + is_match.nonzero()[0], _unpack_nodes(keys[is_match]))
            )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _descend(self, queries: np.ndarray, beam: int) -> np.ndarray:
        keys = self._keys(queries, np.zeros((len(queries), 1), np.int32))
        for links in self.layers[:-1]:
            keys = self._search_layer(links, queries, keys, 1)
        return self._search_layer(self.layers[-1], queries, keys, beam)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's nearest unexpanded candidate until none remain."""
        results = np.full((len(queries), beam), _EMPTY_KEY)
        results[:, :1] = entry_points & ~1
        visited = np.zeros(len(queries) * len(links), bool)
        active = np.arange(len(queries))
        beams = results.copy()
        visited[active * len(links) + _unpack_nodes(entry_points[:, 0])] = True
        while len(active):
            rows = np.arange(len(active))
            slots = (beams & 1).argmin(axis=1)
            nearest = beams[rows, slots]
            beams[rows, slots] |= 1
            if (done := (nearest & 1).astype(bool)).any():
                results[active[done]] = beams[done]
                active = active[~done]
                beams = beams[~done]
                nearest = nearest[~done]
                queries = queries[~done]
            neighbours = links[_unpack_nodes(nearest)]
            flat_indices = neighbours + active[:, None] * len(links)
            new_keys = np.where(
                visited[flat_indices], _EMPTY_KEY, self._keys(queries, neighbours)
            )
            visited[flat_indices] = True
            beams = np.sort(np.hstack([beams, new_keys]), axis=1)[:, :beam]
        return results

    def _insert(self, batch: np.ndarray) -> None:
        """Insert nodes into the bottom layer. Searches can't reach them yet, so they are also compared pairwise."""
        links = self.layers[-1]
        vectors = self.vectors[batch]
        pairwise_keys = _pack_keys(vectors @ vectors.T, batch)
        np.fill_diagonal(pairwise_keys, _EMPTY_KEY)
        candidates = np.sort(
            np.hstack([self._descend(vectors, _EF_CONSTRUCTION), pairwise_keys]), axis=1
        )[:, :_EF_CONSTRUCTION]
        selected = self._diverse(candidates, LINKS_PER_INSERT)
        links[batch, :LINKS_PER_INSERT] = np.where(
            selected == _EMPTY_KEY, batch[:, None], _unpack_nodes(selected)
        )

        rows, slots = (selected != _EMPTY_KEY).nonzero()
        sources, keys = batch[rows], selected[rows, slots]
        is_new = (links[_unpack_nodes(keys)] != sources[:, None]).all(axis=1)
        self._link_back(
            _unpack_nodes(keys[is_new]),
            _pack_keys(_unpack_cosines(keys[is_new]), sources[is_new]),
        )

    def _link_back(self, targets: np.ndarray, candidates: np.ndarray) -> None:
        """Add reverse links, pruning neighbour lists that exceed ``MAX_DEGREE`` with the diversity heuristic."""
        links = self.layers[-1]
        order = np.lexsort((candidates, targets))
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - group_starts[rows]
        within_limit = ranks < LINKS_PER_INSERT
        keys = np.full((len(nodes), MAX_DEGREE + LINKS_PER_INSERT), _EMPTY_KEY)
        keys[rows[within_limit], MAX_DEGREE + ranks[within_limit]] = candidates[order][
            within_limit
        ]
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = nodes[start : start + _BATCH_SIZE, None]
            batch_keys = keys[start : start + _BATCH_SIZE]
            neighbours = links[batch[:, 0]]
            batch_keys[:, :MAX_DEGREE] = np.where(
                neighbours == batch,
                _EMPTY_KEY,
                self._keys(self.vectors[batch[:, 0]], neighbours),
            )
            batch_keys.sort(axis=1)
            needs_pruning = batch_keys[:, MAX_DEGREE] != _EMPTY_KEY
            batch_keys[needs_pruning, :MAX_DEGREE] = self._diverse(
                batch_keys[needs_pruning], MAX_DEGREE
            )
            links[batch[:, 0]] = np.where(
                batch_keys[:, :MAX_DEGREE] == _EMPTY_KEY,
                batch,
                _unpack_nodes(batch_keys[:, :MAX_DEGREE]),
            )

    def _diverse(self, candidates: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Select neighbours from sorted candidates, skipping any closer to a selected neighbour than to the node."""
        eligible = candidates != _EMPTY_KEY
        cosines = _unpack_cosines(candidates)
        vectors = self.vectors[np.where(eligible, _unpack_nodes(candidates), 0)]
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(candidates))
        selected = np.full((len(candidates), max_neighbours), _EMPTY_KEY)
        for slot in range(max_neighbours):
            nearest = eligible.argmax(axis=1)
            selected[:, slot] = np.where(
                eligible[rows, nearest], candidates[rows, nearest], _EMPTY_KEY
            )
            eligible &= pairwise_cosines[rows, nearest] <= cosines
            eligible[rows, nearest] = False
        return selected

    def _keys(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_keys(
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], nodes
        )


def _pack_keys(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack candidates into sortable keys. The distance 2 - cosine is positive, so its bits sort in numeric order."""
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1


def _unpack_cosines(keys: np.ndarray) -> np.ndarray:
    return 2 - (keys >> 32).astype(np.int32).view(np.float32)
