"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

This follows Malkov and Yashunin (2018), with two changes. Inserts and searches are batched, so that
each step is one vectorised operation. And a near-duplicate of an existing node is assigned to that
node's cluster instead of being added to the graph: a large group of near-duplicates would otherwise
fill every beam that reaches it and trap the search in a local optimum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NEIGHBOUR = -1
EXPANSIONS_PER_STEP = 2
INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``layers[h][v]`` lists vector ``v``'s neighbours at level ``h``, padded with -1.

    The vectors must be in random order, since each layer holds a prefix of the layer below it.
    ``leaders[v]`` is the node that represents ``v``'s near-duplicate cluster; a graph node
    represents itself.
    """

    vectors: np.ndarray
    leaders: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, bunch_cosine: float
    ) -> HnswGraph:
        """Build a graph over the vectors, with at most ``degree`` neighbours per node and layer."""
        sizes = _layer_sizes(len(vectors), degree)
        layers = [np.full((size, degree), NO_NEIGHBOUR, np.int32) for size in sizes]
        graph = cls(
            vectors.astype(np.float32), np.arange(len(vectors), dtype=np.int32), layers
        )
        for start in range(0, len(vectors), INSERT_BATCH_SIZE):
            stop = min(start + INSERT_BATCH_SIZE, len(vectors))
            graph._insert(np.arange(start, stop), beam, bunch_cosine)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours for each query."""
        return self._descend(queries.astype(np.float32), beam, max(1, beam // 8))[0]

    def _descend(
        self, queries: np.ndarray, beam: int, upper_beam: int
    ) -> list[np.ndarray]:
        """Search top-down, seeding each layer from the one above. Return the final beams by level."""
        nearest = np.zeros((len(queries), 1), np.int32)
        beams = []
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                level, queries, nearest, upper_beam if level else beam
            )
            beams.append(nearest)
        return beams[::-1]

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> np.ndarray:
        links = self.layers[level]
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, width - entry_points.shape[1])),
            constant_values=NO_NEIGHBOUR,
        )
        cosines = self._cosines(queries, nodes)
        is_open = nodes != NO_NEIGHBOUR
        # The extra last column marks NO_NEIGHBOUR (-1) as visited, so padding is always skipped.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[np.arange(len(queries))[:, None], nodes] = visited[:, NO_NEIGHBOUR] = (
            True
        )
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            discovered = []
            for _ in range(EXPANSIONS_PER_STEP):
                best = np.where(is_open[rows], cosines[rows], -np.inf).argmax(axis=1)
                neighbours = np.where(
                    is_open[rows, best, None], links[nodes[rows, best]], NO_NEIGHBOUR
                )
                discovered.append(
                    np.where(
                        visited[rows[:, None], neighbours], NO_NEIGHBOUR, neighbours
                    )
                )
                is_open[rows, best], visited[rows[:, None], neighbours] = False, True
            candidates = np.hstack(discovered)
            merged = np.hstack(
                (cosines[rows], self._cosines(queries[rows], candidates))
            )
            top_k = (
                np.arange(len(rows))[:, None],
                np.argpartition(-merged, width - 1)[:, :width],
            )
            is_open[rows] = np.hstack((is_open[rows], candidates != NO_NEIGHBOUR))[
                top_k
            ]
            nodes[rows], cosines[rows] = (
                np.hstack((nodes[rows], candidates))[top_k],
                merged[top_k],
            )
        return nodes

    def _insert(self, new_ids: np.ndarray, beam: int, bunch_cosine: float) -> None:
        vectors = self.vectors[new_ids]
        empty_beams = [np.full((len(new_ids), 1), NO_NEIGHBOUR)] * len(self.layers)
        nearest = (
            self._descend(vectors, beam, max(1, beam // 2))
            if new_ids[0]
            else empty_beams
        )

        graph_cosines = self._cosines(vectors, nearest[0])
        batch_cosines = vectors @ vectors.T
        is_duplicate = graph_cosines.max(axis=1) >= bunch_cosine
        self.leaders[new_ids[is_duplicate]] = nearest[0][
            is_duplicate, graph_cosines[is_duplicate].argmax(axis=1)
        ]
        later_duplicates = np.triu(batch_cosines >= bunch_cosine, 1)
        for row in np.flatnonzero(later_duplicates.any(axis=1)):
            if not is_duplicate[row]:
                self.leaders[new_ids[later_duplicates[row] & ~is_duplicate]] = new_ids[
                    row
                ]
                is_duplicate |= later_duplicates[row]

        # The search cannot find vectors from the same batch, so add them as candidates too.
        np.fill_diagonal(batch_cosines, -np.inf)
        for links, beams in zip(self.layers, nearest):
            if len(rows := np.flatnonzero(~is_duplicate & (new_ids < len(links)))):
                n_peers = min(len(rows) - 1, links.shape[1] // 2)
                peers = new_ids[rows][
                    np.argsort(-batch_cosines[np.ix_(rows, rows)])[:, :n_peers]
                ]
                self._connect(links, new_ids[rows], np.hstack((beams[rows], peers)))

    def _connect(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link new nodes bidirectionally, pruning overfull neighbour lists to a diverse subset."""
        degree = links.shape[1]
        selected = self._diverse(nodes, candidates, degree // 2)
        links[nodes, : selected.shape[1]] = selected
        sources, targets = np.broadcast_arrays(nodes[:, None], selected)
        needs_backlink = (targets != NO_NEIGHBOUR) & (
            links[targets] != sources[..., None]
        ).all(axis=2)
        order = np.argsort(targets[needs_backlink], kind="stable")
        sources = sources[needs_backlink][order]
        targets = targets[needs_backlink][order]
        linked, first, row = np.unique(targets, return_index=True, return_inverse=True)
        slot = np.arange(len(targets)) - first[row]

        merged = np.full(
            (len(linked), degree + slot.max(initial=0) + 1), NO_NEIGHBOUR, np.int32
        )
        merged[:, :degree], merged[row, degree + slot] = links[linked], sources
        merged = -np.sort(-merged)
        links[linked] = merged[:, :degree]
        if (is_overfull := merged[:, degree] != NO_NEIGHBOUR).any():
            links[linked[is_overfull]] = self._diverse(
                linked[is_overfull], merged[is_overfull], degree
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
        """Select up to ``n`` neighbours per node with the HNSW diversity heuristic.

        Candidates are taken nearest first. Those closer to an already selected neighbour than to
        the node are pruned, and only used to fill any remaining slots.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        rows = np.c_[: len(nodes)]
        nearest_first = rows, np.argsort(-cosines)
        candidates = candidates[nearest_first]
        cosines = cosines[nearest_first]
        points = self.vectors[candidates]
        occludes = points @ points.transpose(0, 2, 1).copy() > cosines[:, None, :]
        pruned = candidates == NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return candidates[rows, np.argsort(pruned, kind="stable")[:, :n]]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.einsum("qnd,qd->qn", self.vectors.take(nodes, axis=0), queries)
        return np.where(nodes == NO_NEIGHBOUR, -np.inf, cosines)


def _layer_sizes(n_vectors: int, degree: int) -> list[int]:
    """Return the number of vectors in each layer, from the bottom up."""
    sizes = [n_vectors]
    shrink_factor = max(2, degree // 2)
    while sizes[-1] > shrink_factor:
        sizes.append(-(-sizes[-1] // shrink_factor))
    return sizes
