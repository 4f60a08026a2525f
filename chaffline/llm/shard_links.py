"""Per-task embedding deduplication: find verified similarity edges between two HNSW shards."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chaffline.llm.components import reduce_to_star_edges
from chaffline.llm.hnsw import NO_NEIGHBOUR, HnswGraph
from chaffline.operators.matrices import to_matrix

QUERY_BATCH_SIZE = 256

GRAPH_SCHEMA = "place int, leader int, links array<int>"
EDGES_SCHEMA = (
    "node bigint, parent bigint, n_links bigint, beam int, audit_recall double"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """``min_cosine`` is the similarity threshold for an edge. Other fields control search effort.

    Before a shard is searched, ``audit_queries`` sampled queries and as many synthetic ones are
    evaluated by brute force. The beam width is doubled until their recall reaches ``min_recall``.
    """

    min_cosine: float = 0.98
    shard_vectors: int = 12_000
    degree: int = 32
    build_beam: int = 32
    first_beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.99

    def cosine_of(self, n_hops: int) -> float:
        """Return the minimum cosine similarity between the ends of a path of ``n_hops`` edges."""
        return math.cos(min(math.pi, n_hops * math.acos(self.min_cosine)))


@dataclass(frozen=True)
class VectorShard:
    """Distinct float64 unit vectors with their ids, duplicate counts and HNSW graph."""

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    graph: HnswGraph

    @classmethod
    def load(cls, rows: pa.Table, degree: int) -> VectorShard:
        """Load a shard from the output rows of :func:`build_shard_graph`, in any order."""
        rows = rows.sort_by("place")
        links = rows["links"].combine_chunks()
        neighbours = links.flatten().to_numpy().reshape(-1, degree)
        layer_counts = links.value_lengths().to_numpy() // degree
        base_offsets = layer_counts.cumsum() - layer_counts
        layers = [
            neighbours[base_offsets[layer_counts > level] + level]
            for level in range(layer_counts[0])
        ]
        unit_vectors = _l2_normalize(rows["embedding"])
        graph = HnswGraph(
            unit_vectors.astype(np.float32), rows["leader"].to_numpy(), layers
        )
        return cls(
            rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_vectors, graph
        )

    def linked(
        self, queries: np.ndarray, beam_width: int, config: GraphSearchConfig
    ) -> np.ndarray:
        """Return a query-by-vector mask of the graph search candidates that meet ``min_cosine``."""
        if beam_width >= len(self.units):
            return queries @ self.units.T >= config.min_cosine
        neighbours = self.graph.search(queries, beam_width)
        # Cluster members are within two hops of their leader, so only the clusters whose leader is
        # within three hops of the query can contain a match.
        cosines = np.einsum("qnd,qd->qn", self.units[neighbours], queries)
        nearby_leaders = neighbours[
            (neighbours != NO_NEIGHBOUR) & (cosines >= config.cosine_of(3) - 1e-3)
        ]
        candidates = np.flatnonzero(np.isin(self.graph.leaders, nearby_leaders))
        matches = np.zeros((len(queries), len(self.units)), bool)
        matches[:, candidates] = queries @ self.units[candidates].T >= config.min_cosine
        return matches

    def audited_beam(
        self, queries: np.ndarray, config: GraphSearchConfig
    ) -> tuple[int, float]:
        """Return the first beam width that meets ``min_recall`` for the queries, and its recall."""
        rng = np.random.default_rng(len(queries))
        sampled = rng.permutation(queries)[: config.audit_queries]
        # Real matches may be too rare to measure recall, so add synthetic queries that fall just
        # inside the threshold.
        base_vectors = rng.permutation(self.units)[: config.audit_queries]
        orthogonal = rng.normal(size=base_vectors.shape)
        orthogonal -= base_vectors * (orthogonal * base_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        angle = 0.99 * math.acos(config.min_cosine)
        synthetic = math.cos(angle) * base_vectors + math.sin(angle) * orthogonal

        def measure_recall(probes: np.ndarray, beam_width: int) -> float:
            n_true = (probes @ self.units.T >= config.min_cosine).sum(axis=1)
            n_found = self.linked(probes, beam_width, config).sum(axis=1)
            return (
                float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
                if n_true.any()
                else 1.0
            )

        beam_width = config.first_beam
        while beam_width < len(self.units):
            if (
                recall := min(
                    measure_recall(sampled, beam_width),
                    measure_recall(synthetic, beam_width),
                )
            ) >= config.min_recall:
                return beam_width, recall
            beam_width *= 2
        return beam_width, 1.0


def build_shard_graph(config: GraphSearchConfig, rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and add each row's index, leader and neighbours in all layers."""
    rows = rows.sort_by("draw")
    unit_vectors = _l2_normalize(rows["embedding"])
    graph = HnswGraph.build(
        unit_vectors, config.degree, config.build_beam, config.cosine_of(2)
    )
    node_indices = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    neighbours = np.concatenate(graph.layers)[np.argsort(node_indices, kind="stable")]
    offsets = np.r_[0, np.bincount(node_indices).cumsum()] * config.degree
    links = pa.ListArray.from_arrays(offsets.astype(np.int32), neighbours.ravel())
    graph_columns = {
        "place": np.arange(len(rows), dtype=np.int32),
        "leader": graph.leaders,
        "links": links,
    }
    return pa.table({**dict(zip(rows.column_names, rows.columns)), **graph_columns})


def find_shard_edges(config: GraphSearchConfig, rows: pa.Table) -> pa.Table:
    """Search the two shards in ``rows`` against each other, or a single shard against itself.

    An edge found in either direction counts. Each matched vector gets one row with its edge count
    and its parent in a spanning forest.
    """
    shard_ids = rows["shard"].to_numpy()
    shards = [
        VectorShard.load(rows.filter(shard_ids == n), config.degree)
        for n in np.unique(shard_ids)
    ]
    left, right = shards[0], shards[-1]
    audits, packed_matches = [], []
    for query_shard, index_shard in zip(shards, shards[::-1]):
        audits.append(audit := index_shard.audited_beam(query_shard.units, config))
        query_batches = (query_shard.units[block] for block in _blocks(query_shard))
        matches = (
            index_shard.linked(queries, audit[0], config) for queries in query_batches
        )
        packed_matches.append(
            np.vstack([np.packbits(block, axis=1) for block in matches])
        )

    nodes = np.concatenate([shard.nodes for shard in shards])
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    right_offset = len(nodes) - len(right.nodes)
    for block in _blocks(left):
        matches = _symmetrize_flags(packed_matches[0], packed_matches[-1], block)
        left_indices = np.arange(block.start, block.start + len(matches))
        if left is right:
            matches[left_indices - block.start, left_indices] = False
        right_indices = np.flatnonzero(matches.any(axis=0))
        matches = matches[:, right_indices]
        n_links[left_indices] += matches @ right.copies[right_indices]
        if left is not right:
            n_links[right_offset + right_indices] += left.copies[block] @ matches
        roots = _merge_components(
            roots, left_indices, right_offset + right_indices, matches
        )

    beam_widths, recalls = zip(*audits)
    columns = {"node": nodes, "parent": nodes[roots], "n_links": n_links}
    columns["beam"] = np.full(len(nodes), max(beam_widths), np.int32)
    columns["audit_recall"] = np.full(len(nodes), min(recalls))
    return pa.table(columns).filter((n_links > 0) | (left is right))


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Merge components connected by ``matches``, using one edge per vector per round, not all."""
    while (cross_edges := matches & (roots[left, None] != roots[right])).any():
        rows = np.flatnonzero(cross_edges.any(axis=1))
        columns = np.flatnonzero(cross_edges.any(axis=0))
        src = left[np.r_[rows, cross_edges.argmax(axis=0)[columns]]]
        dst = right[np.r_[cross_edges.argmax(axis=1)[rows], columns]]
        old_roots, new_roots = reduce_to_star_edges(roots[src], roots[dst])
        roots[old_roots] = new_roots
        roots = roots[roots]
    return roots


def _symmetrize_flags(
    forward: np.ndarray, reverse: np.ndarray, block: slice
) -> np.ndarray:
    """Return the ``block`` rows of ``forward | reverse.T``, given two bit-packed match matrices."""
    matches = np.unpackbits(forward[block], axis=1, count=len(reverse)).view(bool)
    columns = reverse[:, block.start // 8 : block.stop // 8]
    matched_queries = np.flatnonzero(columns.any(axis=1))
    matches[:, matched_queries] |= (
        np.unpackbits(columns[matched_queries], axis=1, count=len(matches)).view(bool).T
    )
    return matches


def _blocks(shard: VectorShard) -> Iterator[slice]:
    starts = range(0, len(shard.nodes), QUERY_BATCH_SIZE)
    return (slice(start, start + QUERY_BATCH_SIZE) for start in starts)


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors, len(vectors[0])).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
