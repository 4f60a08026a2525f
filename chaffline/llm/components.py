"""Distributed connected components over an edge table, without collecting the edges.

Implements the alternating star algorithm of Kiveris et al. (2014). The small-star step runs a full
union-find over each partition's edges, so graphs with fewer partitions converge in fewer rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.operators.joins import skew_aware_join
from chaffline.workspace import checkpoint

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


def with_component_id(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node`` and is read twice. ``edges`` connects ``node`` to ``parent``.
    """
    components = find_connected_components(edges, edges_per_task)
    min_ids = checkpoint(
        nodes.join(components, "node")
        .groupBy("parent")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = nodes.join(
        skew_aware_join(components, min_ids, "parent").drop("parent"), "node", "left"
    )
    return labelled.withColumn("component_id", F.least("first_id", "component_id"))


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per connected ``node``, with its component's minimum node as ``parent``."""
    edges = checkpoint(
        edges.where(F.col("node") != F.col("parent"))
        .select(F.greatest("node", "parent"), F.least("node", "parent"))
        .toDF("node", "parent")
    )
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        # Partition by the larger endpoint so that a huge star's edges spread across all tasks.
        edges = checkpoint(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        unconverged = checkpoint(_find_unconverged_nodes(edges))
        if unconverged.count() == 0:
            roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
            return edges.union(roots)
        edges = skew_aware_join(edges, unconverged, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that connects each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


class SpanningForest:
    """Accumulates edges within a task, periodically compacting them to a spanning forest."""

    SPARE_LINKS = 500_000

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._n_added = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between ``left[i]`` and ``right[i]`` for each index."""
        self._links.append(np.stack((left, right)))
        self._n_added += len(left)
        if self._n_added > self.SPARE_LINKS:
            self._links, self._n_added = [np.stack(self.stars())], 0

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply :func:`reduce_to_star_edges` to all edges added so far."""
        return reduce_to_star_edges(*np.concatenate(self._links, axis=1))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        forest.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
    yield pa.record_batch(list(forest.stars()), ["node", "parent"])


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, with their minimum parent."""
    as_child = F.struct(F.col("node").alias("parent"), F.col("parent").alias("above"))
    as_parent = F.struct("parent", F.lit(None).cast("bigint").alias("above"))
    return (
        edges.select(F.inline(F.array(as_child, as_parent)))
        .groupBy("parent")
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("degree"))
        .where(F.col("grandparent").isNotNull() & (F.col("degree") > 1))
        .drop("degree")
    )
