"""Exact and approximate nearest-neighbour search over word vectors by cosine similarity.

Similarities are computed with one matrix product per tile, and each task emits only its top
matches, so the full set of pairs is never materialised. Both tile dimensions are bounded, which
bounds the work per task even when most words are similar.

The exact search makes one pass over all tiles. The approximate search clusters ``n`` words into
about ``sqrt(n)`` cells and probes only each word's nearest cells, with the number of probes
calibrated on a sample. Its cost grows as ``n * sqrt(n)``, so the fraction of pairs compared falls
as the vocabulary grows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chaffline.functions.labels import SEED
from chaffline.functions.literals import array_literal
from chaffline.operators.matrices import to_list_array, to_matrix
from chaffline.operators.ranking import top_n_rows_per_group
from chaffline.workspace import checkpoint

TRAINING_WORDS_PER_CELL = 64
TILE_WORDS = 2048
CALIBRATION_WORDS = 500
DISTANCES_AT_ONCE = 1 << 22

# Similarities are rounded to this many decimals before ranking; ties are broken by neighbour word.
DECIMALS = 9


def nearest_words(vectors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per non-zero vector as ``word, position, neighbour, cosine``."""
    words = _filter_non_zero_vectors(vectors).withColumn("cell", F.lit(0))
    strip_counts = _count_strips_per_cell(words, 1)
    matches = _matches(
        words.withColumn("depth", F.lit(0)), strip_counts, words, strip_counts, k
    )
    return _top_k_neighbours(matches, k).drop("depth")


def approx_nearest_words(vectors: DataFrame, k: int, recall: float) -> DataFrame:
    """Approximate :func:`nearest_words`, targeting the given ``recall``."""
    words = _filter_non_zero_vectors(vectors)
    n_words = words.count()
    centroids = vectors.sparkSession.sparkContext.broadcast(
        _compute_centroids(words, n_words)
    )
    n_cells = len(centroids.value)
    members = checkpoint(words.withColumn("cell", _nearest_cells(centroids, 1)[0]))
    member_strips = _count_strips_per_cell(members, n_cells)

    def search(queries: DataFrame, n_probes: int) -> DataFrame:
        probed_cells = F.posexplode(_nearest_cells(centroids, n_probes)).alias(
            "depth", "cell"
        )
        probes = queries.select("word", "vector", probed_cells)
        return _top_k_neighbours(
            _matches(
                probes,
                _count_strips_per_cell(probes, n_cells),
                members,
                member_strips,
                k,
            ),
            k,
        )

    # Search all cells for a small sample, nearest first, to find the probe depth the recall needs.
    sample = members.sample(CALIBRATION_WORDS / max(n_words, CALIBRATION_WORDS), SEED)
    ((probe_depth,),) = (
        search(sample, n_cells).agg(F.percentile("depth", recall)).collect()
    )
    return search(members, math.ceil(probe_depth or 0) + 1).drop("depth")


def _filter_non_zero_vectors(vectors: DataFrame) -> DataFrame:
    words = vectors.select("word", "vector")
    return words.where((F.array_min("vector") != 0) | (F.array_max("vector") != 0))


def _compute_centroids(words: DataFrame, n_words: int) -> np.ndarray:
    """Compute at most ``sqrt(n)`` centroids: about 50 MB for a billion 200-dimensional vectors."""
    n_cells = math.isqrt(n_words)
    if n_cells < 2:
        return np.array([row.vector for row in words.take(1)] or [[1.0]])
    # Centroids only determine which cells are probed, so fitting them on a sample is enough.
    sample = words.sample(min(1.0, n_cells * TRAINING_WORDS_PER_CELL / n_words), SEED)
    unit_vectors = Normalizer(inputCol="vector", outputCol="features").transform(
        sample.select(array_to_vector("vector").alias("vector"))
    )
    k_means = KMeans(k=n_cells, maxIter=5, initMode="random", seed=SEED)
    return np.array(k_means.fit(unit_vectors).clusterCenters())


def _nearest_cells(centroids: Broadcast, n: int) -> Column:
    """Return the ``n`` cells whose centroids are nearest to each word, nearest first."""

    @F.arrow_udf("array<int>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        n_chunks = math.ceil(len(vectors) * len(centroids.value) / DISTANCES_AT_ONCE)
        nearest = []
        for chunk in np.array_split(_l2_normalize(vectors), n_chunks):
            order = np.argsort(
                _squared_distances(chunk, centroids.value), kind="stable"
            )
            nearest.append(order[:, :n].astype(np.int32))
        return to_list_array(np.vstack(nearest))

    return nearest_cells_udf("vector")


def _matches(
    visits: DataFrame,
    visit_strips: list[int],
    members: DataFrame,
    member_strips: list[int],
    k: int,
) -> DataFrame:
    """Return each query word's top matches per tile of its ``cell``, with the probe ``depth``."""
    # Spark resolves cogroup columns ambiguously unless all columns on one side are re-aliased.
    members = members.toDF("neighbour", "vector", "cell")
    strip_counts = {"row": visit_strips, "column": member_strips}

    def group_by_tile(
        words: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        n_buckets, n_replicas = (
            F.get(array_literal(strip_counts[axis]), "cell")
            for axis in (hash_axis, replica_axis)
        )
        return (
            words.withColumn(hash_axis, F.pmod(F.xxhash64(key), n_buckets))
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .groupBy("cell", "row", "column")
        )

    return (
        group_by_tile(visits, "word", "row", "column")
        .cogroup(group_by_tile(members, "neighbour", "column", "row"))
        .applyInArrow(
            # Fetch k + 1 matches because a word matches itself in its own cell.
            lambda queries, candidates: _search_tile(queries, candidates, k + 1),
            "word string, neighbour string, cosine double, depth int",
        )
    )


def _search_tile(queries: pa.Table, members: pa.Table, n: int) -> pa.Table:
    members = members.sort_by("neighbour")
    n = min(n, len(members)) if len(queries) else 0
    top_indices = np.zeros((len(queries), n), int)
    top_cosines = np.zeros((len(queries), n))
    if n:
        cosines = _l2_normalize(queries["vector"]) @ _l2_normalize(members["vector"]).T
        remaining = cosines.round(DECIMALS)
        for rank in range(n):
            top_indices[:, rank] = remaining.argmax(1)
            remaining[np.arange(len(queries)), top_indices[:, rank]] = -np.inf
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    rows, ranks = np.indices(top_indices.shape).reshape(2, -1)
    return pa.table(
        {
            "word": queries["word"].take(rows),
            "neighbour": members["neighbour"].take(top_indices[rows, ranks]),
            "cosine": top_cosines[rows, ranks],
            "depth": queries["depth"].take(rows),
        }
    )


def _top_k_neighbours(matches: DataFrame, k: int) -> DataFrame:
    non_self_matches = matches.where(F.col("word") != F.col("neighbour"))
    order = [F.round("cosine", DECIMALS).desc(), "neighbour"]
    return top_n_rows_per_group(non_self_matches, ["word"], order, k).select(
        "word", "position", "neighbour", "cosine", "depth"
    )


def _count_strips_per_cell(words: DataFrame, n_cells: int) -> list[int]:
    """Return the number of strips (hash buckets of about ``TILE_WORDS`` words) each cell needs."""
    cell_sizes = dict(words.groupBy("cell").count().collect())
    return [math.ceil(cell_sizes.get(cell, 1) / TILE_WORDS) for cell in range(n_cells)]


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors, len(vectors[0])).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * points @ centroids.T
    )
