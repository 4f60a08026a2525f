"""Exact top-k inner product search, pruned using segment means and standard deviations.

Split two vectors into segments of length ``l``. Their squared distance is at least ``l`` times the
sum, over segments, of the squared differences of the means and of the standard deviations (Hwang,
Han and Ahn, 2012). Since ``2 * dot(x, y) = |x|^2 + |y|^2 - distance^2``, this gives an upper bound
on the inner product. Bounds are checked from coarse to fine resolution, and a pair is pruned as
soon as its bound cannot exceed the query's current k-th best score. The remaining pairs are scored.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks (a
tile) is searched independently and emits up to ``k`` rows per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chaffline.llm.vectors import is_finite
from chaffline.operators.matrices import to_matrix
from chaffline.operators.ranking import top_n_rows_per_group
from chaffline.workspace import task_count

MAX_SQUARED_NORM = 2.0**62
ROUNDING_TOLERANCE = 1e-12
REFINEMENT_FACTOR = 4
MIN_SEGMENT_LENGTH = 2

QUERY_BATCH_SIZE = 128
CANDIDATE_BATCH_SIZE = 2048
PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BlockSizes:
    """Target number of queries and candidates per tile."""

    queries: int = 4096
    candidates: int = 32_768


def quantize(vector_col: str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, computed in double precision.

    Returns null if the vector is null, has null or non-finite components, or has a norm large
    enough for scores to overflow.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    quantized = F.transform(scaled, lambda x: F.floor(x))
    return F.when(is_finite(vector_col) & (squared_norm < MAX_SQUARED_NORM), quantized)


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id. A
    query is compared with candidates of the same dimension and a different id, and all of them are
    returned if there are fewer than ``k``. Rows with a null id or vector are dropped. Duplicate
    candidates can appear more than once. Duplicate queries are deduplicated, but different vectors
    sharing an id are ranked separately. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = [F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")]
    n_blocks = {
        "row": max(1, math.ceil(queries.count() / block_sizes.queries)),
        "column": max(1, math.ceil(candidates.count() / block_sizes.candidates)),
    }
    # Pruning works best on large candidate blocks, so add parallelism by splitting the queries.
    spark = queries.sparkSession
    n_blocks["row"] = max(
        n_blocks["row"], spark.sparkContext.defaultParallelism // n_blocks["column"]
    )

    def group_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str, *salt: Column
    ) -> GroupedData:
        return (
            df.withColumn(
                hashed_axis,
                F.pmod(F.hash("vec_id", *salt), F.lit(n_blocks[hashed_axis])),
            )
            .withColumn("width", F.size("vector"))
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replicated_axis] - 1))),
            )
            .repartition(task_count(spark), "width", "row", "column")
            .groupBy("width", "row", "column")
        )

    distinct_queries = (
        queries.select(columns)
        .dropna()
        .distinct()
        .withColumn("key", F.xxhash64("vector"))
    )
    valid_candidates = candidates.select(columns).dropna()
    matches = (
        group_by_tile(distinct_queries, "row", "column", F.col("key"))
        .cogroup(
            group_by_tile(valid_candidates, "column", "row", F.spark_partition_id())
        )
        .applyInArrow(
            lambda tile_queries, tile_candidates: _search_tile(
                tile_queries, tile_candidates, k
            ),
            "query_id bigint, key bigint, vec_id bigint, score bigint",
        )
    )
    top_matches = top_n_rows_per_group(
        matches, ["query_id", "key"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by ``sqrt(length)``, coarse to fine.

    Each row has the same norm as its vector, and the distance between two rows never exceeds that
    between their vectors. The rows' inner product is therefore an upper bound on the vectors'.
    """
    dim = vectors.shape[1]
    lengths = [MIN_SEGMENT_LENGTH]
    while lengths[-1] * REFINEMENT_FACTOR < dim:
        lengths.append(lengths[-1] * REFINEMENT_FACTOR)
    levels = []
    for length in reversed(lengths):
        padded = np.pad(vectors, ((0, 0), (0, -dim % length)))
        segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
        levels.append(
            math.sqrt(length) * np.hstack((segments.mean(axis=2), segments.std(axis=2)))
        )
    return levels


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidate_block = _VectorBlock.of(candidates)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            top_k = _search_top_k(
                _VectorBlock.of(queries[start : start + QUERY_BATCH_SIZE]),
                candidate_block,
                k,
            )
            matches.append(top_k + [[start], [0], [0]])
    query_idx, candidate_idx, scores = np.hstack(matches)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "key": queries["key"].take(query_idx),
            "vec_id": candidates["vec_id"].take(candidate_idx),
            "score": scores,
        }
    )


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> _VectorBlock:
        vectors = to_matrix(table["vector"], table["width"][0].as_py())
        norms = np.linalg.norm(vectors, axis=1)
        return cls(
            table["vec_id"].to_numpy(), vectors, norms, segment_statistics(vectors)
        )


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top matches as a three-row array: query index, candidate index and score."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches to establish pruning thresholds before scoring many pairs.
        stop = min(
            len(candidates.ids), start + min(max(start, 2 * k), CANDIDATE_BATCH_SIZE)
        )
        query_idx, candidate_idx = _prune_candidate_pairs(
            queries, candidates, np.arange(start, stop), thresholds
        )
        scores = np.empty(len(query_idx), np.int64)
        for offset in range(0, len(query_idx), PAIR_BATCH_SIZE):
            batch = slice(offset, offset + PAIR_BATCH_SIZE)
            operands = queries.vectors.take(
                query_idx[batch], 0
            ), candidates.vectors.take(candidate_idx[batch], 0)
            scores[batch] = np.einsum("pd,pd->p", *operands)

        # Candidates are sorted by id, so a later one with an equal score loses the tie-break.
        is_better = (scores > thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        top_k = np.hstack(
            (top_k, [query_idx[is_better], candidate_idx[is_better], scores[is_better]])
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k, start = top_k[:, ranks < k], stop
    return top_k


def _prune_candidate_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    candidate_idx: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that pass the bound at every resolution.

    Each resolution evaluates only the vectors that still belong to an unpruned pair.
    """
    query_idx = np.arange(len(queries.ids))
    min_bounds = (
        thresholds
        - ROUNDING_TOLERANCE * queries.norms * candidates.norms[candidate_idx].max()
    )
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        pair_mask = (
            query_stats[query_idx] @ candidate_stats[candidate_idx].T
            > min_bounds[query_idx, None]
        )
        query_mask = pair_mask.any(axis=1)
        candidate_mask = pair_mask.any(axis=0)
        evaluated = (query_idx, candidate_idx)
        query_idx = query_idx[query_mask]
        candidate_idx = candidate_idx[candidate_mask]
    rows, columns = np.divmod(np.flatnonzero(pair_mask), max(1, pair_mask.shape[1]))
    return evaluated[0][rows], evaluated[1][columns]
