"""Labelled feature vectors, cached as small matrix blocks for iterative algorithms.

Sending Python one matrix per row is far cheaper than converting arrays element-wise on each pass.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffline.operators.joins import measure_table_bytes
from chaffline.operators.matrices import to_matrix
from chaffline.workspace import cached

NO_FOLD = -1
BLOCK_BYTES = 2 * 1024 * 1024
TASK_BYTES = 8 * 1024 * 1024
MERGE_FAN_IN = 64

# With Spark's default of 64 MiB, every pass copies the blocks through large, newly allocated buffers.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

_PACKED = "packed binary"


class Block(NamedTuple):
    """A batch of examples from a single fold."""

    fold: int
    labels: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ExampleBlocks:
    """A cached DataFrame with one serialized :class:`Block` and its ``fold`` per row."""

    table: DataFrame
    width: int
    partitions: int

    def where(self, condition: Column) -> ExampleBlocks:
        """Filter blocks by a condition on ``fold``. Excluded blocks are never sent to Python."""
        return replace(self, table=self.table.where(condition))

    def total(
        self,
        summarise: Callable[[Block], np.ndarray],
        merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    ) -> np.ndarray | None:
        """Aggregate a fixed-size summary of every block, or return ``None`` if there are no blocks.

        Summaries are merged within each partition and then by tree reduction, so no process
        receives more than about ``MERGE_FAN_IN`` of them, regardless of the number of partitions.
        """

        def merge_partition(
            summaries: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            first = next(summaries, None)
            if first is not None:
                yield _serialize(reduce(merge, summaries, first))

        partials_df = self.table.mapInArrow(
            lambda batches: merge_partition(map(summarise, _blocks(batches))), _PACKED
        )
        n_partitions = self.partitions
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                lambda batches: merge_partition(_deserialize(batches)), _PACKED
            )
        summaries = [pickle.loads(row.packed) for row in partials_df.collect()]
        return reduce(merge, summaries) if summaries else None

    def rows(
        self, to_batches: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Flat-map each block to record batches and return a DataFrame with the given schema."""
        return self.table.mapInArrow(
            lambda batches: (
                batch for block in _blocks(batches) for batch in to_batches(block)
            ),
            schema,
        )


@contextmanager
def example_blocks(
    examples: DataFrame,
    width: int,
    column: str = "features",
    to_features: Callable[[pa.Array], np.ndarray] | None = None,
) -> Iterator[ExampleBlocks]:
    """Cache ``label``, the features and ``fold`` (if present) as blocks while the context is open.

    ``column`` holds the feature arrays, or the input that ``to_features`` converts to a matrix.
    """
    fold = F.col("fold") if "fold" in examples.columns else F.lit(NO_FOLD)
    to_features = to_features or partial(to_matrix, width=width)
    rows_per_block = max(1, BLOCK_BYTES // (8 * max(width, 1)))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            features = to_features(batch[column])
            for fold_id in np.unique(folds):
                fold_indices = np.flatnonzero(folds == fold_id)
                for indices in np.array_split(
                    fold_indices, math.ceil(len(fold_indices) / rows_per_block)
                ):
                    block = _serialize(
                        (int(fold_id), labels[indices], features[indices])
                    )
                    yield block.append_column("fold", pa.array([fold_id], pa.int32()))

    if examples.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        examples.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    input_df = examples.select(fold.alias("fold"), "label", column)
    blocks_df = input_df.mapInArrow(serialize_blocks, f"{_PACKED}, fold int")
    with cached(blocks_df):
        # Coalesce small partitions to amortize the fixed overhead of a Python task on every pass.
        n_tasks = max(1, math.ceil(measure_table_bytes(blocks_df) / TASK_BYTES))
        n_partitions = min(n_tasks, blocks_df.rdd.getNumPartitions())
        yield ExampleBlocks(blocks_df.coalesce(n_tasks), width, n_partitions)


def _serialize(value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"packed": pa.array([pickle.dumps(value, protocol=5)], pa.binary())}
    )


def _deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["packed"]
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for fold, labels, features in _deserialize(batches):
        yield Block(fold, labels, features.astype(np.float64, copy=False))
