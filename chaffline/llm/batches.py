"""Helpers for processing Arrow batches in size-bounded slices and working with ragged arrays."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# A task's intermediate arrays are tens of times larger than its input text.
SLICE_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    Documents fill Spark's default 64 MiB batches, and a task holds several copies of each batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the bytes of ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_offsets(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows, given their offsets, into slices of at most ``target_size`` plus one row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(offsets) - 1]))


def slice_by_size(column: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply :func:`slice_by_offsets`, sizing text columns by bytes and list columns by elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slice_by_offsets(
        lengths_to_offsets(length_fn(column).fill_null(0).to_numpy()), target_size
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    min_rows: int,
    max_group_rows: float = math.inf,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a non-null integer key so that no key spans two batches.

    Only a key with more than ``max_group_rows`` rows may still be split.
    """
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if len(buffered) >= min_rows:
            keys = buffered[key].to_numpy()
            split_idx = int(np.searchsorted(keys, keys[-1]))
            split_idx = (
                len(buffered)
                if len(buffered) - split_idx > max_group_rows
                else split_idx
            )
            if split_idx:
                yield buffered[:split_idx]
                buffered = buffered[split_idx:]
    if buffered is not None and len(buffered):
        yield buffered


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    compute: Callable[..., Sequence[Any]],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of the input columns.

    Only the input columns are sent to Python. The first one's size determines the slice boundaries.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(columns[0], slice_size):
                results = compute(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or a filter on an output column would evaluate it twice.
    nondeterministic_udf = compute_udf.asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in output_schema.names}
    return (
        df.withColumn(temp_col, nondeterministic_udf(*input_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Built], payload: Any
) -> Callable[[], Built]:
    """Broadcast a fixed-size payload; return a getter that caches ``build(payload)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["payload"])
        return cache["built"]

    return get_or_build
