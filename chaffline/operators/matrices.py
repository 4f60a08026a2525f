"""Executor-side conversions between Arrow list arrays and NumPy matrices, and segmented sums."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROW_BATCH_SIZE = 2048


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, preserving the dtype."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sum_rows_by_segment(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Split ``row_indices`` into segments of the given lengths and sum each segment's matrix rows.

    Segments of equal length are summed in vectorized batches, in double precision. At most
    ``ROW_BATCH_SIZE`` rows are gathered at a time, so memory stays low even for long segments.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        batches = _split_into_chunks(
            np.flatnonzero(lengths == length), max(1, ROW_BATCH_SIZE // length)
        )
        for segments, offsets in product(
            batches, _split_into_chunks(np.arange(length), ROW_BATCH_SIZE)
        ):
            gathered = matrix.take(
                row_indices[starts[segments] + offsets[:, None]], axis=0
            )
            sums[segments] += gathered.sum(0, dtype=np.float64)
    return sums


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
