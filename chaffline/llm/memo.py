"""A fixed-size bytes-to-bytes cache with vectorised lookups over Arrow columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaffline.llm.batches import to_bytes_and_offsets
from chaffline.llm.words import WordSpans

MAX_ENTRIES = 1 << 21
SLOTS_PER_ENTRY = 4
BYTES_PER_ENTRY = 18
MAX_KEY_BYTES = 48


class MemoCache:
    """Memoises a function over binary columns. Only short keys are cached; clears when full.

    Each key hashes to one slot, which points to the latest entry stored there. Keys are compared
    in full, so a hash collision only causes a recomputation.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_entries: int = MAX_ENTRIES
    ) -> None:
        self._compute = compute
        self._keys = _BinaryColumnBuffer(max_entries)
        self._values = _BinaryColumnBuffer(max_entries)
        self._slots = np.zeros(max_entries * SLOTS_PER_ENTRY, np.int32)

    def look_up(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing any cache misses. Keys must be non-empty."""
        data, offsets = to_bytes_and_offsets(keys)
        slots = WordSpans(data, offsets[:-1], offsets[1:], offsets).hashes() % len(
            self._slots
        )
        entries = self._slots[slots]
        is_hit = pc.equal(self._keys.take(entries), keys).to_numpy(zero_copy_only=False)
        misses = np.flatnonzero(~is_hit)
        computed = self._compute(keys.take(misses))
        values = pa.concat_arrays([computed, self._values.take(entries[is_hit])])

        cacheable = np.diff(offsets)[misses] <= MAX_KEY_BYTES
        self._store(
            slots[misses[cacheable]],
            keys.take(misses[cacheable]),
            computed.filter(cacheable),
        )
        return values.take(
            np.where(is_hit, len(misses) + is_hit.cumsum(), (~is_hit).cumsum()) - 1
        )

    def _store(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        if self._keys.has_room(keys) and self._values.has_room(values):
            self._slots[slots] = self._keys.size + np.arange(len(slots))
            self._keys.append(keys)
            self._values.append(values)
        else:
            self._slots[:] = 0
            self._keys.size = self._values.size = 1


class _BinaryColumnBuffer:
    """A preallocated, appendable binary column. Row 0 is an empty sentinel for unused slots."""

    def __init__(self, max_rows: int) -> None:
        self.size = 1
        self._offsets = np.zeros(max_rows + 1, np.int64)
        self._data = np.empty(max_rows * BYTES_PER_ENTRY, np.uint8)

    def has_room(self, rows: pa.Array) -> bool:
        data_fits = self._offsets[self.size] + len(
            to_bytes_and_offsets(rows)[0]
        ) <= len(self._data)
        return data_fits and self.size + len(rows) < len(self._offsets)

    def append(self, rows: pa.Array) -> None:
        (data, offsets), end = to_bytes_and_offsets(rows), self._offsets[self.size]
        self._data[end : end + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = end + offsets
        self.size += len(rows)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).take(
            indices
        )
