"""Vectorized splitting of texts into words, represented as byte offsets and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chaffline.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    run_indices_and_positions,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(mix64(self.heads()) + lengths.astype(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = run_indices_and_positions(n_chunks)
        offsets = 8 * (chunk_idx + 1)
        tails = self._load(
            self.starts[long_words][word_idx] + offsets,
            lengths[long_words][word_idx] - offsets,
        )
        tails = mix64(mix64(tails) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(tails, lengths_to_offsets(n_chunks)[:-1])
        return hashes

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._load(self.starts, self.ends - self.starts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split texts on separator bytes and return the word spans. A null text has no words."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = ~byte_membership_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
