"""Executor-side seed-and-extend: select anchors by winnowing and extend matches around them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chaffline.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    run_indices_and_positions,
)
from chaffline.llm.words import GOLDEN_RATIO_64, WordSpans, mix64, split_words

POSITION_MASK = np.uint64(2**32 - 1)
NO_WORD_HASH = 0


class Anchors(NamedTuple):
    """Selected seeds: hash, text index, word position, and their windows' extent on each side."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    n_left: np.ndarray
    n_right: np.ndarray


class SeedContexts(NamedTuple):
    """Hashes of each seed's context words, nearest first. Every row ends in ``NO_WORD_HASH``."""

    left: np.ndarray
    right: np.ndarray


def select_anchors(words: WordSpans, min_words: int, seed_words: int) -> Anchors:
    """Select the minimum-hash seed in each window of ``min_words`` words; the leftmost on ties.

    Selection depends only on the window's words, so identical windows select the same seed.
    """
    text_idx, window_starts = run_indices_and_positions(
        np.maximum(words.counts - min_words + 1, 0)
    )
    seed_hashes = mix64(_rolling_reduce(words.hashes(), seed_words, _combine_hashes))
    sort_keys = seed_hashes & ~POSITION_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    min_keys = _rolling_reduce(sort_keys, min_words - seed_words + 1, np.minimum)
    seed_idx = (
        min_keys[words.bounds[text_idx] + window_starts] & POSITION_MASK
    ).astype(np.int64)

    first = np.flatnonzero(np.diff(seed_idx, prepend=-1))
    last = np.flatnonzero(np.diff(seed_idx, append=-1))
    positions = seed_idx[first] - words.bounds[text_idx[first]]
    n_right = window_starts[last] + min_words - seed_words - positions
    hashes = seed_hashes[seed_idx[first]].view(np.int64)
    return Anchors(
        hashes, text_idx[first], positions, positions - window_starts[first], n_right
    )


def extract_context_text(
    words: WordSpans, anchors: Anchors, seed_words: int
) -> pa.Array:
    """Return each anchor's context: the words in its windows before and after the seed."""
    lengths = anchors.n_left + anchors.n_right
    anchor_idx, position = run_indices_and_positions(lengths)
    position -= anchors.n_left[anchor_idx]
    seed_starts = words.bounds[anchors.texts] + anchors.positions
    words_with_spaces = to_binary_array(
        words.data, np.r_[words.starts, len(words.data)]
    )
    data, offsets = to_bytes_and_offsets(
        words_with_spaces.take(
            seed_starts[anchor_idx] + position + seed_words * (position >= 0)
        )
    )
    return to_binary_array(data, offsets[lengths_to_offsets(lengths)]).cast(pa.binary())


def parse_seed_contexts(
    texts: pa.Array, n_left: np.ndarray, max_context: int
) -> SeedContexts:
    """Parse :func:`extract_context_text` output, with at most ``max_context`` words per side."""
    words = split_words(texts)
    row_idx, position = run_indices_and_positions(words.counts)
    hashes = np.full((len(texts), 2 * max_context + 2), NO_WORD_HASH, np.uint64)
    hashes[row_idx, max_context + 1 + position - n_left[row_idx]] = words.hashes() | 1
    return SeedContexts(
        hashes[:, max_context::-1].copy(), hashes[:, max_context + 1 :].copy()
    )


def extend_matches(
    groups: np.ndarray, contexts: SeedContexts
) -> tuple[np.ndarray, ...]:
    """Return the seeds that extend to a full-window match, and their maximum left/right extents.

    All occurrences of a seed are extended left together, one word at a time, and split into
    equivalence classes where their words differ. Each class stays sorted by right context, so the
    longest right extension is always with an adjacent row and no other pairs need comparing.
    """
    left, right = contexts
    max_context = left.shape[1] - 1
    max_left, max_right = np.full((2, len(groups)), -1)
    rows = np.lexsort((*right.T[-2::-1], groups))
    class_ids = groups[rows].view(np.uint64)
    for n_left in range(max_context + 1):
        pairs = np.flatnonzero(class_ids[1:] == class_ids[:-1])
        current_right = right[rows[pairs]]
        next_right = right[rows[pairs + 1]]
        n_right = (
            (current_right != next_right) | (current_right == NO_WORD_HASH)
        ).argmax(1)
        is_full_match = n_left + n_right >= max_context
        for matched in (rows[pairs[is_full_match]], rows[pairs[is_full_match] + 1]):
            max_left[matched] = n_left
            max_right[matched] = np.maximum(max_right[matched], n_right[is_full_match])

        can_extend = np.zeros(len(rows), bool)
        can_extend[pairs] = can_extend[pairs + 1] = True
        can_extend &= left[rows, n_left] != NO_WORD_HASH
        rows = rows[can_extend]
        class_ids = mix64(class_ids[can_extend]) + left[rows, n_left]
        order = np.argsort(class_ids, kind="stable")
        rows, class_ids = rows[order], class_ids[order]
    matched_rows = np.flatnonzero(max_left >= 0)
    return matched_rows, max_left[matched_rows], max_right[matched_rows]


def deduplicate_windows(
    groups: np.ndarray, seed_hashes: np.ndarray, contexts: SeedContexts
) -> tuple[np.ndarray, ...]:
    """Return the row, left and right word counts, and hash of each distinct window per group."""
    max_context = contexts.left.shape[1] - 1
    prefix_sums, in_bounds = [], []
    for side, word_hashes in enumerate(contexts):
        weights = (
            mix64(np.arange(side + 1, 2 * max_context + 1, 2, dtype=np.uint64)) | 1
        )
        prefix_sums.append(
            np.pad((word_hashes[:, :max_context] * weights).cumsum(1), ((0, 0), (1, 0)))
        )
        in_bounds.append(
            np.arange(max_context + 1)
            <= (word_hashes != NO_WORD_HASH).sum(1, keepdims=True)
        )
    rows, n_left = np.nonzero(in_bounds[0] & in_bounds[1][:, ::-1])
    hashes = mix64(
        seed_hashes[rows].view(np.uint64)
        + prefix_sums[0][rows, n_left]
        + prefix_sums[1][rows, ~n_left]
    )
    _, unique_idx = np.unique(hashes + groups[rows].view(np.uint64), return_index=True)
    return (
        rows[unique_idx],
        n_left[unique_idx],
        max_context - n_left[unique_idx],
        hashes[unique_idx].view(np.int64),
    )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeatedly merging shorter ones."""
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = combine(values[:-shift], values[shift:])
        span = span + shift
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix64(earlier) + later * GOLDEN_RATIO_64
