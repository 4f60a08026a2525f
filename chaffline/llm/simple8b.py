"""Simple-8b encoding of token ids (Anh and Moffat, 2010), in independently decodable blocks.

The top four bits of each 64-bit word select how many equal-width slots the other 60 bits hold. A
slot stores an id plus one, or zero as an escape marker. An id is escaped if it would leave room for
only two other ids in its word, and is written to a separate escape stream instead. Each block
starts on a word boundary in both streams, so two offsets locate it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chaffline.llm.batches import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
PAYLOAD_BITS = 60
SLOT_WIDTHS = PAYLOAD_BITS // SLOTS_PER_SELECTOR

WORD_TYPE = np.dtype("<u8")
IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = 2**15 - 1


class EncodedBlocks(NamedTuple):
    """The main and escape streams, with each block's word count in both."""

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids in blocks of ``IDS_PER_BLOCK``; the last block may be shorter."""
    ids = ids.astype(np.uint32, copy=False)
    bounds = np.r_[0 : len(ids) : IDS_PER_BLOCK, len(ids)]
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    slots = ids + 1
    slots[escape_indices] = 0
    words, n_words = pack(slots, bounds)
    escapes, n_escapes = pack(
        ids[escape_indices] - ESCAPE_THRESHOLD, np.searchsorted(escape_indices, bounds)
    )
    return EncodedBlocks(words, escapes, np.stack((n_words, n_escapes), axis=1))


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of consecutive complete blocks from their slices of both streams."""
    ids = unpack(words)
    escape_values = unpack(escapes)
    escape_indices = np.flatnonzero(ids == 0)
    if len(escape_indices) != len(escape_values):
        raise ValueError(
            f"{len(escape_indices)} ids are escaped, but {len(escape_values)} are stored"
        )
    ids -= 1
    ids[escape_indices] = escape_values + ESCAPE_THRESHOLD
    return ids


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack each block into its own words; return the words and per-block word counts."""
    selector_at = _densest_selectors(values)
    selector_by_remaining = np.searchsorted(
        -SLOTS_PER_SELECTOR, -np.arange(SLOTS_PER_SELECTOR[0] + 1)
    ).astype(np.uint8)
    is_word_start = np.zeros(len(values), bool)
    # Each word starts where the previous one ends, so vectorize across blocks, one word at a time.
    positions, ends = bounds[:-1], bounds[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        remaining = np.minimum(ends - positions, SLOTS_PER_SELECTOR[0])
        selector_at[positions] = selected = np.maximum(
            selector_at[positions], selector_by_remaining[remaining]
        )
        is_word_start[positions] = True
        positions = positions + SLOTS_PER_SELECTOR[selected]

    starts = np.flatnonzero(is_word_start)
    selectors = selector_at[starts]
    words = selectors.astype(WORD_TYPE) << PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _group_by_selector(selectors):
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts, axis=0
        )
    return words, np.diff(np.searchsorted(starts, bounds))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack the values from every slot of ``words``."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS_PER_SELECTOR[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for word_indices, slots, shifts, mask in _group_by_selector(selectors):
        values[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    return values


def _group_by_selector(selectors: np.ndarray):
    """Yield word indices, slot indices, shifts and mask for each used selector of nonzero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SLOTS_PER_SELECTOR)) * SLOT_WIDTHS
    ):
        slots = np.arange(SLOTS_PER_SELECTOR[selector])[:, None]
        width = int(SLOT_WIDTHS[selector])
        shifts = (slots * width).astype(WORD_TYPE)
        yield np.flatnonzero(selectors == selector), slots, shifts, (1 << width) - 1


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values into one word."""
    selectors = np.full(len(values), len(SLOTS_PER_SELECTOR) - 1, np.uint8)
    window_max = np.concatenate((values, np.zeros(SLOTS_PER_SELECTOR[0], values.dtype)))
    window_size = 1
    for n_slots, width in zip(
        SLOTS_PER_SELECTOR[-2::-1].tolist(), SLOT_WIDTHS[-2::-1].tolist()
    ):
        window_max = np.maximum(
            window_max[: window_size - n_slots], window_max[n_slots - window_size :]
        )
        window_size = n_slots
        fits = window_max[: len(values)] < 1 << width
        if not fits.any():
            break
        selectors -= fits
    return selectors
