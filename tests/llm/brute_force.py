"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash
from tokenizers import Tokenizer


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, width: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + width]), seed=42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def remove_duplicate_windows(
    texts: Sequence[str | None], window_size: int
) -> list[list[bytes]]:
    """Return each text's words, excluding those in any window that occurs more than once."""
    words_by_doc = [(text or "").encode().split() for text in texts]
    windows_by_doc = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    deduped = []
    for words, windows in zip(words_by_doc, windows_by_doc):
        duplicate_starts = [
            start for start, window in enumerate(windows) if counts[window] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def packed(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
