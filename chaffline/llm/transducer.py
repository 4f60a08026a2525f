"""Byte-pair encoding as a single-pass finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes (Berglund and van der Merwe, 2023). A non-deterministic transducer can thus
guess token boundaries and validate only adjacent pairs. The determinised form tracks all candidate
segmentations at once and emits their common prefix. A state is identified by its pending bytes, and
a candidate is discarded once its trailing bytes are not a token prefix, which bounds the lookahead.

The full transducer is too large to materialise, so states and arcs are built lazily and cached. The
cache is cleared when it reaches the arc limit.
"""

from __future__ import annotations

import math
from itertools import pairwise

MAX_ARCS = 400_000

Tokens = tuple[int, ...]
# The bytes not yet emitted, and the last token in the encoding of each of their prefixes.
State = tuple[bytes, Tokens]


class BpeTransducer:
    """Encodes bytes using a merge rank table in which each token's rank is also its id."""

    START = 0
    END_OF_INPUT = 256

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._states: list[State] = [(b"", ())]
        self._numbers = {b"": self.START}
        self._may_follow: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A piece in the vocabulary maps to a single id."""
        if (token_id := self._ranks.get(piece)) is not None:
            return [token_id]
        token_ids = []
        state = self.START
        arcs = self._arcs
        for symbol in (*piece, self.END_OF_INPUT):
            state, emitted = arcs.get(state << 9 | symbol) or self.step(state, symbol)
            token_ids += emitted
        return token_ids

    def step(self, state: int, symbol: int) -> tuple[int, Tokens]:
        """Compute and cache the arc for ``symbol``; return the next state and emitted tokens."""
        pending, last_tokens = self._states[state]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(pending)
        if symbol == self.END_OF_INPUT:
            emit_length = len(pending)
        else:
            pending += bytes([symbol])
            last_tokens += (self._last_token(pending, last_tokens),)
            emit_length = self._agreed_length(pending, last_tokens)
        emitted, end = (), emit_length
        while end:
            emitted = (last_tokens[end - 1], *emitted)
            end -= len(self._spelling[emitted[0]])
        arc = self._number(pending[emit_length:]), emitted
        self._arcs[state << 9 | symbol] = arc
        return arc

    def _last_token(self, pending: bytes, last_tokens: Tokens) -> int:
        """Return the unique suffix token of ``pending`` that can follow the preceding encoding."""
        for start in range(len(pending) - 1):
            token = self._ranks.get(pending[start:])
            if token is not None and self._follows(
                last_tokens[start - 1] if start else -1, token
            ):
                return token
        return self._ranks[pending[-1:]]

    def _agreed_length(self, pending: bytes, last_tokens: Tokens) -> int:
        """Return the last token boundary shared by all remaining candidate segmentations."""
        boundaries = {
            end for end in range(len(pending) + 1) if pending[end:] in self._unfinished
        }
        while len(boundaries) > 1 and 0 not in boundaries:
            boundaries.remove(end := max(boundaries))
            boundaries.add(end - len(self._spelling[last_tokens[end - 1]]))
        return min(boundaries)

    def _follows(self, prev_token: int, token: int) -> bool:
        """Check whether the two tokens' bytes encode to the same pair; -1 means no predecessor."""
        is_valid = self._may_follow.get(key := prev_token << 32 | token)
        if is_valid is None:
            pair = [self._spelling[rank] for rank in (prev_token, token) if rank >= 0]
            is_valid = self._may_follow[key] = (
                _apply_bpe_merges(b"".join(pair), self._ranks) == pair
            )
        return is_valid

    def _number(self, pending: bytes) -> int:
        """Return the state id for ``pending``, building it from the prefix's state if needed."""
        state_id = self._numbers.get(pending)
        if state_id is None:
            _, last_tokens = self._states[self._number(pending[:-1])]
            state_id = self._numbers[pending] = len(self._states)
            self._states.append(
                (pending, (*last_tokens, self._last_token(pending, last_tokens)))
            )
        return state_id

    def _forget(self) -> None:
        self._arcs.clear()
        self._may_follow.clear()
        self._states, self._numbers = self._states[:1], {b"": self.START}


def _apply_bpe_merges(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply reference BPE: merge the lowest-ranked adjacent pair until no merge applies."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while pair_ranks := [
        ranks.get(left + right, math.inf) for left, right in pairwise(parts)
    ]:
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
