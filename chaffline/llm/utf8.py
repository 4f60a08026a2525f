"""Incremental UTF-8 decoding of byte chunks that may end in the middle of a character."""

from __future__ import annotations

# Well-formed UTF-8 sequences (Unicode standard, table 3-7), as the valid range of each byte.
CONTINUATION_BYTES = range(0x80, 0xC0)
VALID_SEQUENCES = (
    (range(0xC2, 0xE0), CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), CONTINUATION_BYTES),
    (range(0xE1, 0xED), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), CONTINUATION_BYTES),
    (range(0xEE, 0xF0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF1, 0xF4), CONTINUATION_BYTES, CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), CONTINUATION_BYTES, CONTINUATION_BYTES),
)
CONTINUATIONS_BY_LEAD_BYTE = {
    lead: tuple(rest) for leads, *rest in VALID_SEQUENCES for lead in leads
}
MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Streaming decoder that tracks the valid ranges for the current character's next bytes."""

    def __init__(self) -> None:
        self._held = b""
        self._expected: tuple[range, ...] = ()

    def feed(self, chunk: bytes) -> str:
        """Decode the characters completed by this chunk, replacing invalid bytes with U+FFFD."""
        expected = self._expected
        n_pending = len(self._held)
        if len(chunk) >= MAX_PENDING_BYTES:
            # Any sequence that started before the last three bytes is now complete or invalid.
            expected, n_pending = (), 0
        for byte in chunk[-MAX_PENDING_BYTES:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        data = self._held + chunk
        n_complete = len(data) - (n_pending if expected else 0)
        self._held, self._expected = data[n_complete:], expected
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete character is returned as U+FFFD."""
        pending, self._held, self._expected = self._held, b"", ()
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
