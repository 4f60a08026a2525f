"""Shard file format for Simple-8b encoded documents. All values are little-endian 64-bit::

    words      the main stream of all blocks
    escapes    the stream of escaped token ids
    blocks     each block's start offset in both streams, followed by the stream lengths
    bounds     each document's token offset, followed by the total token count
    doc_ids    the non-null document ids; documents with a null id are stored last
    footer     the lengths of the five sections, followed by the magic bytes

A training job can read any token range with :class:`ShardReader`, which needs no Spark session.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chaffline.llm import simple8b
from chaffline.llm.batches import lengths_to_offsets
from chaffline.llm.simple8b import IDS_PER_BLOCK, WORD_TYPE

MAGIC_BYTES = b"SIMPLE8B"
WORDS, ESCAPES, BLOCKS, BOUNDS, DOC_IDS = SECTIONS = range(5)
FOOTER_BYTES = 8 * len(SECTIONS) + len(MAGIC_BYTES)


class ShardWriter:
    """Streams documents to a shard, buffering only escapes, metadata and any partial block."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self.n_docs = self.n_tokens = 0
        self._sink = sink
        self._unwritten = np.empty(0, np.uint32)
        self._escapes = []
        self._sizes = [[[0, 0]]]
        self._lengths = []
        self._doc_ids = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, where document ``i`` is ``token_ids[offsets[i]:offsets[i + 1]]``."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(offsets))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate((self._unwritten, token_ids))
        full_blocks, self._unwritten = np.split(
            token_ids, [len(token_ids) - len(token_ids) % IDS_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the remaining sections and the footer."""
        self._write_blocks(self._unwritten)
        block_offsets = np.concatenate(self._sizes).cumsum(axis=0)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        sections = [
            np.concatenate(self._escapes),
            block_offsets,
            doc_offsets,
            np.concatenate(self._doc_ids),
        ]
        footer = np.array(
            [block_offsets[-1, WORDS], *(section.size for section in sections)]
        )
        for section in (*sections, footer):
            self._sink.write(section.astype(WORD_TYPE).tobytes())
        self._sink.write(MAGIC_BYTES)

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        blocks = simple8b.encode(token_ids)
        self._sink.write(blocks.words.tobytes())
        self._escapes.append(blocks.escapes)
        self._sizes.append(blocks.sizes)


class ShardReader:
    """Random-access reader. Document ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer = source.read_at(FOOTER_BYTES, max(0, source.size() - FOOTER_BYTES))
        if len(footer) < FOOTER_BYTES or not footer.endswith(MAGIC_BYTES):
            raise ValueError("not a whole token shard")
        self._starts = lengths_to_offsets(np.frombuffer(footer, "<i8", len(SECTIONS)))
        self._blocks = self._section(BLOCKS).reshape(-1, 2)
        self.bounds = self._section(BOUNDS)
        non_null_ids = pa.array(self._section(DOC_IDS))
        null_ids = pa.nulls(len(self.bounds) - 1 - len(non_null_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([non_null_ids, null_ids])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the overlapping blocks."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        words, escapes = (
            self._read(stream, *self._blocks[[start_block, stop_block], stream]).view(
                WORD_TYPE
            )
            for stream in (WORDS, ESCAPES)
        )
        return simple8b.decode(words, escapes)[start - start_block * IDS_PER_BLOCK :][
            : stop - start
        ]

    def _section(self, section: int) -> np.ndarray:
        return self._read(section, 0, self._starts[section + 1] - self._starts[section])

    def _read(self, section: int, start: int, stop: int) -> np.ndarray:
        raw = self._source.read_at(
            8 * int(stop - start), 8 * int(self._starts[section] + start)
        )
        return np.frombuffer(raw, "<i8")
