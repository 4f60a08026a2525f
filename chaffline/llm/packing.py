"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each piece is
placed to minimise the sum of all ``N(g)**2`` (Csirik et al., 2006). This keeps gaps of every size
available, so that later pieces can fill them exactly. Gaps left at the end are wasted, so once
there are enough sequences for all tokens, a new one is opened only if no existing one has room.

Pieces are hash-partitioned into shards with similar length distributions. A task processes one
shard at a time, from the longest piece to the shortest. Full-length pieces are streamed, and only
partial pieces (at most one per document) are buffered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.llm.batches import (
    to_binary_array,
    slice_by_size,
    run_indices_and_positions,
)
from chaffline.llm.tokenizing import TOKENIZE_BYTES, broadcast_text_encoder
from chaffline.workspace import task_count

CAPACITY = 2048
SHARD_DOCUMENTS = 10_000
SEQUENCE_BITS = 36

# A large corpus has millions of shards, too many for one shuffle partition each.
TASKS_IN_ANY_SESSION = 4096

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SumOfSquaresPacker:
    """Online bin packer that places items into fixed-capacity bins one at a time."""

    LAST_RESORT = 1 << 39
    NO_BIN = 1 << 40

    def __init__(self, capacity: int) -> None:
        self.capacity, self.n_bins = capacity, 0
        self._bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or reaches each gap size.
        # Full and new bins do not count.
        self._on_leaving = np.r_[np.full(capacity, self.NO_BIN), 0]
        self._on_reaching = np.r_[0, np.ones(capacity, np.int64)]

    def place(self, size: int, enough_bins: float = math.inf) -> tuple[int, int]:
        """Place an item and return its bin index and offset. Ties go to the fullest bin.

        Once there are ``enough_bins``, a new bin is opened only if the item fits no existing one.
        """
        if not 0 < size <= self.capacity:
            raise ValueError(f"a piece of {size} tokens does not fit {self.capacity}")
        cost_deltas = (
            self._on_leaving[size:] + self._on_reaching[: self.capacity - size + 1]
        )
        if self.n_bins >= enough_bins:
            cost_deltas[-1] = self.LAST_RESORT
        gap = size + int(cost_deltas.argmin())
        if gap == self.capacity:
            bin_id, self.n_bins = self.n_bins, self.n_bins + 1
        else:
            bin_id = self._bins_by_gap[gap].pop()
            self._recount(gap)
        if gap > size:
            self._bins_by_gap[gap - size].append(bin_id)
            self._recount(gap - size)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins_by_gap[gap])
        self._on_leaving[gap] = 1 - 2 * count if count else self.NO_BIN
        self._on_reaching[gap] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows and pack the resulting pieces into sequences.

    Returns the columns of :func:`split_into_pieces`, plus ``ids_crc32, sequence_id, offset``.
    If ``keep_ids`` is false, only the layout is returned and no token ids are shuffled.

    All rows are packed, including duplicates and null ids. Null or empty text produces only
    ``end_id``, and long text is split into as many pieces as needed. Pieces of equal length are
    placed in ``doc_id`` order. Other columns are ignored, and empty input gives empty output.
    """
    n_shards = max(1, math.ceil(docs.count() / shard_documents))
    pieces = split_into_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    layout_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    if keep_ids:
        return _assign_to_sequences(pieces, capacity, n_shards).select(
            *layout_cols, "ids"
        )
    return _assign_to_sequences(pieces.drop("ids"), capacity, n_shards).select(
        *layout_cols
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, splitting it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``ids`` holds token ids as little-endian unsigned
    32-bit integers, and each document ends with ``end_id``.
    """
    encoder = broadcast_text_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["text"], TOKENIZE_BYTES):
                ids, doc_offsets = encoder().encode(batch["text"][rows], end_id)
                doc_idx, piece_idx = run_indices_and_positions(
                    -(-np.diff(doc_offsets) // capacity)
                )
                piece_offsets = np.r_[
                    doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(ids, piece_offsets).cast(pa.binary()),
                    }
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, PIECES_SCHEMA
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, doc_ids, offsets, ids`` rows for training."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int, n_shards: int) -> DataFrame:
    key_cols = ["doc_id", "piece", "ids_crc32"]
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64(*key_cols), F.lit(n_shards)))
    n_tasks = min(n_shards, max(TASKS_IN_ANY_SESSION, task_count(pieces.sparkSession)))
    return (
        sharded.repartitionById(n_tasks, (F.col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("shard", F.desc("length"), *key_cols)
        .mapInArrow(
            partial(_pack_shards, capacity),
            f"{sharded.schema.toDDL()}, sequence_id bigint, offset bigint",
        )
    )


def _pack_shards(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each shard of a partition in turn. Shard boundaries may fall within a batch."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1)
            ).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    for _, shard_batches in groupby(
        split_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        yield from _pack_shard(capacity, shard_batches)


def _pack_shard(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``sequence_id`` and ``offset`` to one shard's pieces, which must be sorted longest first."""
    packer, n_tokens, buffered = SumOfSquaresPacker(capacity), 0, []

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        placements = [
            packer.place(size, n_tokens / capacity)
            for size in batch["length"].to_pylist()
        ]
        sequence_ids, offsets = np.array(placements, np.int64).T
        sequence_ids = sequence_ids + (batch["shard"].to_numpy() << SEQUENCE_BITS)
        with_sequence = batch.append_column("sequence_id", pa.array(sequence_ids))
        return with_sequence.append_column("offset", pa.array(offsets))

    for batch in batches:
        lengths = batch["length"].to_numpy()
        n_tokens += int(lengths.sum())
        if lengths[-1] == capacity:
            yield pack_batch(batch)
        else:
            buffered.append(batch)
    yield from map(pack_batch, buffered)
