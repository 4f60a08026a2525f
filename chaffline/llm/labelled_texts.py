"""All labelled texts of a corpus, partitioned into shards for multi-pass training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.llm.batches import slice_by_size, configure_arrow_batch_size
from chaffline.llm.examples import ROW_BYTES, get_consistent_labels, language_column
from chaffline.workspace import checkpoint

SHARD_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LabelledTexts:
    """Compressed blocks of ``text, lang, label, fold``, with one partition per shard.

    ``counts[fold, label]`` is the number of texts with that fold and label.
    """

    blocks: DataFrame
    counts: np.ndarray

    def map_shards(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard, passing it an iterator of decompressed blocks."""
        return self.blocks.mapInArrow(
            lambda batches: func(_deserialize_blocks(batches)), schema
        )


def build_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, n_folds: int
) -> LabelledTexts:
    """Shard all documents labelled 0 or 1, untruncated and deterministically shuffled.

    Null ids, null labels and ids with conflicting labels are excluded. Null text is treated as
    empty. Texts are deduplicated by hash within each class. Shard and fold assignments do not
    depend on the partitioning or order of the input.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    texts = docs.select("doc_id", text, language_column(docs).alias("lang"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    deduplicated = checkpoint(
        texts.select(
            "doc_id", "hash", (F.octet_length("text") + ROW_BYTES).alias("size")
        )
        .join(get_consistent_labels(labels, label), "doc_id")
        .groupBy("hash", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .withColumn("fold", F.pmod("hash", F.lit(n_folds)).cast("int"))
    )
    counts = np.zeros((n_folds, 2), np.int64)
    n_bytes = 0
    totals = deduplicated.groupBy("fold", "label").agg(F.count("*"), F.sum("size"))
    for fold, is_positive, n_texts, size in totals.collect():
        counts[fold, int(is_positive)] = n_texts
        n_bytes += size
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))

    def partition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
        shuffle_key = F.xxhash64("doc_id", "hash").alias("draw")
        return df.select(shuffle_key, *columns).repartition(n_shards, "draw")

    examples = (
        partition_by_hash(texts, "text", "lang")
        .join(
            partition_by_hash(deduplicated, "label", "fold").hint("shuffle_hash"),
            "draw",
        )
        .groupBy("draw", "label", "fold")
        .agg(F.first("text").alias("text"), F.min("lang").alias("lang"))
        .coalesce(n_shards)
        .sortWithinPartitions("draw", "label")
        .drop("draw")
    )
    return LabelledTexts(
        checkpoint(examples.mapInArrow(_serialize_blocks, "block binary")), counts
    )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block in _rebatch_by_text_size(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py(), options=options)


def _rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by text size, independently of Spark's batch boundaries."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (first_slice := next(slice_by_size(pending["text"]))).stop < len(pending):
            yield pending[first_slice]
            pending = pending[first_slice.stop :]
    if pending is not None:
        yield pending
