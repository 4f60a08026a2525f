"""Write and read a tokenised corpus as binary shards in ascending ``doc_id`` order::

    <folder>/shards/<task>-<part>-<attempt>.s8b
    <folder>/manifest.parquet        file, n_docs, n_tokens and start of every shard

Each task attempt writes to unique file names, and the manifest lists only files from successful
attempts. A lost executor can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.llm.batches import to_binary_array, slice_by_offsets, slice_by_size
from chaffline.llm.token_shard import ShardReader, ShardWriter
from chaffline.llm.tokenizing import TOKENIZE_BYTES, broadcast_text_encoder
from chaffline.operators.ranking import with_exclusive_prefix_sum
from chaffline.sources import folders
from chaffline.sources.tables import table_path
from chaffline.workspace import checkpoint, task_count

SHARD_TOKENS = 1 << 27
TOKENS_AT_ONCE = 1 << 19

SHARDS_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows into shards in a new folder and return the manifest.

    ``end_id`` is appended to every document; a null or empty text yields only that token. Rows are
    not deduplicated. Ties on ``doc_id`` are ordered by text hash, and null ids sort last. A shard
    is closed once it reaches ``shard_tokens`` tokens; documents are never split across shards.
    """
    spark = docs.sparkSession
    folders.require_empty(spark, folder)
    get_encoder = broadcast_text_encoder(spark, tokenizer_file)
    shards_uri = _shards_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        encoded_chunks = (
            (batch["doc_id"][rows], *get_encoder().encode(batch["text"][rows], end_id))
            for batch in batches
            for rows in slice_by_size(batch["text"], min(TOKENIZE_BYTES, shard_tokens))
        )
        for part, first_chunk in enumerate(encoded_chunks):
            file_name = f"{TaskContext.get().partitionId():07d}-{part:05d}-{uuid.uuid4().hex}.s8b"
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                writer = ShardWriter(sink)
                for chunk in chain([first_chunk], encoded_chunks):
                    writer.add(*chunk)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            entry = {
                "file": file_name,
                "n_docs": writer.n_docs,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie"]
    shards = checkpoint(
        docs.select(
            F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange(task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, SHARDS_SCHEMA)
    )
    manifest = with_exclusive_prefix_sum(shards, ["file"], "n_tokens", "start")
    manifest.write.parquet(table_path(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest. ``start`` is each shard's token offset within the corpus."""
    return spark.read.schema(f"{SHARDS_SCHEMA}, start bigint").parquet(
        table_path(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` is the document's token offset within the corpus. ``ids`` holds its token ids,
    including the end token, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    shards_uri = _shards_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _iter_document_batches(ShardReader(source), entry["start"])

    partitioned_manifest = manifest.repartitionByRange(task_count(spark), "start")
    return partitioned_manifest.mapInArrow(read_shards, DOCUMENTS_SCHEMA)


def _iter_document_batches(reader: ShardReader, start: int) -> Iterator[pa.RecordBatch]:
    for rows in slice_by_offsets(reader.bounds, TOKENS_AT_ONCE):
        offsets = reader.bounds[rows.start : rows.stop + 1]
        token_ids = to_binary_array(
            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[rows],
                "start": start + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
                "ids": token_ids.cast(pa.binary()),
            }
        )


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard folder's full URI, so executors and the driver resolve the same path."""
    return quote(folders.make_folder(spark, f"{folder}/shards"), safe="/:@")
