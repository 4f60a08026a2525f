"""Read folders of UTF-8 text files whose first line is a header.

Spark's text source cannot skip a header, and its CSV source drops blank lines and parses quotes, so
lines are numbered during the scan. A large file is still read in parallel: each task reads a byte
range, called a block here, and the header is the first line of the block that starts at byte 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chaffline.operators.joins import lookup_join
from chaffline.operators.ranking import with_exclusive_prefix_sum
from chaffline.sources import folders
from chaffline.workspace import checkpoint

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Spark's default open cost adds 4 MiB per file, which underfills tasks that read small files.
OPEN_COST_BYTES = 128 * 1024


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``line_id, file_name, line`` for every non-header line, without shuffling the text.

    The id is a 64-bit hash of the file and line number, independent of the block size. It is
    suitable for fold assignment, but a few collisions are expected among billions of lines. Use
    :func:`read_numbered_lines` for unique ids.
    """
    scan_df = _scan_text_files(spark.read, folder)
    lines_df = _add_line_numbers(scan_df, _count_block_lines(scan_df)).where(
        F.col("line_no") > 1
    )
    return lines_df.select(
        F.xxhash64("file_id", "line_no").alias("line_id"), "file_name", "line"
    )


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines`. Files must land in the folder atomically.

    A stream reads each file only once, so ids are derived from a line's position in its block.
    """
    reader = spark.readStream
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    lines_df = _with_block_position(_scan_text_files(reader, folder))
    records_df = lines_df.where((F.col("block_start") > 0) | (F.col("place") > 0))
    return records_df.select(
        F.xxhash64("block_id", "place").alias("line_id"), "file_name", "line"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines, including headers, numbered per file in the ``sms_lines`` schema.

    The first pass only counts the lines in each block. Prefix sums then give each block's line
    offset within its file and within the whole folder; the latter determines ``line_id``.
    """
    scan_df = _scan_text_files(spark.read, folder)
    offsets_df = with_exclusive_prefix_sum(
        _count_block_lines(scan_df), ["file_id", "block_start"], "count", "in_folder"
    )
    line_id = (F.col("in_folder") + F.col("place")).alias("line_id")
    return _add_line_numbers(scan_df, offsets_df).select(
        line_id, "file_name", "line_no", "line"
    )


@contextmanager
def steady_blocks(spark: SparkSession) -> Iterator[None]:
    """Pin file split settings so both passes see the same blocks, even if the cluster resizes.

    Many small files are packed into one task, and therefore one output file. Settings already
    configured on the session are not overridden.
    """
    defaults = {
        MIN_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
        OPEN_COST_KEY: OPEN_COST_BYTES,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _count_block_lines(scan_df: DataFrame) -> DataFrame:
    """Return each block's line ``count`` and its line offset within the file, ``in_file``."""
    running_total = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    counts_df = scan_df.groupBy("file_id", "block_start", "block_id").count()
    return checkpoint(counts_df.withColumn("in_file", running_total - F.col("count")))


def _add_line_numbers(scan_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    lines_df = lookup_join(
        _with_block_position(scan_df),
        offsets_df.drop("file_id", "block_start"),
        "block_id",
        "left",
    )
    mismatch_error = F.raise_error(
        "the files were cut into other blocks than when their lines were counted"
    )
    return lines_df.withColumn(
        "line_no", F.coalesce("in_file", mismatch_error) + F.col("place") + 1
    )


def _with_block_position(scan_df: DataFrame) -> DataFrame:
    return scan_df.mapInArrow(
        _add_block_position, f"{scan_df.schema.toDDL()}, place bigint"
    )


def _scan_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    scan_df = reader.text(folder, recursiveFileLookup=True)
    uri = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    # Ids determine fold assignment, so hash the relative path to keep them stable if the folder moves.
    root = folders.uri_path(scan_df.sparkSession, folder)
    relative_path = F.when(
        uri.contains(root), F.substr(uri, F.instr(uri, root) + len(root))
    ).otherwise(uri)
    return scan_df.select(
        _decode_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.xxhash64(relative_path).alias("file_id"),
        block_start.alias("block_start"),
        F.xxhash64(relative_path, block_start, "_metadata.file_block_length").alias(
            "block_id"
        ),
        F.col("value").alias("line"),
    )


def _decode_file_name(name: Column) -> Column:
    """Decode the URI-encoded file name that Spark reports, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _add_block_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines from 0. A task reads its blocks sequentially, in line order."""
    current_block_id, lines_seen = None, 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block_ids = batch.column("block_id").to_numpy()
        row_indices = np.arange(len(block_ids))
        start_indices = np.maximum.accumulate(
            row_indices * (block_ids != np.roll(block_ids, 1))
        )
        positions = row_indices - start_indices
        if block_ids[0] == current_block_id:
            positions[start_indices == 0] += lines_seen
        current_block_id = block_ids[-1]
        lines_seen = positions[-1] + 1
        yield batch.append_column("place", pa.array(positions, pa.int64()))
