"""Joins between a large fact table and a lookup table with one row per join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from chaffline.functions.literals import is_in_literals
from chaffline.workspace import checkpoint, task_count

BROADCAST_BYTES_SETTING = "spark.chaffline.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.chaffline.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key beyond this limit has at most 0.01% of the rows, which Spark's skew handling can split.
MAX_HOT_KEYS = 10_000
FIELD_BYTES = 16
WORD_BITS = 64


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_table_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a table of scalars, strings and numeric arrays.

    Scans the data, because file sizes understate the size of compressed data.
    """
    row_bytes = F.lit(FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Inner or left join with a lookup table that is usually small and has one row per key.

    The lookup table is broadcast if it fits within the broadcast threshold; otherwise this falls
    back to :func:`skew_aware_join`. Pass ``lookup_bytes`` to skip measuring a table of known size.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_table_bytes(lookup_df)
    if lookup_bytes <= get_broadcast_threshold(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    return skew_aware_join(fact_df, lookup_df, key, how)


def skew_aware_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join two large tables, where ``lookup_df`` has one row per key.

    Hot keys use a broadcast join, or a salted join if their lookup rows are too large. The
    remaining keys use a regular shuffle join, as none is frequent enough to cause a straggler.
    """
    is_hot = _hot_key_predicate(fact_df, key)
    if is_hot is None:
        return fact_df.join(lookup_df, key, how)
    hot_lookup_df = lookup_df.where(is_hot)
    if measure_table_bytes(hot_lookup_df) <= get_broadcast_threshold(
        fact_df.sparkSession
    ):
        hot_joined_df = fact_df.where(is_hot).join(F.broadcast(hot_lookup_df), key, how)
    else:
        hot_joined_df = _salted_join(fact_df.where(is_hot), hot_lookup_df, key, how)
    return fact_df.where(~is_hot).join(lookup_df, key, how).unionByName(hot_joined_df)


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose integer id is not in ``ids_df`` before a join, without a shuffle.

    The id range is pushed down to the scan, which skips whole files if ids increase over time. The
    ids are broadcast if they fit within the broadcast threshold. Otherwise a bitmap of their hashes
    that does fit is used, and the subsequent join must remove its false positives.
    """
    n_ids, min_id, max_id = ids_df.agg(F.count(key), F.min(key), F.max(key)).collect()[
        0
    ]
    in_range_df = df.where(F.col(key).between(min_id, max_id))
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    if n_ids * FIELD_BYTES <= broadcast_threshold:
        return in_range_df.join(F.broadcast(ids_df.select(key)), key, "left_semi")
    n_bits = WORD_BITS * (broadcast_threshold // (2 * FIELD_BYTES))
    return (
        _filter_by_bitmap(in_range_df, ids_df, key, n_bits)
        if n_ids < n_bits
        else in_range_df
    )


def _filter_by_bitmap(
    df: DataFrame, ids_df: DataFrame, key: str, n_bits: int
) -> DataFrame:
    """Keep rows whose id passes a single-hash Bloom filter of ``n_bits`` built from ``ids_df``."""
    position = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(n_bits))
    word_idx = F.floor(position / WORD_BITS)
    bit_idx = (position % WORD_BITS).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_idx)
    bitmap_df = ids_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_flags")
    )
    is_set = (word_idx == F.col("_word")) & (F.getbit("_flags", bit_idx) == 1)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def _hot_key_predicate(fact_df: DataFrame, key: str) -> Column | None:
    """Return a predicate for the hot keys, or ``None``. It uses key hashes to bound its size."""
    min_rows = int(
        fact_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys_df = (
        fact_df.groupBy(F.xxhash64(key).alias("key_hash"))
        .count()
        .where(F.col("count") >= min_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hashes = [row.key_hash for row in hot_keys_df.collect()]
    return is_in_literals(f"xxhash64(`{key}`)", hashes) if hashes else None


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on the key plus a random salt, replicating each lookup row for every salt value."""
    n_salts = task_count(fact_df.sparkSession)
    # Only a random salt can spread identical rows. Checkpoint the salts so that a retried task
    # sends every row to the same partition as before.
    salted_df = checkpoint(
        fact_df.withColumn("_lane", F.floor(F.rand() * n_salts).cast("int"))
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")
