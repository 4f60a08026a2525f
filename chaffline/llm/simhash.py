"""Detect near-duplicate documents using SimHash fingerprints and deletion variants.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. They therefore share a variant of that segment in which one
bit is a wildcard. Distinct fingerprints are self-joined on their variants, and the candidate pairs
are verified by Hamming distance.

For even ``d``, a pair that differs by two bits in each of the other segments matches exactly on the
last one. That segment needs no wildcard and can be short, which gives the other segments longer,
more selective join keys.

Oversized buckets are split using the same pigeonhole argument, so no pair is missed. Each task
emits a spanning forest of its verified pairs rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffline.functions.literals import array_literal
from chaffline.llm.batches import temp_column_name, rebatch_by_key, with_arrow_columns
from chaffline.llm.components import EDGE_SCHEMA, SpanningForest, with_component_id
from chaffline.operators.joins import lookup_join, skew_aware_join
from chaffline.workspace import checkpoint, task_count

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 1024

SHINGLE_BATCH_SIZE = 65_535
VARIANT_BATCH_SIZE = 50_000


class VariantMasks(NamedTuple):
    """Segment and wildcard bitmasks per variant. Variant ``v``'s segment contains bit ``v``."""

    segments: np.ndarray
    wildcards: np.ndarray

    @classmethod
    def within(cls, max_distance: int) -> VariantMasks:
        """Choose the layout with the fewest random collisions that covers ``max_distance``."""
        n_wildcard_segments = (max_distance + 1) // 2
        if max_distance % 2:
            return cls.cut(FINGERPRINT_BITS, n_wildcard_segments)
        layouts = (
            cls.cut(n_bits, n_wildcard_segments)
            for n_bits in (
                range(n_wildcard_segments, FINGERPRINT_BITS)
                if n_wildcard_segments
                else [0]
            )
        )
        return min(layouts, key=lambda variants: variants.shared_by_chance)

    @classmethod
    def cut(cls, n_bits: int, n_wildcard_segments: int) -> VariantMasks:
        """Split the low ``n_bits`` into wildcard segments; the rest is one exact-match segment."""
        bounds = [
            0,
            *(
                n_bits * (segment + 1) // n_wildcard_segments
                for segment in range(n_wildcard_segments)
            ),
        ]
        masks = [
            ((1 << high) - (1 << low), 1 << bit)
            for low, high in pairwise(bounds)
            for bit in range(low, high)
        ]
        if n_bits < FINGERPRINT_BITS:
            masks.append(((1 << FINGERPRINT_BITS) - (1 << n_bits), 0))
        return cls(*np.array(masks, np.uint64).view(np.int64).T)

    @property
    def kept(self) -> np.ndarray:
        """The bitmask of each variant's join key."""
        return self.segments & ~self.wildcards

    @property
    def shared_by_chance(self) -> float:
        """The expected number of variants shared by two random fingerprints."""
        return float((0.5 ** np.bitwise_count(self.kept.view(np.uint64))).sum())


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the SimHash of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle. Null text and text without words get a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return [[_compute_simhash(text or b"", shingle_words) for text in raw_texts]]

    return with_arrow_columns(
        docs, ["text"], "fingerprint bigint", compute_fingerprints
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row of ``doc_id, text``.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null texts and texts without words are matched like
    any others, and long texts are not truncated. Duplicate rows are preserved. A row with a null id
    is assigned to its component but cannot supply the component id, so a component containing only
    such rows has a null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(checkpoint(fingerprints), max_distance, max_bucket_size)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id from each group of :func:`near_duplicate_groups`.

    Ties are broken by the smallest text hash, and exactly one row is kept per group. A row with a
    null id is kept only if every id in its group is null.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    # Ids may be null or non-unique, so use a non-null composite key that sorts like the id.
    keyed_docs = docs.select(row_key.alias("doc_id"), "text")
    groups = near_duplicate_groups(keyed_docs, shingle_words, max_distance)
    representatives = groups.where(F.col("doc_id") == F.col("component_id"))
    keys_to_keep = checkpoint(
        representatives.groupBy("doc_id").count().toDF(key_col, count_col)
    )
    deduped = docs.withColumn(key_col, row_key).join(keys_to_keep, key_col)
    is_duplicate = F.col(count_col) > 1
    if keys_to_keep.where(is_duplicate).count():
        deduped = deduped.where(~is_duplicate).union(
            deduped.where(is_duplicate).dropDuplicates([key_col])
        )
    return deduped.drop(key_col, count_col)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and non-null ``fingerprint``."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    # Repartition explicitly: Spark would coalesce this small table into a few partitions, unaware
    # that each row later explodes into dozens.
    nodes = checkpoint(
        fingerprints.groupBy(F.col("fingerprint").alias("node"))
        .agg(F.min("doc_id").alias("first_id"))
        .repartition(task_count(fingerprints.sparkSession), "node")
    )
    variants = VariantMasks.within(max_distance)
    edges = (
        _assign_buckets(nodes.select("node"), variants, max_distance, max_bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_join_and_verify, variants, max_distance), EDGE_SCHEMA)
    )
    components = checkpoint(
        with_component_id(nodes, edges).select(
            F.col("node").alias("fingerprint"), "component_id"
        )
    )
    return skew_aware_join(fingerprints, components, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _bucket_key(variant: Column, *cols: Column | str) -> Column:
    """Hash ``cols`` and put the variant index in the low bits. Collisions only add candidates."""
    return F.shiftleft(F.xxhash64(*cols), 6).bitwiseOR(variant)


def _assign_buckets(
    nodes: DataFrame, variants: VariantMasks, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``bucket, node`` rows such that every close pair shares a bucket of bounded size."""
    variant_index = F.explode(F.sequence(F.lit(0), F.lit(len(variants.segments) - 1)))
    key = F.col("node").bitwiseAND(
        F.get(array_literal(variants.kept.tolist()), "variant")
    )
    bucket = _bucket_key(F.col("variant"), key).alias("bucket")
    members = nodes.withColumn("variant", variant_index).select(bucket, "node")

    # A variant covers at most two segment values, so counting those finds every oversized bucket.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    frequent_segments = (
        nodes.withColumn(
            "mask", F.explode(array_literal(np.unique(variants.segments).tolist()))
        )
        .groupBy("mask", F.col("node").bitwiseAND(F.col("mask")).alias("node"))
        .count()
        .where(F.col("count") > max_bucket_size // 2)
        .withColumn("variant", variant_index)
        .where(F.getbit("mask", "variant") == 1)
    )
    hot_buckets = checkpoint(
        frequent_segments.select(bucket, F.lit(True).alias("suspect")).distinct()
    )
    if hot_buckets.count() == 0:
        return members
    flagged = lookup_join(members, hot_buckets, "bucket", "left")
    hot_members = flagged.where("suspect").drop("suspect")
    other_members = flagged.where(F.col("suspect").isNull()).drop("suspect")
    return reduce(
        DataFrame.union,
        _split_oversized_buckets(hot_members, max_distance, max_bucket_size),
        other_members,
    )


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Split oversized buckets by assigning their varying bits round-robin to blocks.

    Every close pair matches on at least one block. The loop terminates because fewer bits vary
    after each round, and distinct fingerprints must differ in at least one bit.
    """
    varying_mask = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
    bit_masks = array_literal((1 << np.arange(FINGERPRINT_BITS)).tolist())
    varying_bits = F.filter(
        bit_masks, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == block_index
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    blocks = F.array(*map(build_block_mask, range(max_distance + 1))).alias("blocks")
    block_value = F.col("node").bitwiseAND(F.col("block"))
    sub_bucket = _bucket_key(
        F.col("bucket").bitwiseAND(FINGERPRINT_BITS - 1), "bucket", "block", block_value
    )
    while True:
        members = checkpoint(members)
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), varying_mask)
        oversized = checkpoint(
            sizes.where(F.col("size") > max_bucket_size).select("bucket", blocks)
        )
        if oversized.count() == 0:
            yield members
            return
        flagged = lookup_join(members, oversized, "bucket", "left")
        yield flagged.where(F.col("blocks").isNull()).drop("blocks")
        members = flagged.withColumn("block", F.explode("blocks"))
        members = members.select(sub_bucket.alias("bucket"), "node")


def _join_and_verify(
    variants: VariantMasks, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted buckets by comparing rows at increasing offsets, and verify each pair."""
    # Identical segments share all their variants. To avoid duplicates, only the first variant emits
    # such a pair; each of the others emits only the pairs that differ in its wildcard bit.
    is_first_variant = np.r_[True, variants.segments[1:] != variants.segments[:-1]]
    must_differ = np.where(is_first_variant, 0, variants.wildcards)
    for batch in rebatch_by_key(batches, "bucket", VARIANT_BATCH_SIZE):
        buckets = batch["bucket"].to_numpy()
        nodes = batch["node"].to_numpy()
        has_next = np.r_[buckets[1:] == buckets[:-1], False]
        forest = SpanningForest()
        rows = np.flatnonzero(has_next)
        offset = 1
        while len(rows):
            diff_bits = nodes[rows] ^ nodes[rows + offset]
            is_close = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            wildcard = must_differ[buckets[rows] & (FINGERPRINT_BITS - 1)]
            matched_rows = rows[is_close & (diff_bits & wildcard == wildcard)]
            forest.add(nodes[matched_rows], nodes[matched_rows + offset])
            rows = rows[has_next[rows + offset]]
            offset = offset + 1
        yield pa.record_batch(list(forest.stars()), ["node", "parent"])
