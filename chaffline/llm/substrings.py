"""Remove every passage that occurs more than once in a corpus, using seed-and-extend matching.

1. **Seed.** Winnowing (Schleimer et al., 2003) selects an anchor in every window of words, about
   one per ten words. Only anchor hashes and positions are shuffled to find the shared anchors.
2. **Extend.** Occurrences of a shared anchor are grouped with their context words and extended to
   the left and right. Matches shorter than a window are dropped.
3. **Merge.** Overlapping matches in a document are merged into maximal repeats and removed.

Identical windows have identical anchors, so no repeat is missed. To handle skew, occurrences of a
very frequent anchor are salted into buckets (the ``lane`` column) that are extended independently.
Matches across buckets are then found by comparing one hash per distinct window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaffline.llm.anchors import (
    Anchors,
    SeedContexts,
    deduplicate_windows,
    extend_matches,
    extract_context_text,
    parse_seed_contexts,
    select_anchors,
)
from chaffline.llm.batches import (
    to_binary_array,
    slice_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    temp_column_name,
    configure_arrow_batch_size,
    rebatch_by_key,
    with_arrow_columns,
)
from chaffline.llm.words import split_words
from chaffline.workspace import checkpoint

OCCURRENCES_AT_ONCE = 8192

# Rows are keyed by id and text hash, since ids may be null or non-unique.
ROW_KEY = ["row_id", "row_hash"]
ROW_SCHEMA = "row_id bigint, row_hash int"
RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: int, stop: int>>, "
    "kept_text binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_words`` is the minimum repeat length. The other fields affect only performance."""

    min_words: int = 35
    seed_words: int = 16
    lane_occurrences: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words < self.min_words or self.lane_occurrences < 1:
            raise ValueError(
                "a seed must be shorter than a repeat, and a lane must hold something"
            )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeats`` and ``kept_text`` to rows of ``doc_id, text``.

    Text is split on ASCII whitespace. A word is removed if it belongs to a window that also occurs
    elsewhere in the input, including in the same text. All occurrences are removed, even the first.
    ``repeats`` lists the removed word ranges, and ``kept_text`` is the remaining text with its
    original spacing.

    Null and empty texts have no words and are unchanged; long texts are searched in full. Duplicate
    rows match each other, so their windows are removed from every copy. Ids may be null or
    non-unique. Other columns are preserved unless a result column replaces them. Empty input
    returns an empty DataFrame. Words are compared by 64-bit hashes.
    """
    configure_arrow_batch_size(docs.sparkSession)
    key_cols = {name: temp_column_name() for name in ROW_KEY}
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    keyed_docs = docs.withColumns(
        {key_cols["row_id"]: row_id, key_cols["row_hash"]: F.hash("text")}
    )

    def join_annotations(
        annotations_df: DataFrame, col_name: str, how: str
    ) -> DataFrame:
        # Both joins use the same columns, so Spark shuffles the texts once and reuses the exchange.
        return keyed_docs.join(
            annotations_df.toDF(*key_cols.values(), col_name),
            list(key_cols.values()),
            how,
        )

    seeds_col = temp_column_name()
    spans_col = temp_column_name()
    shared_seeds = _find_shared_seeds(
        keyed_docs.select(*key_cols.values(), "text").toDF(*ROW_KEY, "text"), search
    )
    occurrences = join_annotations(shared_seeds, seeds_col, "inner").mapInArrow(
        partial(_extract_occurrences, search, [*key_cols.values(), "text", seeds_col]),
        f"{ROW_SCHEMA}, position int, lane int, meeting bigint, n_left int, flanks binary",
    )
    docs_with_spans = join_annotations(
        _find_matching_spans(occurrences, search), spans_col, "left"
    )
    result = with_arrow_columns(
        docs_with_spans, ["text", spans_col], RESULT_SCHEMA, _cut
    ).drop(*key_cols.values(), spans_col)
    kept_text = F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string"))
    return result.withColumn("kept_text", kept_text)


def _find_shared_seeds(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """For each row, collect the position and salt of every anchor that also occurs elsewhere."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, search), f"{ROW_SCHEMA}, position int, anchor bigint"
    )
    # Recomputing the anchors is cheaper than materializing them. Their counts are checkpointed,
    # which lets Spark split the join partitions that are skewed by very frequent anchors.
    counts = checkpoint(anchors.groupBy("anchor").count().where(F.col("count") > 1))
    n_salts = F.ceil(F.col("count") / search.lane_occurrences)
    hashed_salt = 1 + F.pmod(F.xxhash64(*ROW_KEY, "position"), n_salts)
    salt = F.when(n_salts > 1, hashed_salt).otherwise(0).cast("int").alias("lane")
    shared_anchors = anchors.join(counts, "anchor")
    return shared_anchors.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("position", salt))
    )


def _find_matching_spans(
    occurrences: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """For each row, collect the word ranges that also occur elsewhere."""
    candidates = (
        occurrences.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            partial(_matches, search),
            f"{ROW_SCHEMA}, start int, stop int, window bigint",
        )
    )
    # A span with a window hash is confirmed only if another salt bucket emits the same hash.
    span_hash = F.xxhash64(*ROW_KEY, "start", "stop")
    n_buckets = F.count("*").over(Window.partitionBy(F.coalesce("window", span_hash)))
    confirmed = candidates.withColumn(
        "sure", F.col("window").isNull() | (n_buckets > 1)
    ).where("sure")
    return confirmed.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "stop")))


def _extract_anchors(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        anchors = select_anchors(
            split_words(batch["text"]), search.min_words, search.seed_words
        )
        positions = anchors.positions.astype(np.int32)
        yield _build_keyed_batch(
            batch, anchors.texts, position=positions, anchor=anchors.hashes
        )


def _extract_occurrences(
    search: RepeatSearchConfig, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    renamed_batches = (
        batch.select(columns).rename_columns([*ROW_KEY, "text", "seeds"])
        for batch in batches
    )
    for batch in _slice_batches(renamed_batches):
        words = split_words(batch["text"])
        all_anchors = select_anchors(words, search.min_words, search.seed_words)
        positions, salts = (
            field.to_numpy() for field in batch["seeds"].flatten().flatten()
        )
        text_indices = batch["seeds"].value_parent_indices().to_numpy()
        shared_indices = np.searchsorted(
            words.bounds[all_anchors.texts] + all_anchors.positions,
            words.bounds[text_indices] + positions,
        )
        anchors = Anchors(*(field[shared_indices] for field in all_anchors))
        yield _build_keyed_batch(
            batch,
            text_indices,
            position=positions,
            lane=salts,
            meeting=anchors.hashes + salts,
            n_left=anchors.n_left.astype(np.int32),
            flanks=extract_context_text(words, anchors, search.seed_words),
        )


def _matches(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_span_batch(
        batch: pa.RecordBatch, indices, n_left, n_right, window_hashes
    ) -> pa.RecordBatch:
        positions = batch["position"].to_numpy()[indices]
        bounds = np.array(
            [positions - n_left, positions + search.seed_words + n_right], np.int32
        )
        return _build_keyed_batch(
            batch, indices, start=bounds[0], stop=bounds[1], window=window_hashes
        )

    # Salt buckets are only oversized when entire rows are duplicated. Splitting one is safe, since
    # the parts behave as two separate buckets.
    max_batch_rows = 4 * search.lane_occurrences + OCCURRENCES_AT_ONCE
    for batch in rebatch_by_key(
        batches, "meeting", OCCURRENCES_AT_ONCE, max_batch_rows
    ):
        salted_keys = batch["meeting"].to_numpy()
        salts = batch["lane"].to_numpy()
        context_words = search.min_words - search.seed_words
        contexts = parse_seed_contexts(
            batch["flanks"], batch["n_left"].to_numpy(), context_words
        )
        indices, n_left, n_right = extend_matches(salted_keys, contexts)
        yield build_span_batch(
            batch, indices, n_left, n_right, pa.nulls(len(indices), pa.int64())
        )
        if len(salted_rows := np.flatnonzero(salts)):
            salted_contexts = SeedContexts(
                contexts.left[salted_rows], contexts.right[salted_rows]
            )
            indices, *windows = deduplicate_windows(
                salted_keys[salted_rows],
                (salted_keys - salts)[salted_rows],
                salted_contexts,
            )
            yield build_span_batch(batch, salted_rows[indices], *windows)


def _cut(texts: pa.Array, spans: pa.Array) -> list:
    words, (data, offsets) = split_words(texts), to_bytes_and_offsets(texts)
    text_indices = spans.value_parent_indices().to_numpy()
    # Use global word offsets with a gap between texts, so that spans never merge across texts.
    word_offsets = words.bounds + np.arange(len(texts) + 1)
    starts, stops = (
        np.sort(word_offsets[text_indices] + field.to_numpy())
        for field in spans.flatten().flatten()
    )
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts, stops = np.r_[starts[:1], starts[gaps + 1]], np.r_[stops[gaps], stops[-1:]]
    bounds = np.searchsorted(starts, word_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ranges = [
        (endpoints - word_offsets[text_indices]).astype(np.int32)
        for endpoints in (starts, stops)
    ]
    repeats = pa.StructArray.from_arrays(ranges, ["start", "stop"])

    byte_starts = words.starts[starts - text_indices]
    byte_stops = np.minimum(
        np.r_[words.starts, len(data)][stops - text_indices], offsets[text_indices + 1]
    )
    lengths = np.diff(
        np.r_[0, np.stack((byte_starts, byte_stops), axis=1).ravel(), len(data)]
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return [
        words.counts,
        np.diff(lengths_to_offsets(stops - starts)[bounds]),
        pa.ListArray.from_arrays(bounds.astype(np.int32), repeats),
        to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(byte_stops - byte_starts)[bounds]
        ),
    ]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(indices) for name in ROW_KEY}, **columns}
    )
