"""Train convolutional classifiers on all labelled texts using iterative parameter mixing.

In each epoch, every shard trains on its own texts from the same initial weights, and Spark averages
the deltas, weighted by each shard's text count (McDonald et al., 2010). The driver collects only
counts and weights, whose size is fixed by the architecture.

The same passes train one network per held-out fold and a final network on all folds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.llm.labelled_texts import LabelledTexts
from chaffline.llm.text_cnn import (
    CnnConfig,
    AdaGradTrainer,
    TokenizedTexts,
    TextCnn,
    log_count_ratios,
    merged_uses,
    count_row_usage,
)
from chaffline.workspace import cached, checkpoint

# Nearly every embedding table row is used, so usage counts are shuffled as compressed dense chunks.
ROWS_PER_CHUNK = 4096

# Deltas are shuffled as runs of consecutive values of a trainer's state, one column per value.
DELTA_COLUMNS = [f"change_{offset}" for offset in range(8)]


def cross_fit(texts: LabelledTexts, config: CnnConfig) -> tuple[TextCnn, DataFrame]:
    """Return the network trained on all texts and out-of-fold ``lang, label, margin`` per text."""
    states = [
        AdaGradTrainer.start(config, ratios).state
        for ratios in _compute_log_count_ratios(texts, config)
    ]
    for epoch in range(config.epochs):
        _run_epoch(texts, config, states, epoch)
    return AdaGradTrainer(config, states[-1]).network, _out_of_fold_margins(
        texts, config, states[:-1]
    )


def _compute_log_count_ratios(
    texts: LabelledTexts, config: CnnConfig
) -> Iterator[np.ndarray]:
    """Yield each network's naive Bayes log-count ratios from exact counts on its training folds."""
    n_folds = len(texts.counts)
    n_rows = 1 << config.table_bits

    def count_usage(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usage_by_fold = np.zeros((n_folds, 3, n_rows), np.int32)
        for _, tokenized, labels, folds in _parse_blocks(blocks, config):
            for fold in np.unique(folds):
                fold_idx = np.flatnonzero(folds == fold)
                count_row_usage(
                    tokenized.take(fold_idx),
                    labels[fold_idx],
                    config,
                    usage_by_fold[fold],
                )
        for start in range(0, n_rows, ROWS_PER_CHUNK):
            yield pack_chunk(start, usage_by_fold[:, :, start : start + ROWS_PER_CHUNK])

    def pack_chunk(start: int, usage: np.ndarray) -> pa.RecordBatch:
        compressed, n_bytes = _compress_array(usage.astype(np.int64, "C"))
        return pa.record_batch(
            {"low": [start], "packed": [compressed], "n_bytes": [n_bytes]}
        )

    def unpack_chunk(row: Mapping) -> np.ndarray:
        return _decompress_array(row["packed"], row["n_bytes"], np.int64).reshape(
            n_folds, 3, -1
        )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        total = reduce(merged_uses, map(unpack_chunk, chunks.to_pylist()))
        return pa.table(pack_chunk(chunks["low"][0].as_py(), total))

    schema = "low bigint, packed binary, n_bytes bigint"
    totals = (
        texts.map_shards(count_usage, schema)
        .groupBy("low")
        .applyInArrow(merge_chunks, schema)
        .collect()
    )
    for held_out in range(n_folds + 1):
        usage, train_mask = (
            np.zeros((3, n_rows), np.int64),
            np.arange(n_folds) != held_out,
        )
        for row in totals:
            usage[:, row.low : row.low + ROWS_PER_CHUNK] = reduce(
                merged_uses, unpack_chunk(row)[train_mask]
            )
        yield log_count_ratios(usage)


def _run_epoch(
    texts: LabelledTexts, config: CnnConfig, states: list[np.ndarray], epoch: int
) -> None:
    """Train for one epoch, updating each state in place by the weighted mean of shard deltas."""
    train_counts = texts.counts.sum(axis=0) - np.pad(texts.counts, ((0, 1), (0, 0)))

    def train_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([config.seed, epoch])
        initial_states = broadcast_states.value
        trainers = [
            AdaGradTrainer(config, _decompress_array(*initial))
            for initial in initial_states
        ]
        n_seen = np.zeros(len(trainers), np.int64)
        for _, tokenized, labels, folds in _parse_blocks(blocks, config):
            for held_out, trainer in enumerate(trainers):
                train_idx = np.flatnonzero(folds != held_out)
                if len(train_idx) and not epoch and not n_seen[held_out]:
                    n_negative, n_positive = train_counts[held_out]
                    trainer.centre(
                        tokenized.take(train_idx), n_positive, n_negative + n_positive
                    )
                trainer.learn(tokenized, labels, rng.permutation(train_idx))
                n_seen[held_out] += len(train_idx)
        for held_out in np.flatnonzero(n_seen):
            delta = trainers[held_out].state
            delta -= _decompress_array(*initial_states[held_out])
            delta *= n_seen[held_out] / train_counts[held_out].sum()
            runs = np.pad(delta, (0, -len(delta) % len(DELTA_COLUMNS))).reshape(
                -1, len(DELTA_COLUMNS)
            )
            nonzero_idx = np.flatnonzero(runs.any(axis=1)).astype(np.int32)
            columns = [
                np.full_like(nonzero_idx, held_out),
                nonzero_idx,
                *runs[nonzero_idx].T,
            ]
            yield pa.record_batch(columns, ["network", "run", *DELTA_COLUMNS])

    schema = ", ".join(
        ["network int", "run int", *(f"{name} float" for name in DELTA_COLUMNS)]
    )
    sum_exprs = [F.sum(name).cast("float").alias(name) for name in DELTA_COLUMNS]
    with _shared(texts, states) as broadcast_states:
        grouped_deltas = (
            texts.map_shards(train_shard, schema)
            .repartition("run")
            .groupBy("run", "network")
        )
        with cached(grouped_deltas.agg(*sum_exprs)) as mean_deltas:
            for held_out, state in enumerate(states):
                network_deltas = (
                    mean_deltas.where(F.col("network") == held_out)
                    .drop("network")
                    .toArrow()
                )
                for offset, name in enumerate(DELTA_COLUMNS):
                    indices = (
                        network_deltas["run"].to_numpy().astype(np.int64)
                        * len(DELTA_COLUMNS)
                        + offset
                    )
                    in_bounds = indices < len(state)
                    state[indices[in_bounds]] += network_deltas[name].to_numpy()[
                        in_bounds
                    ]


def _out_of_fold_margins(
    texts: LabelledTexts, config: CnnConfig, states: list[np.ndarray]
) -> DataFrame:
    def score_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = [
            AdaGradTrainer(config, _decompress_array(*state)).network
            for state in broadcast_states.value
        ]
        for block, tokenized, _, folds in _parse_blocks(blocks, config):
            margins = np.zeros(len(folds))
            for fold in np.unique(folds):
                held_out_idx = np.flatnonzero(folds == fold)
                margins[held_out_idx] = networks[fold].margins(
                    tokenized.take(held_out_idx)
                )
            yield block.select(["lang", "label"]).append_column(
                "margin", pa.array(margins)
            )

    with _shared(texts, states) as broadcast_states:
        return checkpoint(
            texts.map_shards(score_shard, "lang string, label boolean, margin double")
        )


def _parse_blocks(
    blocks: Iterable[pa.RecordBatch], config: CnnConfig
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray, np.ndarray]]:
    """Yield each block with its tokenized texts, labels and folds."""
    for block in blocks:
        labels, folds = (
            block[name].to_numpy(zero_copy_only=False) for name in ("label", "fold")
        )
        yield block, TokenizedTexts.parse(
            block["text"], config.table_bits
        ), labels, folds


@contextmanager
def _shared(texts: LabelledTexts, states: list[np.ndarray]) -> Iterator[Broadcast]:
    """Broadcast the states for one pass, compressed because they are mostly zeros."""
    broadcast_states = texts.blocks.sparkSession.sparkContext.broadcast(
        [*map(_compress_array, states)]
    )
    try:
        yield broadcast_states
    finally:
        broadcast_states.destroy()


def _compress_array(values: np.ndarray) -> tuple[bytes, int]:
    return pa.compress(values.ravel(), "zstd", asbytes=True), values.nbytes


def _decompress_array(
    compressed: bytes, n_bytes: int, dtype: type = np.float32
) -> np.ndarray:
    return np.require(
        np.frombuffer(pa.decompress(compressed, n_bytes, "zstd"), dtype), None, "W"
    )
