"""Text classifier that tokenizes, averages word vectors and applies logistic regression."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.functions.labels import is_binary
from chaffline.functions.text import tokenize
from chaffline.functions.vectors import prediction_columns
from chaffline.operators.blocks import ExampleBlocks, example_blocks
from chaffline.operators.embedding import (
    BroadcastVectorAverager,
    WordVectors,
    mean_vectors,
)
from chaffline.operators.joins import measure_table_bytes
from chaffline.operators.logistic import fit_logistic
from chaffline.operators.matrices import to_matrix
from chaffline.operators.scoring import LinearModel, compute_text_margins
from chaffline.operators.skip_gram import SkipGram, fit_word_vectors
from chaffline.workspace import cached, checkpoint

# The features of short messages can be up to ten times the size of their text.
MIN_TEXT_BYTES_PER_TASK = 1024 * 1024
MAX_TEXT_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True, order=True)
class Hyperparameters:
    """The hyperparameters tuned by grid search."""

    vector_size: int
    reg_param: float


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model that scores raw text. ``settings`` records how it was trained."""

    vectors: WordVectors
    model: LinearModel
    settings: dict[str, Any] = field(default_factory=dict)

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``margin``, ``probability`` and ``prediction``; null for null text.

        The other columns must form a key for the text. Rows with the same key are deduplicated.
        """
        margins_df = compute_text_margins(
            texts_df, self.vectors, {"margin": self.model}
        )
        return margins_df.withColumns(prediction_columns())

    def score_each(self, texts_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but does not require a unique key and preserves duplicate rows."""
        return self.score(
            texts_df.withColumn("_row", F.monotonically_increasing_id())
        ).drop("_row")


def fit_classifier(
    examples: DataFrame, params: Hyperparameters, options: SkipGram = SkipGram()
) -> TextClassifier:
    """Train word vectors and then a logistic regression model on ``text`` and ``label``."""
    with cached(
        tokenize_labelled_examples(
            repartition_for_training(examples.select("text", "label"))
        )
    ) as sentences:
        vectors = fit_word_vectors(sentences, params.vector_size, options)
        with sentence_blocks(sentences, vectors) as blocks:
            (fit,) = fit_logistic(blocks, [params.reg_param])
    settings = {**asdict(params), **asdict(options), "n_train": fit.n_rows}
    # Checkpoint because MLlib returns the vectors as literals, which would bloat downstream plans.
    return TextClassifier(
        replace(vectors, table=checkpoint(vectors.table)), fit.model, settings
    )


def repartition_for_training(examples: DataFrame) -> DataFrame:
    """Repartition the examples evenly, choosing the partition count from their size in bytes.

    Training makes many passes over the data. With the source partitioning, each pass would launch
    a task for every few small files and wait on the straggler that reads the largest file.
    """
    size_bytes = measure_table_bytes(examples)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(size_bytes / (n_cores * MAX_TEXT_BYTES_PER_TASK))
    return examples.repartition(
        max(1, min(n_waves * n_cores, size_bytes // MIN_TEXT_BYTES_PER_TASK))
    )


def tokenize_labelled_examples(examples: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens``, dropping rows with null text or without a 0 or 1 label."""
    valid_df = examples.where(F.col("text").isNotNull() & is_binary("label"))
    return valid_df.withColumn("tokens", tokenize("text")).drop("text")


@contextmanager
def sentence_blocks(
    sentences: DataFrame, vectors: WordVectors, precision: type = np.float32
) -> Iterator[ExampleBlocks]:
    """Cache the sentences' mean vectors as training blocks. Single precision halves their size."""
    with ExitStack() as stack:
        if vectors.can_broadcast():
            column, to_features = "tokens", stack.enter_context(
                closing(BroadcastVectorAverager(vectors))
            )
        else:
            sentences = mean_vectors(sentences, vectors)
            column, to_features = "features", partial(to_matrix, width=vectors.width)
        yield stack.enter_context(
            example_blocks(
                sentences,
                vectors.width,
                column,
                lambda lists: to_features(lists).astype(precision, "C"),
            )
        )
