"""Word vector tables and mean pooling of word vectors into text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.operators.joins import (
    FIELD_BYTES,
    get_broadcast_threshold,
    skew_aware_join,
)
from chaffline.operators.matrices import sum_rows_by_segment, to_list_array, to_matrix
from chaffline.operators.word_counts import VocabularySize, word_counts
from chaffline.workspace import checkpoint

FLOAT_BYTES = 4


@dataclass(frozen=True)
class WordVectors:
    """A ``word, vector`` table with one row per word, plus statistics to pick a join strategy."""

    table: DataFrame
    width: int
    n_words: int
    word_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, width_if_empty: int = 0) -> WordVectors:
        """Compute size statistics in one pass and check that all vectors have the same width."""
        width = F.array_size("vector")
        n_words, word_bytes, min_width, max_width = table.agg(
            F.count("*"), F.sum(F.octet_length("word")), F.min(width), F.max(width)
        ).collect()[0]
        if min_width != max_width:
            raise ValueError(
                f"word vectors are between {min_width} and {max_width} values wide"
            )
        return cls(
            table, max_width if n_words else width_if_empty, n_words, word_bytes or 0
        )

    def bytes_with(self, bytes_per_word: int) -> int:
        """Estimate the size in bytes of a lookup table with the given payload per word."""
        return self.word_bytes + self.n_words * (FIELD_BYTES + bytes_per_word)

    def can_broadcast(self) -> bool:
        """Return whether the vectors fit within the broadcast threshold."""
        broadcast_threshold = get_broadcast_threshold(self.table.sparkSession)
        return self.bytes_with(FLOAT_BYTES * self.width) <= broadcast_threshold


def mean_vectors(texts_df: DataFrame, vectors: WordVectors) -> DataFrame:
    """Replace ``tokens`` with ``features``, the double-precision mean of their word vectors.

    Out-of-vocabulary tokens count as zero vectors, and a text without tokens gets a zero vector.
    Vectors within the broadcast threshold are looked up map-side; a larger table is partly joined.
    """
    if not vectors.can_broadcast():
        return _mean_vectors_by_join(texts_df, vectors)
    averager = BroadcastVectorAverager(vectors)

    @F.arrow_udf("array<double>")
    def mean_vector(tokens: pa.Array) -> pa.Array:
        return to_list_array(averager(tokens))

    return texts_df.withColumn("features", mean_vector("tokens")).drop("tokens")


class BroadcastVectorAverager:
    """Callable that maps token lists to mean vectors on executors, using broadcast word vectors."""

    def __init__(self, vectors: WordVectors) -> None:
        if not vectors.can_broadcast():
            raise ValueError(
                f"{vectors.n_words} word vectors are over the broadcast budget"
            )
        arrow_table = vectors.table.select("word", "vector").toArrow()
        # Append a row of zeros for out-of-vocabulary tokens.
        padded = np.pad(
            to_matrix(arrow_table["vector"], vectors.width), ((0, 1), (0, 0))
        )
        sc = vectors.table.sparkSession.sparkContext
        self._shared = sc.broadcast((arrow_table["word"].combine_chunks(), padded))

    def __call__(self, tokens: pa.Array) -> np.ndarray:
        words, matrix = self._shared.value
        indices = (
            pc.index_in(tokens.flatten(), value_set=words)
            .fill_null(len(words))
            .to_numpy()
        )
        lengths = tokens.value_lengths().fill_null(0).to_numpy()
        return (
            sum_rows_by_segment(matrix, indices, lengths)
            / np.maximum(lengths, 1)[:, None]
        )

    def close(self) -> None:
        """Destroy the broadcast variable. Call this only when no query plan still needs it."""
        self._shared.destroy()


def _mean_vectors_by_join(texts_df: DataFrame, vectors: WordVectors) -> DataFrame:
    """Broadcast the vectors of as many frequent words as fit, and join only the rare tokens."""
    indexed_df = checkpoint(
        texts_df.withColumn("_text", F.monotonically_increasing_id())
    )
    counts_df = checkpoint(word_counts(indexed_df))
    broadcast_threshold = get_broadcast_threshold(texts_df.sparkSession)
    broadcast_vocab = VocabularySize.measure(counts_df).within(
        broadcast_threshold, FLOAT_BYTES * vectors.width
    )
    frequent_words_df = F.broadcast(
        counts_df.where(F.col("count") >= broadcast_vocab.min_count).select("word")
    )

    tokens_df = indexed_df.select("_text", F.explode("tokens").alias("word"))
    if broadcast_vocab.n_words:
        tokens_df = tokens_df.join(frequent_words_df, "word", "left_anti")
    rare_sums_df = (
        skew_aware_join(tokens_df, vectors.table, "word")
        .groupBy("_text")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("_rare"))
    )
    joined_df = indexed_df.join(rare_sums_df, "_text", "left").withColumn(
        "_n", F.array_size("tokens")
    )

    frequent_vectors = WordVectors.measure(
        vectors.table.join(frequent_words_df, "word"), vectors.width
    )
    combined_mean = F.zip_with(
        "features", "_rare", lambda mean, rare_sum: mean + rare_sum / F.col("_n")
    )
    features = F.when(F.col("_rare").isNull(), F.col("features")).otherwise(
        combined_mean
    )
    means_df = mean_vectors(joined_df, frequent_vectors).withColumn(
        "features", features
    )
    return means_df.drop("_text", "_rare", "_n")
