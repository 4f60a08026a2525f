"""Apply linear models to feature vectors and to raw text.

A text's features are the mean of its word vectors, and the model is linear, so one weight per word
can be precomputed. A text's margin is then the mean of those weights plus the intercept. Scoring
never materialises a feature vector and runs entirely in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.functions.text import tokenize
from chaffline.functions.vectors import dot, is_finite_vector, prediction_columns
from chaffline.operators.embedding import WordVectors
from chaffline.operators.joins import (
    FIELD_BYTES,
    get_broadcast_threshold,
    lookup_join,
    measure_table_bytes,
)
from chaffline.operators.ranking import top_n_rows_per_group
from chaffline.workspace import task_count

COARSE_STEP = 2.0**-20
FINE_STEP = 2.0**-50

# Grouping and ranking tokens takes tens of times as much memory as the raw text.
TEXT_BYTES_PER_TASK = 8 * 1024 * 1024


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with margin ``intercept + dot(weights, features)``; positive is spam."""

    intercept: float
    weights: tuple[float, ...]


def score_features(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``; null where ``features`` is malformed."""
    is_valid = is_finite_vector("features", len(model.weights))
    margin = F.when(is_valid, dot("features", model.weights) + model.intercept)
    return df.withColumn("margin", margin).withColumns(prediction_columns())


def word_weights(vectors: WordVectors, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return ``word`` and one column per model: the dot product of word vector and weights."""
    for model in models.values():
        if vectors.n_words and len(model.weights) != vectors.width:
            raise ValueError(
                f"the model has {len(model.weights)} weights, but vectors are {vectors.width} wide"
            )
    return vectors.table.select(
        "word",
        *(dot("vector", model.weights).alias(name) for name, model in models.items()),
    )


def compute_text_margins(
    texts: DataFrame, vectors: WordVectors, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Replace the ``text`` column with one margin column per model. Null text gives null margins.

    The remaining columns are the grouping key and must identify the text. Grouping also
    deduplicates redeliveries: the mean over several copies of a text equals the mean over one, so
    the only shuffle carries a few numbers per message and no text.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    component_cols = {name: (f"_coarse_{name}", f"_fine_{name}") for name in models}
    weights = word_weights(vectors, models).select(
        "word",
        *(
            value.alias(col_name)
            for name in models
            for col_name, value in zip(
                component_cols[name], _split_for_exact_sum(F.col(name))
            )
        ),
    )
    occurrences = texts.select(
        *key_cols,
        F.col("text").isNotNull().alias("_readable"),
        F.explode_outer(tokenize("text")).alias("word"),
    )

    def aggregate_margin(name: str) -> Column:
        coarse, fine = (
            F.avg(F.coalesce(col_name, F.lit(0.0))) for col_name in component_cols[name]
        )
        return F.when(F.col("_readable"), coarse + fine + models[name].intercept).alias(
            name
        )

    weight_bytes = vectors.bytes_with(FIELD_BYTES * len(models))
    return (
        lookup_join(occurrences, weights, "word", "left", weight_bytes)
        .groupBy(*key_cols, "_readable")
        .agg(*map(aggregate_margin, models))
        .drop("_readable")
    )


def word_influence(
    texts: DataFrame, vectors: WordVectors, model: LinearModel
) -> DataFrame:
    """Return each word's total contribution to the margins of all texts; 0 for an unused word."""
    usage = (
        texts.select(tokenize("text").alias("tokens"))
        .select(
            F.array_size("tokens").alias("n_tokens"),
            F.explode_outer("tokens").alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            F.sum(F.try_divide(F.lit(1), "n_tokens")).alias("share"),
        )
    )
    return (
        word_weights(vectors, {"weight": model})
        .join(usage, "word", "left")
        .select(
            "word",
            "weight",
            F.coalesce("uses", F.lit(0)).alias("n_occurrences"),
            F.coalesce(F.col("weight") * F.col("share"), F.lit(0.0)).alias("influence"),
        )
    )


def top_contributing_words(
    texts: DataFrame,
    key: str,
    vectors: WordVectors,
    model: LinearModel,
    n: int,
    text_bytes: int | None = None,
) -> DataFrame:
    """Return the ``n`` words that contribute most to the margin of each text predicted as spam.

    ``texts`` must have one row per ``key``. A word's contribution (``push``) is its weight times
    its relative frequency in the text, so a text's contributions and the intercept sum to its
    ``margin``. Only positive contributions are returned.

    The partition count scales with the input size to keep task size bounded. Pass ``text_bytes``
    if an upper bound on the size of ``texts`` is cheaper to obtain than evaluating it.
    """
    spark = texts.sparkSession
    texts = texts.select(key, "text")
    if text_bytes is None:
        text_bytes = measure_table_bytes(texts)
    n_partitions = max(task_count(spark), math.ceil(text_bytes / TEXT_BYTES_PER_TASK))
    tokenized = texts.repartition(n_partitions, key).select(
        key, tokenize("text").alias("tokens")
    )
    occurrences = tokenized.select(
        key,
        F.array_size("tokens").alias("n_tokens"),
        F.explode_outer("tokens").alias("word"),
    )
    weights = word_weights(vectors, {"weight": model})
    weight_bytes = vectors.bytes_with(FIELD_BYTES)
    weighted = lookup_join(occurrences, weights, "word", "inner", weight_bytes)
    if weight_bytes > get_broadcast_threshold(spark):
        weighted = weighted.repartition(n_partitions, key)
    contributions = (
        weighted.groupBy(key, "word")
        .agg(F.sum(F.col("weight") / F.col("n_tokens")).alias("push"))
        .withColumn(
            "margin", F.sum("push").over(Window.partitionBy(key)) + model.intercept
        )
        .where((F.col("margin") > 0) & (F.col("push") > 0))
    )
    top_words = top_n_rows_per_group(
        contributions, [key], [F.round("push", 9).desc(), "word"], n
    )
    return top_words.select(key, "margin", "position", "word", "push")


def _split_for_exact_sum(weight: Column) -> tuple[Column, Column]:
    """Split a weight into coarse and fine fixed-point components that sum without rounding error.

    This makes sums independent of addition order. Identical texts get bit-identical scores under
    any partitioning, and so count as ties in ROC AUC.
    """
    coarse = F.rint(weight / COARSE_STEP) * COARSE_STEP
    return coarse, F.rint((weight - coarse) / FINE_STEP) * FINE_STEP
