"""Exact token statistics for a ``text`` column. Counts are pre-aggregated before every shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.functions.labels import SPAM_LABEL
from chaffline.functions.text import tokenize
from chaffline.operators.embedding import WordVectors
from chaffline.operators.joins import FIELD_BYTES, lookup_join
from chaffline.operators.ranking import top_n_rows, with_row_number


def build_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Return frequent tokens with their counts, indexed from 0 by descending count, then word."""
    # Emit each token once per occurrence (term frequency) and once per record (document frequency).
    combined_tokens = F.concat("tokens", F.array_distinct("tokens"))
    is_occurrence = F.col("pos") < F.col("n_tokens")
    counts = (
        texts.select(tokenize("text").alias("tokens"))
        .select(
            F.array_size("tokens").alias("n_tokens"),
            F.posexplode(combined_tokens).alias("pos", "word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_records"),
        )
        .where(F.col("n_occurrences") >= min_count)
    )
    return with_row_number(
        counts, [F.desc("n_occurrences"), "word"], "word_index", first=0
    )


def context_pairs(records: DataFrame, window: int, min_count: int) -> DataFrame:
    """Count how often ``target`` follows ``source`` within the window, and the share in spam.

    Each token array is zipped with a shifted copy per distance, so the cost is linear in its length.
    """
    shifted = F.slice("source", F.col("distance") + 1, F.array_size("source")).alias(
        "target"
    )
    distances = F.explode(F.sequence(F.lit(1), F.lit(window))).alias("distance")
    return (
        records.select("label", tokenize("text").alias("source"))
        .select("label", "source", distances)
        .select("label", F.inline(F.arrays_zip("source", shifted)))
        .where((F.col("source") != "") & (F.col("target") != ""))
        .groupBy("source", "target")
        .agg(F.count("*").alias("n_occurrences"), F.avg("label").alias("spam_share"))
        .where(F.col("n_occurrences") >= min_count)
    )


def top_spam_words(records: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` words by spam record count, with the spam share of their records."""
    word_stats = (
        records.select(
            "label", F.explode(F.array_distinct(tokenize("text"))).alias("word")
        )
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count_if(F.col("label") == SPAM_LABEL).alias("n_spam"),
            F.avg("label").alias("spam_share"),
        )
        .where(F.col("n_spam") > 0)
    )
    return top_n_rows(word_stats, [F.desc("n_spam"), "word"], n)


def vocabulary_coverage(
    texts: DataFrame, vectors: WordVectors, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute out-of-vocabulary statistics per group. Rows with the same ``key`` count once.

    One scan feeds two grouping sets: per text, where counts are divided by the number of copies,
    and per out-of-vocabulary word.
    """
    occurrences = texts.select(
        *group_cols, key, F.posexplode_outer(tokenize("text")).alias("pos", "word")
    )
    known_words = vectors.table.select("word", F.lit(True).alias("known"))
    joined = lookup_join(
        occurrences, known_words, "word", "left", vectors.bytes_with(FIELD_BYTES)
    )
    is_unknown = F.col("known").isNull() & F.col("word").isNotNull()
    joined = joined.withColumn("unknown_word", F.when(is_unknown, F.col("word")))

    grouped = joined.groupingSets(
        [[*group_cols, key], [*group_cols, "unknown_word"]],
        *group_cols,
        key,
        "unknown_word",
    )
    counts = grouped.agg(
        (F.grouping(key) == 0).alias("is_text"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("copies"),
        F.count("pos").alias("tokens"),
        F.count_if(is_unknown).alias("unknown"),
    )

    def sum_deduplicated(name: str):
        return F.sum(F.when(F.col("is_text"), F.expr(f"{name} div copies")))

    return counts.groupBy(*group_cols).agg(
        F.count_if("is_text").alias("n_messages"),
        sum_deduplicated("tokens").alias("n_tokens"),
        sum_deduplicated("unknown").alias("n_unknown"),
        F.count("unknown_word").alias("n_unknown_words"),
        F.count_if(F.col("is_text") & (F.col("tokens") == F.col("unknown"))).alias(
            "n_blind"
        ),
    )
