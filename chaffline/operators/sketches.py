"""Single-pass estimates using Spark's mergeable sketches, whose size is independent of the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.functions.labels import HAM_LABEL, SPAM_LABEL
from chaffline.functions.literals import array_literal
from chaffline.functions.text import tokenize
from chaffline.operators.curves import has_label_and_score
from chaffline.workspace import task_count

RANK_ACCURACY = 10_000
AUC_POINTS = 1_000
HLL_LG_K = 14


def score_quantiles(
    scored: DataFrame,
    score_col: str,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate score percentiles per group and label, with a rank error of at most 0.01%."""
    probabilities = array_literal(percentile / 100 for percentile in percentiles)
    percentile_array = F.array(*map(F.lit, percentiles)).alias("percentile")
    return (
        _class_quantiles(scored, score_col, group_cols, probabilities)
        .select(
            "*",
            F.inline(
                F.arrays_zip(percentile_array, F.col("quantiles").alias(score_col))
            ),
        )
        .select(*group_cols, "label", "percentile", "n_rows", score_col)
    )


def approx_roc_auc(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC from ``AUC_POINTS`` evenly spaced quantiles per class, with exact counts.

    Quantiles adapt to the score density. The error in each class's distribution is at most half a
    point's weight plus the rank error, so the AUC error is at most 0.0012.
    """
    midpoints = array_literal((point + 0.5) / AUC_POINTS for point in range(AUC_POINTS))
    points = _class_quantiles(scored, score_col, group_cols, midpoints).select(
        *group_cols, "label", "n_rows", F.explode("quantiles").alias("point")
    )
    is_spam = F.col("label") == SPAM_LABEL
    is_ham = F.col("label") == HAM_LABEL
    score_window = Window.partitionBy(*group_cols).orderBy("point")
    cumulative_ham = F.count_if(is_ham).over(score_window)
    tied_ham = F.count_if(is_ham).over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    group_metrics = (
        points.withColumn("ham_beaten", (cumulative_ham - tied_ham / 2) / AUC_POINTS)
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(is_spam, F.col("n_rows")).otherwise(0)).alias("n_pos"),
            F.max(F.when(is_ham, F.col("n_rows")).otherwise(0)).alias("n_neg"),
            F.avg(F.when(is_spam, F.col("ham_beaten"))).alias("auc"),
        )
    )
    return group_metrics.withColumn("auc", F.when(F.col("n_neg") > 0, F.col("auc")))


def vocabulary_growth(texts: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct token counts with HyperLogLog (about 1% error).

    The cumulative union reads one sketch per ``day``.
    """
    # Hash tokens first because the sketch ignores empty strings.
    token_hash = F.when(F.col("token").isNotNull(), F.xxhash64("token"))
    daily_sketches = (
        _coalesce_to_task_slots(texts)
        .select("day", F.explode_outer(tokenize("text")).alias("token"))
        .groupBy("day")
        .agg(F.hll_sketch_agg(token_hash, HLL_LG_K).alias("today"))
        .withColumn("so_far", F.hll_union_agg("today").over(Window.orderBy("day")))
    )

    def estimate_distinct(sketch: str) -> Column:
        # Union the sketch with itself so that the estimate does not depend on insertion order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(
            f"distinct_{sketch}"
        )

    return daily_sketches.select(
        "day", estimate_distinct("today"), estimate_distinct("so_far")
    )


def frequent_tokens(texts: DataFrame, min_share: float) -> DataFrame:
    """Return every token with at least ``min_share`` of all occurrences, and none below half that.

    A frequent-items sketch with ``k`` counters has an error of at most ``3.5 / k`` of the total, so
    the estimates are within ``min_share / 8``. The sketches are large, so they are merged in a
    two-level tree aggregation: no task receives more than about the square root of their number.
    """
    threshold = 0.75 * min_share
    n_counters = F.lit(math.ceil(28 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    merge_bucket = F.spark_partition_id() % math.isqrt(task_count(texts.sparkSession))
    sketch = F.call_function("approx_top_k_accumulate", F.col("token"), n_counters)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    top_tokens = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        _coalesce_to_task_slots(texts)
        .select(merge_bucket.alias("lane"), F.explode(tokenize("text")).alias("token"))
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_total"))
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(F.inline(top_tokens).alias("token", "n_estimate"), "n_total")
        .where(F.col("n_estimate") >= threshold * F.col("n_total"))
    )


def _class_quantiles(
    scored: DataFrame, score_col: str, group_cols: Sequence[str], probabilities: Column
) -> DataFrame:
    return (
        _coalesce_to_task_slots(scored.where(has_label_and_score(score_col)))
        .groupBy(*group_cols, "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(score_col, probabilities, RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
    )


def _coalesce_to_task_slots(df: DataFrame) -> DataFrame:
    """Coalesce so that sketches are built per task slot rather than per file split.

    This limits the number of partial sketches, which a single task must merge for each group.
    """
    return df.coalesce(task_count(df.sparkSession))
