"""Exact threshold metrics: ROC AUC, ROC curve points, average precision and the best F1 score.

All of them need cumulative counts in score order. The input is read once and aggregated to counts
per group and distinct score, so frequent scores cannot cause skew. A window over all of a
classifier's scores would still run in one task, so scores are bucketed into quantile bands. One
window runs within each band, and a second over the band totals adds the counts of higher bands.
Bands only balance the load: the result does not depend on their boundaries.

A row is valid if its ``label`` is 0 or 1 and it has a score. Higher scores indicate label 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.functions.labels import HAM_LABEL, SPAM_LABEL, is_binary
from chaffline.operators.bands import with_score_bands
from chaffline.operators.ranking import top_n_rows_per_group
from chaffline.workspace import checkpoint


def has_label_and_score(score: str) -> Column:
    """Check that a row has a binary label and a score that is neither null nor NaN."""
    return is_binary("label") & F.col(score).isNotNull() & ~F.isnan(score)


def roc_auc(
    scored: DataFrame,
    score: str,
    by: Sequence[str] = (),
    also_count: Mapping[str, Column] | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``auc`` per group, including groups with no valid rows.

    ``auc`` is the fraction of spam/ham pairs ranked correctly, with ties counting as half; it is
    null unless both classes are present. ``also_count`` maps output names to extra conditions to
    count in the same pass. ``once_per`` names an id column used to deduplicate rows in a group.
    """
    count_cols = ["n_pos", "n_neg", *(also_count or ())]
    counts_df = _with_band_key(
        _banded_threshold_counts(scored, score, by, also_count, once_per), by
    )

    # "lead" is the number of concordant pairs minus the number of discordant pairs. The window
    # frame includes the current score, so tied pairs cancel out.
    pos = F.col("n_pos").cast("double")
    neg = F.col("n_neg").cast("double")
    band_window = Window.partitionBy("lane", *by, "band").orderBy(F.desc("threshold"))
    net_pairs_in_band = neg * F.sum("n_pos").over(band_window) - pos * F.sum(
        "n_neg"
    ).over(band_window)
    net_pairs_across_bands = neg * _sum_over_higher_bands(
        "n_pos", by
    ) - pos * _sum_over_higher_bands("n_neg", by)
    totals_df = (
        counts_df.withColumn("lead", net_pairs_in_band)
        .groupBy("lane", *by, "band")
        .agg(*_sum_columns("lead", *count_cols))
        .withColumn("lead", F.col("lead") + net_pairs_across_bands)
        .groupBy(*by)
        .agg(*_sum_columns("lead", *count_cols))
    )
    auc = F.try_divide(pos * neg + F.col("lead"), 2 * pos * neg)
    return totals_df.select(*by, *count_cols, auc.alias("auc"))


def roc_auc_with_error(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC and its standard error per group (DeLong, DeLong and Clarke-Pearson, 1988).

    A row's placement value is the fraction of the other class it is ranked correctly against. The
    mean placement value of either class equals the AUC, and their variances give the standard
    error, which is null unless each class has at least two rows.
    """
    counts_df = _cumulative_counts(scored, score, by)
    pos, neg = F.col("n_pos"), F.col("n_neg")
    spam_placement = 1 - F.try_divide(F.col("fp") - neg / 2, "all_neg")
    ham_placement = F.try_divide(F.col("tp") - pos / 2, "all_pos")

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    def variance_of_mean(value: Column, weight: Column) -> Column:
        # Floating-point error can make a zero variance slightly negative.
        population_variance = F.abs(
            weighted_mean(value * value, weight) - weighted_mean(value, weight) ** 2
        )
        return F.try_divide(population_variance, F.sum(weight) - 1)

    variance = variance_of_mean(spam_placement, pos) + variance_of_mean(
        ham_placement, neg
    )
    return counts_df.groupBy(*by).agg(
        *_sum_columns("n_pos", "n_neg"),
        weighted_mean(spam_placement, pos).alias("auc"),
        F.sqrt(variance).alias("std_error"),
    )


def roc_points(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve, with one point per distinct score and no added endpoints."""
    return _cumulative_counts(scored, score, by).select(
        *by, "threshold", "tp", "fp", *_roc_rate_columns()
    )


def average_precision(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean of the precision at each spam row's score, without interpolation."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    mean_precision = F.try_divide(F.sum(F.col("n_pos") * precision), F.sum("n_pos"))
    return (
        _cumulative_counts(scored, score, by)
        .groupBy(*by)
        .agg(
            F.sum(F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
            F.sum("n_pos").alias("n_pos"),
            mean_precision.alias("average_precision"),
        )
    )


def best_f1_threshold(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the threshold that maximizes F1 in each group with spam; ties go to the highest."""
    # Skip ham-only scores: lowering the threshold to one of them only adds false positives.
    candidates_df = (
        _cumulative_counts(scored, score, by)
        .where(F.col("n_pos") > 0)
        .select(
            *by,
            "threshold",
            "tp",
            "fp",
            (F.col("all_pos") - F.col("tp")).alias("fn"),
            (2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("all_pos"))).alias(
                "f1"
            ),
        )
    )
    best_df = top_n_rows_per_group(
        candidates_df, by, [F.desc("f1"), F.desc("threshold")], 1
    )
    return best_df.drop("position")


def threshold_at_false_alarm_rate(
    scored: DataFrame, score: str, max_fpr: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's highest-recall ROC point with a false positive rate within ``max_fpr``.

    Ties go to the highest threshold. A group that is missing a class or has no such point should
    flag nothing, so it gets a null threshold with ``tp`` and ``fp`` of 0.
    """
    is_eligible = (F.try_divide("fp", "all_neg") <= max_fpr) & (F.col("n_pos") > 0)
    points_df = _cumulative_counts(scored, score, by, every_group=True).withColumns(
        {
            "threshold": F.when(is_eligible, F.col("threshold")),
            "tp": F.when(is_eligible, F.col("tp")).otherwise(0),
            "fp": F.when(is_eligible, F.col("fp")).otherwise(0),
        }
    )
    best_df = top_n_rows_per_group(points_df, by, [F.desc("tp")], 1)
    return best_df.select(*by, "threshold", "tp", "fp", *_roc_rate_columns())


def _roc_rate_columns() -> list[Column]:
    return [
        F.try_divide("tp", "all_pos").alias("tpr"),
        F.try_divide("fp", "all_neg").alias("fpr"),
    ]


def _cumulative_counts(
    scored: DataFrame, score: str, by: Sequence[str], every_group: bool = False
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``) with ``n_pos`` and ``n_neg``.

    ``tp`` and ``fp`` count the group's rows at or above the threshold; ``all_pos`` and ``all_neg``
    are the group totals. With ``every_group``, invalid rows yield a row with zero counts.
    """
    counts_df = _banded_threshold_counts(
        scored if every_group else scored.where(has_label_and_score(score)), score, by
    )
    # Give each band a sentinel row that sorts first and holds its offsets and the group totals.
    group_window = Window.partitionBy(*by)
    offsets_df = (
        counts_df.groupBy(*by, "band")
        .agg(*_sum_columns("n_pos", "n_neg"))
        .select(
            *by,
            "band",
            _sum_over_higher_bands("n_pos", by).alias("n_pos"),
            _sum_over_higher_bands("n_neg", by).alias("n_neg"),
            F.sum("n_pos").over(group_window).alias("all_pos"),
            F.sum("n_neg").over(group_window).alias("all_neg"),
        )
    )
    band_window = Window.partitionBy("lane", *by, "band").orderBy(
        F.desc_nulls_first("threshold")
    )
    return (
        _with_band_key(counts_df.unionByName(offsets_df, allowMissingColumns=True), by)
        .withColumns(
            {
                "tp": F.sum("n_pos").over(band_window),
                "fp": F.sum("n_neg").over(band_window),
                "all_pos": F.max("all_pos").over(band_window),
                "all_neg": F.max("all_neg").over(band_window),
            }
        )
        .where(F.col("threshold").isNotNull())
    )


def _banded_threshold_counts(
    scored: DataFrame,
    score: str,
    by: Sequence[str],
    also_count: Mapping[str, Column] | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Aggregate counts per group and ``threshold``, and assign each row a ``band``."""
    is_valid = has_label_and_score(score)
    conditions = {
        "n_pos": F.col("label") == SPAM_LABEL,
        "n_neg": F.col("label") == HAM_LABEL,
    }
    conditions.update(also_count or {})
    indicators_df = scored.select(
        *by,
        *filter(None, [once_per]),
        # Adding zero normalizes -0.0 to 0.0, so both fall in the same band.
        F.when(is_valid, F.col(score) + 0.0).otherwise(0.0).alias("threshold"),
        *(
            F.when(is_valid & condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )
    if once_per:
        indicators_df = indicators_df.distinct()
    counts_df = indicators_df.groupBy(*by, "threshold").agg(*_sum_columns(*conditions))
    return with_score_bands(checkpoint(counts_df), "threshold", by)


def _with_band_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``lane``, a hash of the group and band. Sorting on it first keeps most comparisons cheap."""
    return df.withColumn("lane", F.xxhash64(*by, "band"))


def _sum_over_higher_bands(count_col: str, by: Sequence[str]) -> Column:
    return F.sum(count_col).over(
        Window.partitionBy(*by).orderBy(F.desc("band"))
    ) - F.col(count_col)


def _sum_columns(*columns: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]
