"""Aggregations for four chart types. Rendering is left to downstream tools.

Null keys form their own groups. Means and sums ignore nulls, and are null if every value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.operators.ranking import with_row_number


def category_series(
    df: DataFrame, category: str, measure: str, alias: str
) -> DataFrame:
    """Return the mean measure per category, ranked in descending order, for a bar and line chart.

    The categories are the bars of one chart, so there are few enough to rank in one partition.
    """
    position = F.row_number().over(Window.orderBy(*_descending_order(alias, category)))
    return (
        df.groupBy(category)
        .agg(F.avg(measure).alias(alias))
        .withColumn("position", position)
    )


def weighted_terms(df: DataFrame, term: str, size: str, color: str) -> DataFrame:
    """Return the mean size and colour per term, ranked by descending size, for a word cloud."""
    terms_df = df.groupBy(term).agg(
        F.avg(size).alias("size"), F.avg(color).alias("color")
    )
    return with_row_number(terms_df, _descending_order("size", term))


def pair_weights(
    df: DataFrame, source: str, target: str, size: str, color: str
) -> DataFrame:
    """Return the total size and mean colour per source and target pair, for a chord chart."""
    group_cols = F.col(source).alias("source"), F.col(target).alias("target")
    return df.groupBy(*group_cols).agg(
        F.sum(size).alias("size"), F.avg(color).alias("color")
    )


def label_shares(df: DataFrame, label: str, size: str) -> DataFrame:
    """Return the total size per label and its share of the grand total, for a bubble chart."""
    sizes_df = df.groupBy(label).agg(F.sum(size).alias("size"))
    return sizes_df.withColumn(
        "share", F.try_divide("size", sizes_df.agg(F.sum("size")).scalar())
    )


def _descending_order(measure: str, key: str) -> list[Column]:
    """Return sort keys, rounding to six decimals so summation order cannot reorder tied means."""
    return [F.round(measure, 6).desc_nulls_last(), F.col(key).asc_nulls_last()]
