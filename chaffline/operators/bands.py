"""Split large groups into score ranges (bands) to limit the size of window partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.functions.labels import SEED
from chaffline.functions.literals import is_in_literals
from chaffline.workspace import task_count

ROWS_PER_BAND = 20_000
BANDS_PER_TASK = 4
BANDS_IN_ANY_SESSION = 512
SAMPLED_PER_BAND = 32


def with_score_bands(df: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Add a ``band`` column, a bucket index that increases with the score within each group.

    A bounded sample is used to find the groups larger than one band and to estimate their score
    quantiles. Smaller groups stay in a single band. Tied scores cannot be split across bands, so
    the caller should aggregate them first. ``score`` must not be null or NaN.
    """
    n_rows = df.count()
    max_bands = max(BANDS_IN_ANY_SESSION, BANDS_PER_TASK * task_count(df.sparkSession))
    n_bands = min(n_rows // ROWS_PER_BAND, max_bands)
    if n_bands < 2:
        return df.withColumn("band", F.lit(0))

    hashed_df = df.withColumn("_group", F.xxhash64(F.lit(SEED), *by))
    fraction = min(1.0, n_bands * SAMPLED_PER_BAND / n_rows)
    sample = hashed_df.select("_group", score).sample(fraction, SEED).toArrow()
    groups, scores = (column.to_numpy() for column in sample.columns)
    large_groups = _find_frequent_values(groups)
    scores = np.sort(scores[np.isin(groups, large_groups)])

    splits = sorted({-math.inf, 0.0, math.inf, *scores[::SAMPLED_PER_BAND].tolist()})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=score, outputCol="_bucket"
    ).transform(hashed_df)
    band = F.when(
        is_in_literals("_group", large_groups), F.col("_bucket").cast("int")
    ).otherwise(0)
    return bucketed_df.select(*df.columns, band.alias("band"))


def _find_frequent_values(sample: np.ndarray) -> list:
    values, counts = np.unique(sample, return_counts=True)
    return values[counts >= SAMPLED_PER_BAND].tolist()
