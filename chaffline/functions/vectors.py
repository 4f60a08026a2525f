"""Arithmetic on array columns and on the margins of a linear model."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaffline.functions.literals import array_literal


def dot(vector: Column | str, weights: Iterable[float]) -> Column:
    """Compute a double-precision dot product; null if the lengths differ or any element is null."""
    products = F.zip_with(
        vector, array_literal(weights), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def is_finite_vector(vector: Column | str, width: int) -> Column:
    """Check whether an array has exactly ``width`` finite, non-null values. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null for an array with a null element.
    neg_inf = F.lit(-math.inf).cast("float")
    all_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, neg_inf)
    return F.coalesce((F.array_size(vector) == width) & all_finite, F.lit(False))


def probability(margin: Column | str) -> Column:
    """Apply the logistic function to a margin. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(F.negative(margin)))


def prediction_columns(margin: str = "margin") -> dict[str, Column]:
    """Derive ``probability`` and ``prediction`` from a margin column. A zero margin is ham."""
    return {
        "probability": probability(margin),
        "prediction": (F.col(margin) > 0).cast("double"),
    }
