"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and that all its components are non-null and finite."""
    all_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return F.coalesce(all_finite, F.lit(False))
