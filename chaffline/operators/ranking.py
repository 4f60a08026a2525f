"""Row numbers, prefix sums and top-N queries that avoid sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.functions.literals import array_literal
from chaffline.workspace import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str = "position", first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order, starting at ``first``.

    Rows are range-partitioned and numbered within each partition, then offset using per-partition
    row counts. Range bounds are sampled, so the checkpoint is required to keep the counts
    consistent with the rows.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_serial, n_rows in partition_stats:
        offsets[partition_id] = first - min_serial
        first += n_rows
    offset = F.get(array_literal(offsets), F.col("_part"))
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias(output_col))


def with_exclusive_prefix_sum(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of a non-null integer column over all preceding rows.

    ``order`` must have no ties. Like :func:`with_row_number`, this works within range partitions
    and then adds a per-partition offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    )
    totals = dict(sorted_df.groupBy("_part").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_part").orderBy(*order)
    ) - F.col(value_col)
    offset = F.get(array_literal(offsets), F.col("_part"))
    return sorted_df.select(*df.columns, (local_sum + offset).alias(output_col))


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_n_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)
