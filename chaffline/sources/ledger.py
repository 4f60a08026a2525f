"""An append-only Parquet table that deduplicates by key, including redelivered and late rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.functions.times import truncate_to_week
from chaffline.operators.joins import prefilter_by_ids
from chaffline.sources.folders import list_paths_at_depth
from chaffline.sources.tables import append_table, read_partitions
from chaffline.workspace import cached


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one row per integer ``key``. Duplicates must share a ``day``.

    A batch is deduplicated only against stored keys from the same days. Writes are idempotent:
    replaying a batch adds only the rows that a failed write missed. The table is partitioned by
    ``divided_by`` and then by week, so a few late rows do not create a small file per day; within a
    week, Parquet statistics skip the other days and keys. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    divided_by: Sequence[str] = ()

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given days."""
        schema = f"{self.schema}, week date"
        df = read_partitions(self.spark, self.path, self._parts(days), schema).drop(
            "week"
        )
        return df if days is None else df.where(F.col("day").isin(sorted(days)))

    def unseen(self, df: DataFrame, days: Collection[dt.date]) -> DataFrame:
        """Return the rows whose key is not stored yet. ``days`` must include every day in ``df``.

        Stored keys are prefiltered to those in ``df`` during the scan, so the shuffle scales with
        the batch size rather than the daily volume. ``df`` is read several times; cache it first.
        """
        if not self._parts(days):
            return df
        existing_keys = prefilter_by_ids(self.read(days).select(self.key), df, self.key)
        return df.join(existing_keys, self.key, "left_anti")

    def append(self, new_df: DataFrame) -> None:
        """Append rows returned by :meth:`unseen`. They must be unique by key."""
        partition_cols = [*self.divided_by, "week"]
        df = new_df.withColumn("week", truncate_to_week("day")).hint(
            "rebalance", *partition_cols
        )
        append_table(
            df.sortWithinPartitions(*partition_cols, "day", self.key),
            self.path,
            partition_cols,
        )

    def add(self, df: DataFrame) -> set[dt.date]:
        """Append the rows with new keys and return all days in ``df``. Keys must be unique."""
        with cached(df):
            if days := collect_distinct_days(df):
                self.append(self.unseen(df, days))
        return days

    def _parts(self, days: Collection[dt.date] | None) -> list[str]:
        partition_paths = list_paths_at_depth(
            self.spark, self.path, len(self.divided_by) + 1
        )
        if days is None:
            return partition_paths
        week_suffixes = tuple(
            {f"/week={day - dt.timedelta(day.weekday())}" for day in days}
        )
        return [path for path in partition_paths if path.endswith(week_suffixes)]


def collect_distinct_days(df: DataFrame) -> set[dt.date]:
    """Collect the distinct values of the ``day`` column to the driver."""
    return {row.day for row in df.select("day").distinct().collect()}
