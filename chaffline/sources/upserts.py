"""A merge-on-read keyed table whose upsert cost scales with the batch size.

Each batch is stored as a separate numbered run, and reads resolve the runs to one row per key.
Size-tiered compaction merges runs of similar size once enough accumulate, so the number of runs and
the write amplification grow only logarithmically with the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.sources import folders
from chaffline.sources.stored_table import PartitionedTable

# Reduces rows with a ``run`` number to one row per key. Must be associative, so that compaction
# does not change the result.
ResolveFn = Callable[[DataFrame], DataFrame]

RUNS_PER_MERGE = 8
SIZE_RATIO = 2


class UpsertTable:
    """A single-writer table at ``path``. Each batch is committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, resolve_fn: ResolveFn
    ) -> None:
        self.runs = PartitionedTable(spark, path, f"{schema}, run int", "run")
        self._resolve = resolve_fn

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.runs.read())

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> None:
        """Commit new and changed rows with their batch number, then compact runs if needed."""
        run_id = 1 + max(map(int, self.runs.partitions()), default=0)
        self.runs.replace(changes_df.withColumn("run", F.lit(run_id)), batch=batch)
        if len(candidate_runs := self._newest_of_like_size()) >= RUNS_PER_MERGE:
            compacted_df = self._resolve(self.runs.read(candidate_runs))
            self.runs.replace(
                compacted_df.withColumn("run", F.lit(run_id)), candidate_runs
            )

    def _newest_of_like_size(self) -> list[str]:
        """Select the latest runs, stopping before one over ``SIZE_RATIO`` times their total size."""
        run_paths = self.runs.partitions()
        candidate_runs = []
        total_bytes = 0
        for run_id in sorted(run_paths, key=int, reverse=True):
            size_bytes = folders.get_size_bytes(self.runs.spark, run_paths[run_id])
            if candidate_runs and size_bytes > SIZE_RATIO * total_bytes:
                break
            candidate_runs.append(run_id)
            total_bytes += size_bytes
        return candidate_runs


def keep_latest_by(keys: Sequence[str]) -> ResolveFn:
    """Return a resolver that keeps each key's row from the latest run. Null keys compare equal."""

    def resolve(df: DataFrame) -> DataFrame:
        values = F.struct(*df.drop(*keys, "run").columns)
        latest_df = df.groupBy(*keys).agg(F.max_by(values, "run").alias("newest"))
        return latest_df.select(*keys, "newest.*")

    return resolve
