"""A Parquet table whose partitions are replaced atomically, for reruns and upserts.

Overwriting a partition in place deletes it first, so a crash can lose it, and a merge cannot read
what it is about to overwrite. Instead, each write goes to a new folder, and a small commit file
then maps each partition to its current folder::

    <path>/data/write=<id>/<column>=<value>/*.parquet
    <path>/commits/<number>.json

Nothing is ever deleted; :meth:`PartitionedTable.stale_folders` lists what a retention job may
remove. All commit files must be retained. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from chaffline.sources import folders
from chaffline.sources.tables import read_partitions
from chaffline.workspace import cached

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``, partitioned by ``partition``, a non-null date or integer column."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values."""
        write_ids = self._state()["partitions"]
        selected = (
            write_ids
            if partitions is None
            else write_ids.keys() & set(map(str, partitions))
        )
        paths = [self._folder(write_ids[value], value) for value in selected]
        df = read_partitions(
            self.spark, f"{self.path}/data", paths, f"{self.schema}, write string"
        )
        return df.drop("write")

    def partitions(self) -> dict[str, str]:
        """Map each current partition value, as a string, to its folder."""
        write_ids = self._state()["partitions"]
        return {
            value: self._folder(write_id, value)
            for value, write_id in write_ids.items()
        }

    def last_batch(self) -> int | None:
        """Return the last recorded ``batch`` number, which commits atomically with its rows."""
        return self._state()["batch"]

    def replace(
        self, df: DataFrame, partitions: Iterable = (), batch: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``partitions``."""
        state = self._state()
        write_id = f"w{uuid.uuid4().hex}"
        write_path = f"{self.path}/data/write={write_id}"
        # Rebalancing gives a small partition one file and still splits a large one over many tasks.
        df.hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(
            write_path
        )

        for value in partitions:
            state["partitions"].pop(str(value), None)
        for name in folders.list_folder(self.spark, write_path):
            state["partitions"][name.partition("=")[2]] = write_id
        state["number"] += 1
        if batch is not None:
            state["batch"] = batch
        folders.write_json(self.spark, self._commit(state["number"]), state)

    def merge(
        self, changes_df: DataFrame, merge_fn: MergeFn, batch: int | None = None
    ) -> None:
        """Write ``merge_fn(existing, changes_df)``, reading and rewriting only affected partitions."""
        with cached(changes_df):
            affected = [
                row[0] for row in changes_df.select(self.partition).distinct().collect()
            ]
            if affected:
                self.replace(merge_fn(self.read(affected), changes_df), affected, batch)

    def stale_folders(self) -> list[str]:
        """List superseded or uncommitted partition folders. Do not call during a write."""
        live_paths = set(self.partitions().values())
        return sorted(
            set(folders.list_paths_at_depth(self.spark, f"{self.path}/data", 2))
            - live_paths
        )

    def _folder(self, write_id: str, value: str) -> str:
        return f"{self.path}/data/write={write_id}/{self.partition}={value}"

    def _commit(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _state(self) -> dict:
        """Read the latest commit. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._commit(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return {"number": 0, "batch": None, "partitions": {}}
        return folders.read_json(self.spark, self._commit(latest_version))
