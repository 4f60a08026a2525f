"""An index of inbox texts by message id, for lookups without a full scan.

Each inbox file is read once. New files are ingested together as a *load*, which is sorted by id
into buckets of bounded size and stored with each bucket's min and max id::

    <path>/<load>/texts/*.parquet
    <path>/<load>/ranges/*.parquet
    <path>/<load>/sources.json

The inbox must be append-only, with existing files unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.sources import folders
from chaffline.sources.tables import create_local_df

BUCKET_MESSAGES = 250_000
TEXTS_SCHEMA = "message_id bigint, text string"


class MessageIndex:
    """Keeps one small entry per bucket and inbox file on the driver, like Spark's file index."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._sources: set[str] = set()
        self._buckets: list[tuple[str, int, int]] = []
        self._load_starts = [0]
        for _ in folders.list_folder(spark, path):
            self._open_next_load()

    @property
    def n_loads(self) -> int:
        """The number of loads, which is also the id of the next load."""
        return len(self._load_starts) - 1

    def catch_up(self, inbox_df: DataFrame) -> None:
        """Ingest any unindexed inbox files as a new load."""
        new_files = sorted(set(inbox_df.inputFiles()) - self._sources)
        if not new_files:
            return
        messages_df = self._spark.read.schema(TEXTS_SCHEMA).parquet(
            *map(unquote, new_files)
        )
        sorted_df = messages_df.dropDuplicates(["message_id"]).orderBy("message_id")
        with folders.drafting(
            self._spark, f"{self._path}/{self.n_loads}"
        ) as staging_path:
            sorted_df.write.option("maxRecordsPerFile", BUCKET_MESSAGES).parquet(
                f"{staging_path}/texts"
            )
            staged_df = self._spark.read.schema(TEXTS_SCHEMA).parquet(
                f"{staging_path}/texts"
            )
            ranges_df = staged_df.groupBy("_metadata.file_name").agg(
                F.min("message_id").alias("lowest"),
                F.max("message_id").alias("highest"),
            )
            ranges_df.write.parquet(f"{staging_path}/ranges")
            folders.write_json(self._spark, f"{staging_path}/sources.json", new_files)
        self._open_next_load()

    def buckets_for(self, ids_df: DataFrame, first_load: int = 0) -> set[str]:
        """Return paths of buckets, from ``first_load`` on, whose range covers an id in ``ids_df``."""
        buckets = self._buckets[self._load_starts[first_load] :]
        if not buckets:
            return set()
        min_ids, max_ids = np.array([bucket[1:] for bucket in buckets]).T

        def match_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_match = np.zeros(len(min_ids), bool)
            for batch in batches:
                ids = np.sort(batch["message_id"].to_numpy())
                is_match |= ids.searchsorted(min_ids) < ids.searchsorted(
                    max_ids, "right"
                )
            yield pa.record_batch({"bucket": np.flatnonzero(is_match)})

        matches_df = (
            ids_df.select("message_id")
            .mapInArrow(match_buckets, "bucket bigint")
            .distinct()
        )
        return {buckets[row.bucket][0] for row in matches_df.collect()}

    def _open_next_load(self) -> None:
        load_path = f"{self._path}/{self.n_loads}"
        self._sources.update(
            folders.read_json(self._spark, f"{load_path}/sources.json")
        )
        ranges = self._spark.read.parquet(f"{load_path}/ranges").collect()
        self._buckets += [
            (f"{load_path}/texts/{name}", min_id, max_id)
            for name, min_id, max_id in ranges
        ]
        self._load_starts.append(len(self._buckets))


def read_buckets(spark: SparkSession, buckets: set[str]) -> DataFrame:
    """Read ``message_id, text`` from the given buckets, without deduplicating across loads."""
    if not buckets:
        return create_local_df(spark, [], TEXTS_SCHEMA)
    return spark.read.schema(TEXTS_SCHEMA).parquet(*sorted(buckets))
