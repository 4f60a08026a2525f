"""Shared scratch storage and resource sizing, both derived from the caller's SparkSession."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16

_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="chaffline-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is given."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_memory_limits(spark: SparkSession) -> tuple[int, float]:
    """Return the smaller of the driver and executor heaps, and the max result size, in bytes."""
    sc = spark.sparkContext
    heap_bytes = sc._jvm.Runtime.getRuntime().maxMemory()
    if not sc._jsc.isLocal():
        heap_bytes = min(heap_bytes, sc._jsc.sc().executorMemory() << 20)
    max_result_bytes = sc._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    return heap_bytes, max_result_bytes or math.inf


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_THREADS,
) -> Iterator[tuple[Item, Result]]:
    """Run each item's Spark jobs in a thread pool and yield ``(item, result)`` on completion."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        future_to_item = {
            pool.submit(inheritable_thread_target(spark)(func), item): item
            for item in items
        }
        for future in as_completed(future_to_item):
            yield future_to_item[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)
