"""Shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CACHED_PLAN_REPARTITION_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def start_stream(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Trigger every ``interval`` (e.g. "1 minute"), or process available data and stop if None.

    The checkpoint is stored in ``<output_dir>/progress``, next to the output tables, so restarting
    the same job with the same directory resumes it.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{output_dir}/progress")


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID, in a query run by :func:`start_stream`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Without this, even a tiny batch is cached across all shuffle partitions, and every later
        # stage runs that many tasks. This sets the stream's cloned session, not the caller's.
        batch_df.sparkSession.conf.set(CACHED_PLAN_REPARTITION_KEY, "true")
        batch_fn(batch_df, batch_id)

    return start_stream(
        stream_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )
