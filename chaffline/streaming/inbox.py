"""Score incoming messages, route each to a partition, and maintain hourly counts.

Each micro-batch loads the active model from ``model_dir``, so a newly promoted or adapted model
takes effect without a restart. Earlier predictions are not recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaffline.functions.labels import HAM_LABEL, HAM_CLASS, SPAM_LABEL, SPAM_CLASS
from chaffline.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    truncate_to_week,
)
from chaffline.operators.reports import filter_messages_with_text
from chaffline.sources.ledger import AppendOnlyTable, collect_distinct_days
from chaffline.sources.models import load_classifier
from chaffline.sources.stored_table import PartitionedTable
from chaffline.streaming.launch import start_foreach_batch
from chaffline.workspace import cached

UNREADABLE = "unreadable"
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"
HOURLY_COUNT_COLUMNS = ("n_messages", "n_flagged", "n_late")


def route_messages(
    inbox_df: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write each message once to ``<output_dir>/routed/route=spam``, ``ham`` or ``unreadable``."""
    prediction = F.col("prediction")
    route = F.when(prediction == SPAM_LABEL, SPAM_CLASS).when(
        prediction == HAM_LABEL, HAM_CLASS
    )

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        routed_df = _score_batch(batch_df, model_dir).select(
            "message_id",
            "probability",
            route.otherwise(UNREADABLE).alias("route"),
            "day",
        )
        _routed_messages_table(batch_df.sparkSession, output_dir).add(routed_df)

    messages_df = inbox_df.select(
        "message_id", truncate_to_day("received_at").alias("day"), "text"
    )
    return start_foreach_batch(messages_df, route_batch, output_dir, interval)


def read_routed_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``message_id, probability, route`` for every message routed so far."""
    return _routed_messages_table(spark, output_dir).read().drop("day")


def count_hourly_spam(
    inbox_df: DataFrame, model_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count each new message in the hour it was sent, no matter how late it arrives."""

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table = _hourly_counts_table(batch_df.sparkSession, output_dir)
        counted_table = _counted_messages_table(batch_df.sparkSession, output_dir)
        with cached(_score_batch(batch_df, model_dir)) as scored_df:
            new_df = counted_table.unseen(scored_df, collect_distinct_days(scored_df))
            # Commit the counts with the batch ID first, then append the message IDs. A retried
            # batch skips the merge if it was already committed, and completes the append.
            if hourly_table.last_batch() != batch_id:
                hourly_table.merge(_aggregate_by_hour(new_df), _merge_counts, batch_id)
            counted_table.append(new_df.select("message_id", "day"))

    messages_df = (
        filter_messages_with_text(inbox_df)
        .where(F.col("sent_at").isNotNull())
        .select(
            "message_id",
            truncate_to_day("received_at").alias("day"),
            truncate_to_hour("sent_at").alias("hour_start"),
            (
                F.col("received_at") > F.col("sent_at") + F.expr(LATENESS_THRESHOLD)
            ).alias("late"),
            "text",
        )
    )
    return start_foreach_batch(messages_df, count_batch, output_dir, interval)


def read_hourly_spam_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current total, flagged and late message counts by hour sent."""
    return _hourly_counts_table(spark, output_dir).read().drop("week")


def _score_batch(batch_df: DataFrame, model_dir: str) -> DataFrame:
    return load_classifier(batch_df.sparkSession, model_dir).score(batch_df)


def _aggregate_by_hour(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy(
        "hour_start", truncate_to_week("hour_start").alias("week")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("prediction") == SPAM_LABEL).alias("n_flagged"),
        F.count_if("late").alias("n_late"),
    )


def _merge_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in HOURLY_COUNT_COLUMNS)
    return stored.unionByName(added).groupBy("hour_start", "week").agg(*totals)


def _routed_messages_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    schema = "message_id bigint, probability double, route string, day date"
    return AppendOnlyTable(
        spark, f"{output_dir}/routed", schema, "message_id", ["route"]
    )


def _counted_messages_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{output_dir}/counted", "message_id bigint, day date", "message_id"
    )


def _hourly_counts_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    count_fields = ", ".join(f"{name} bigint" for name in HOURLY_COUNT_COLUMNS)
    schema = f"hour_start timestamp_ntz, {count_fields}, week date"
    return PartitionedTable(spark, f"{output_dir}/hours", schema, "week")
