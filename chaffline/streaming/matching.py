"""Join the report stream with the message stream to produce labelled examples.

Either side may arrive first, with unbounded delay. Spark's stream-stream join could only support
that by keeping every text in executor state indefinitely, so both sides are buffered in tables
partitioned by date. Each micro-batch scans only the partitions its rows can match, and shuffles
only the buffered rows that share a ``message_id`` with one of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaffline.functions.times import truncate_to_day
from chaffline.operators.joins import prefilter_by_ids, skew_aware_join
from chaffline.operators.reports import filter_messages_with_text, filter_valid_reports
from chaffline.sources.ledger import AppendOnlyTable, collect_distinct_days
from chaffline.streaming.launch import start_foreach_batch
from chaffline.workspace import cached, run_concurrently

REPORT_WINDOW_DAYS = 7

MESSAGES_SCHEMA = "message_id bigint, received_at timestamp_ntz, text string, day date"
REPORTS_SCHEMA = "report_id bigint, message_id bigint, label double, reported_at timestamp_ntz, day date"
EXAMPLES_SCHEMA = (
    "report_id bigint, message_id bigint, text string, label double, day date"
)


def match_reports(
    inbox_df: DataFrame,
    reports_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    window_days: int = REPORT_WINDOW_DAYS,
) -> StreamingQuery:
    """Append one example per report made 0 to ``window_days`` days after its message arrived."""
    streams = {
        "messages": filter_messages_with_text(inbox_df).select(
            "message_id",
            "received_at",
            "text",
            truncate_to_day("received_at").alias("day"),
        ),
        "reports": filter_valid_reports(reports_df).select(
            "report_id",
            "message_id",
            "label",
            "reported_at",
            truncate_to_day("reported_at").alias("day"),
        ),
    }

    def match_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def select_side(side: str) -> DataFrame:
            return (
                batch_df.where(F.col("side") == side)
                .select(*streams[side].columns)
                .distinct()
            )

        with cached(select_side("messages")) as new_messages_df, cached(
            select_side("reports")
        ) as new_reports_df:
            _store_and_match(new_messages_df, new_reports_df, output_dir, window_days)

    left_df, right_df = (
        df.withColumn("side", F.lit(side)) for side, df in streams.items()
    )
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return start_foreach_batch(union_df, match_batch, output_dir, interval)


def read_matched_examples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``report_id, message_id, text, label`` for every report matched so far."""
    return _examples_table(spark, output_dir).read().drop("day")


def _store_and_match(
    new_messages_df: DataFrame,
    new_reports_df: DataFrame,
    output_dir: str,
    window_days: int,
) -> None:
    """Store both sides and append new matches. Each step is idempotent, so retries are safe."""
    spark = new_messages_df.sparkSession
    messages_table = AppendOnlyTable(
        spark, f"{output_dir}/messages", MESSAGES_SCHEMA, "message_id"
    )
    reports_table = AppendOnlyTable(
        spark, f"{output_dir}/reports", REPORTS_SCHEMA, "report_id"
    )
    batch_by_table = {messages_table: new_messages_df, reports_table: new_reports_df}
    days_by_table = dict(
        run_concurrently(
            spark, lambda table: table.add(batch_by_table[table]), batch_by_table
        )
    )

    buffered_reports_df = reports_table.read(
        _shift_days(days_by_table[messages_table], range(window_days + 1))
    )
    relevant_reports_df = prefilter_by_ids(
        buffered_reports_df, new_messages_df, "message_id"
    )
    window_end = F.col("received_at") + F.make_dt_interval(F.lit(window_days))
    examples_table = _examples_table(spark, output_dir)
    with cached(
        new_reports_df.unionByName(relevant_reports_df).distinct()
    ) as candidates_df:
        report_days = collect_distinct_days(candidates_df)
        buffered_messages_df = messages_table.read(
            _shift_days(report_days, range(-window_days, 1))
        ).drop("day")
        reported_messages_df = prefilter_by_ids(
            buffered_messages_df, candidates_df, "message_id"
        )
        examples_table.append(
            skew_aware_join(
                examples_table.unseen(candidates_df, report_days),
                reported_messages_df,
                "message_id",
            )
            .where(F.col("reported_at").between(F.col("received_at"), window_end))
            .select("report_id", "message_id", "text", "label", "day")
        )


def _examples_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{output_dir}/examples", EXAMPLES_SCHEMA, "report_id"
    )


def _shift_days(days: Iterable[dt.date], offsets: range) -> set[dt.date]:
    return {day + dt.timedelta(offset) for day in days for offset in offsets}
