"""Command-line entry points that run the streaming jobs on landing directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chaffline.operators.online import OnlineUpdateConfig
from chaffline.sources.tables import stream_table
from chaffline.sources.text_files import stream_lines
from chaffline.streaming import adaptation, aggregates, corpus, inbox, matching


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger interval and input size limit for micro-batches.

    Without an ``interval`` (e.g. "1 minute"), a job processes all available files and returns its
    table. ``bytes_per_batch`` splits a backlog into batches, limiting reprocessing after a crash.
    """

    interval: str | None = None
    bytes_per_batch: int | None = None


def watch_corpus(
    spark: SparkSession,
    landing: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Ingest incoming labelled text files into the corpus and return record counts per file."""
    lines_df = stream_lines(spark, landing, batches.bytes_per_batch)
    corpus.ingest_corpus(lines_df, output, batches.interval).awaitTermination()
    return corpus.summarize_ingest(spark, output)


def watch_inbox(
    spark: SparkSession,
    landing: str,
    model_dir: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Score each incoming message once and route it as spam, ham or unreadable."""
    messages_df = stream_table(spark, landing, "sms_inbox", batches.bytes_per_batch)
    inbox.route_messages(
        messages_df, model_dir, output, batches.interval
    ).awaitTermination()
    return inbox.read_routed_messages(spark, output)


def watch_hourly_spam(
    spark: SparkSession,
    landing: str,
    model_dir: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Count messages and flagged spam by hour sent, updating past hours with late data."""
    messages_df = stream_table(spark, landing, "sms_inbox", batches.bytes_per_batch)
    inbox.count_hourly_spam(
        messages_df, model_dir, output, batches.interval
    ).awaitTermination()
    return inbox.read_hourly_spam_counts(spark, output)


def watch_class_recall(
    spark: SparkSession,
    landing: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update each classifier's spam and ham recall from the score log."""
    scores_df = stream_table(spark, landing, "score_log", batches.bytes_per_batch)
    aggregates.track_class_recall(
        scores_df, output, batches.interval
    ).awaitTermination()
    return aggregates.read_class_recalls(spark, output)


def watch_car_means(
    spark: SparkSession,
    landing: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the means used by the car charts from incoming road-test records."""
    cars_df = stream_table(spark, landing, "cars", batches.bytes_per_batch)
    aggregates.track_car_means(cars_df, output, batches.interval).awaitTermination()
    return aggregates.read_car_means(spark, output)


def watch_report_matches(
    spark: SparkSession,
    inbox_landing: str,
    report_landing: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Join incoming reports with incoming messages to produce labelled examples."""
    messages_df = stream_table(
        spark, inbox_landing, "sms_inbox", batches.bytes_per_batch
    )
    reports_df = stream_table(
        spark, report_landing, "sms_reports", batches.bytes_per_batch
    )
    matching.match_reports(
        messages_df, reports_df, output, batches.interval
    ).awaitTermination()
    return matching.read_matched_examples(spark, output)


def watch_and_adapt(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    output: str,
    batches: MicroBatchConfig = MicroBatchConfig(),
    pace: OnlineUpdateConfig = OnlineUpdateConfig(),
    patience_days: int = adaptation.PATIENCE_DAYS,
) -> DataFrame:
    """Update the active model from incoming reports and return the saved model versions."""
    reports_df = stream_table(spark, landing, "sms_reports", batches.bytes_per_batch)
    query = adaptation.adapt_classifier(
        reports_df, data_dir, output, batches.interval, pace, patience_days
    )
    query.awaitTermination()
    return adaptation.read_adaptation_history(spark, output)
