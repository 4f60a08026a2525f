"""Derive labels for inbox messages from recipient reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.functions.labels import is_binary
from chaffline.operators.joins import prefilter_by_ids, skew_aware_join
from chaffline.workspace import checkpoint


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null ``message_id`` and a spam or ham label."""
    return reports.where(F.col("message_id").isNotNull() & is_binary("label"))


def filter_messages_with_text(inbox: DataFrame) -> DataFrame:
    """Return the inbox rows with non-null text. Redeliveries are not deduplicated."""
    return inbox.where(F.col("text").isNotNull())


def deduplicate_messages(inbox: DataFrame) -> DataFrame:
    """Return one ``message_id, text`` row per message with non-null text."""
    return (
        filter_messages_with_text(inbox)
        .select("message_id", "text")
        .dropDuplicates(["message_id"])
    )


def latest_labels(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each message, breaking ties by highest ``report_id``.

    The aggregation is a maximum, so it can be reapplied to its own output together with new
    reports, and is unaffected by input order or duplicates.
    """
    latest_report = F.max(F.struct("reported_at", "report_id", "label")).alias("winner")
    return (
        filter_valid_reports(reports)
        .groupBy("message_id")
        .agg(latest_report)
        .select("message_id", "winner.label", "winner.report_id", "winner.reported_at")
    )


def with_message_text(labels: DataFrame, inbox: DataFrame) -> DataFrame:
    """Join ``text`` from the inbox on ``message_id``, dropping rows with no matching text."""
    texts = deduplicate_messages(prefilter_by_ids(inbox, labels, "message_id"))
    return skew_aware_join(labels, texts, "message_id")


def build_examples_from_reports(reports: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return ``message_id, report_id, label, text`` per valid report on a message with text."""
    labels = (
        filter_valid_reports(reports)
        .select("message_id", "report_id", "label")
        .distinct()
    )
    return with_message_text(checkpoint(labels), inbox)
