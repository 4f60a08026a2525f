"""Update the active logistic model online from recipients' reports, one new version per batch."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaffline.functions.times import truncate_to_day, truncate_to_week
from chaffline.operators.classifier import tokenize_labelled_examples, sentence_blocks
from chaffline.operators.joins import prefilter_by_ids, skew_aware_join
from chaffline.operators.online import OnlineUpdateConfig, update_model
from chaffline.operators.reports import filter_valid_reports
from chaffline.operators.scoring import LinearModel
from chaffline.sources import folders, models
from chaffline.sources.ledger import AppendOnlyTable, collect_distinct_days
from chaffline.sources.message_index import MessageIndex, read_buckets
from chaffline.sources.stored_table import PartitionedTable
from chaffline.sources.tables import (
    SCHEMAS,
    append_table,
    read_table,
    create_local_df,
    table_path,
)
from chaffline.streaming.launch import start_foreach_batch
from chaffline.workspace import cached, checkpoint

VERSIONS_SCHEMA = (
    f"{SCHEMAS['spam_models']}, evidence array<double>, batch_id bigint, n_examples bigint, "
    "loss_before double, loss_after double"
)
WAITING_SCHEMA = (
    "report_id bigint, message_id bigint, label double, day date, week date"
)
SETTLED_SCHEMA = "report_id bigint, message_id bigint, day date, outcome string"

LEARNED = "learned"
UNREADABLE = "unreadable"
UNKNOWN_MESSAGE = "unknown_message"
PATIENCE_DAYS = 14


def adapt_classifier(
    reports: DataFrame,
    data_dir: str,
    output: str,
    interval: str | None = None,
    update_config: OnlineUpdateConfig = OnlineUpdateConfig(),
    patience_days: int = PATIENCE_DAYS,
) -> StreamingQuery:
    """Start from the active model in ``data_dir`` and append new versions to ``<output>/model``.

    That is a standard model folder, so scoring jobs can read it directly. The word vectors stay
    frozen. Redelivered reports are deduplicated before training. Texts are looked up in the inbox
    of ``data_dir`` as of each batch, through an index that reads each inbox file once.

    A report whose message is not in the inbox stays pending and is retried against newly indexed
    messages only. It expires once reports arrive that are more than ``patience_days`` newer. A
    report whose message has null text is rejected immediately. :func:`settled_reports` returns the
    final outcomes.
    """
    model_dir = _copy_model_if_absent(reports.sparkSession, data_dir, output)
    vectors = models.load_classifier(reports.sparkSession, model_dir).vectors
    index = MessageIndex(reports.sparkSession, f"{output}/message_index")
    values_df = vectors.table.select(F.explode("vector").alias("value"))
    mean_square = values_df.agg(F.avg(F.pow("value", 2))).collect()[0][0] or 1.0

    def train_next_version(
        latest: Row, examples_df: DataFrame, n_examples: int, batch_id: int
    ) -> tuple:
        model = LinearModel(latest.intercept, tuple(latest.weights))
        shape = (vectors.width + 1,) * 2
        evidence = (
            np.zeros(shape)
            if latest.evidence is None
            else np.reshape(latest.evidence, shape)
        )
        with sentence_blocks(
            tokenize_labelled_examples(examples_df), vectors
        ) as blocks:
            result = update_model(
                model, evidence, blocks, n_examples, mean_square, update_config
            )
        params = result.model.intercept, result.model.weights, result.evidence.ravel()
        return (
            latest.model_id + 1,
            *params,
            batch_id,
            n_examples,
            result.loss_before,
            result.loss_after,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        settled_table = _settled_reports_table(spark, output)
        pending_table = PartitionedTable(
            spark, f"{output}/waiting_reports", WAITING_SCHEMA, "week"
        )
        pending_df = pending_table.read().drop("week")
        index.catch_up(read_table(spark, data_dir, "sms_inbox"))
        with cached(batch_df.unionByName(pending_df).distinct()) as candidates_df:
            if not (days := collect_distinct_days(candidates_df)):
                return
            # The pending table's batch number records how many index loads were already searched.
            retry_buckets = index.buckets_for(
                pending_df, pending_table.last_batch() or 0
            )
            messages = read_buckets(spark, index.buckets_for(batch_df) | retry_buckets)
            with cached(settled_table.unseen(candidates_df, days)) as unsettled_df:
                expiry_cutoff = max(days) - dt.timedelta(patience_days)
                outcomes_df = checkpoint(
                    _with_outcome(unsettled_df, messages, expiry_cutoff)
                )

        (latest,) = (
            _read_model_versions(spark, output).orderBy(F.desc("model_id")).take(1)
        )
        examples_df = outcomes_df.where(F.col("outcome") == LEARNED)
        # Write the model version first, so a replayed batch is not trained on twice.
        if latest.batch_id != batch_id and (n_examples := examples_df.count()):
            version = train_next_version(latest, examples_df, n_examples, batch_id)
            append_table(
                create_local_df(spark, [version], VERSIONS_SCHEMA),
                table_path(model_dir, "spam_models"),
            )
        is_pending = F.col("outcome").isNull()
        settled_table.append(outcomes_df.where(~is_pending).drop("label", "text"))
        unmatched_df = (
            outcomes_df.where(is_pending)
            .drop("text", "outcome")
            .withColumn("week", truncate_to_week("day"))
        )
        pending_table.replace(unmatched_df, pending_table.partitions(), index.n_loads)

    valid_reports_df = filter_valid_reports(reports).select(
        "report_id", "message_id", "label", truncate_to_day("received_at").alias("day")
    )
    return start_foreach_batch(valid_reports_df, process_batch, output, interval)


def read_adaptation_history(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per update. ``loss_before`` is the prior model's held-out loss on the batch."""
    return (
        _read_model_versions(spark, output)
        .where(F.col("batch_id").isNotNull())
        .select(
            "model_id",
            "batch_id",
            "n_examples",
            "loss_before",
            "loss_after",
            "intercept",
        )
    )


def settled_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return reports with a final outcome: ``learned``, ``unreadable`` or ``unknown_message``."""
    return _settled_reports_table(spark, output).read()


def _settled_reports_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{output}/settled_reports", SETTLED_SCHEMA, "report_id", ["outcome"]
    )


def _with_outcome(
    reports: DataFrame, messages: DataFrame, expiry_cutoff: dt.date
) -> DataFrame:
    """Add ``text`` and ``outcome`` columns. ``outcome`` is null for reports that stay pending."""
    reported_messages_df = prefilter_by_ids(
        messages, reports, "message_id"
    ).dropDuplicates(["message_id"])
    matched_outcome = F.when(F.col("text").isNull(), UNREADABLE).otherwise(LEARNED)
    joined_df = skew_aware_join(
        reports,
        reported_messages_df.withColumn("outcome", matched_outcome),
        "message_id",
        "left",
    )
    expired_outcome = F.when(F.col("day") < expiry_cutoff, UNKNOWN_MESSAGE)
    return joined_df.withColumn("outcome", F.coalesce("outcome", expired_outcome))


def _read_model_versions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(VERSIONS_SCHEMA).parquet(
        table_path(f"{output}/model", "spam_models")
    )


def _copy_model_if_absent(spark: SparkSession, source: str, output: str) -> str:
    def copy_model(folder: str) -> None:
        model_id, _ = models.load_active_model(spark, source)
        models.save_classifier(models.load_classifier(spark, source), folder, model_id)

    folders.write_if_absent(spark, f"{output}/model", copy_model)
    return f"{output}/model"
