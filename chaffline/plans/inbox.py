"""Batch scoring of the inbox with stored models, and reports on the predictions.

Each job reads its models from ``model_dir``, which defaults to ``data_dir``. Redelivered messages
are deduplicated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaffline.functions.labels import HAM_LABEL, SPAM_LABEL
from chaffline.functions.times import truncate_to_day, within_days
from chaffline.operators import scoring
from chaffline.operators.joins import lookup_join, prefilter_by_ids, measure_table_bytes
from chaffline.operators.metrics import quality_report
from chaffline.operators.reports import (
    deduplicate_messages,
    latest_labels,
    filter_messages_with_text,
)
from chaffline.plans.corpus import REPORT_LABEL_UPSERT_SQL
from chaffline.plans.shared_sql import (
    INBOX_MARGINS_CTES,
    MESSAGES_CTE,
    auc_ctes,
    margin_ctes,
)
from chaffline.sources import folders
from chaffline.sources.models import (
    load_classifier,
    resolve_model_folder,
    iter_model_batches,
)
from chaffline.sources.stored_table import PartitionedTable
from chaffline.sources.tables import read_table
from chaffline.workspace import checkpoint, new_temp_path

VERDICTS_SCHEMA = "message_id bigint, day date, probability double, prediction double"


def inbox_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Score the inbox into a table partitioned by day received, and return the table's rows.

    If ``day`` is given, only that day is read and only its partition is overwritten.
    """
    table = PartitionedTable(
        spark, output or new_temp_path(spark, "verdicts"), VERDICTS_SCHEMA, "day"
    )
    inbox_df = read_table(spark, data_dir, "sms_inbox")
    if day is not None:
        inbox_df = inbox_df.where(within_days("received_at", day))
    messages_df = inbox_df.select(
        "message_id", truncate_to_day("received_at").alias("day"), "text"
    )
    predictions_df = (
        load_classifier(spark, model_dir or data_dir).score(messages_df).drop("margin")
    )
    table.replace(predictions_df, [] if day is None else [day])
    return table.read()


INBOX_BATCH_SCORING_SQL = f"""
WITH {INBOX_MARGINS_CTES}
SELECT message_id, day, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT::DOUBLE AS prediction
FROM (SELECT DISTINCT message_id, received_at::DATE AS day FROM sms_inbox)
LEFT JOIN margins USING (message_id)
"""


def stored_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current predictions written by :func:`inbox_batch_scoring`, without rescoring.

    The folder also retains predictions superseded by reruns, so do not read it as plain Parquet.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(folder)
    return PartitionedTable(spark, folder, VERDICTS_SCHEMA, "day").read()


def verdict_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the predictions from :func:`stored_verdicts` into daily totals."""
    prediction = F.col("prediction")
    return (
        stored_verdicts(spark, folder)
        .groupBy("day")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(prediction.isNull()).alias("n_unreadable"),
            F.count_if(prediction == SPAM_LABEL).alias("n_spam"),
            F.count_if(prediction == HAM_LABEL).alias("n_ham"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def stored_verdicts_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the inbox, rescore its latest (still incomplete) day, and return daily totals."""
    output = output or new_temp_path(spark, "verdicts")
    predictions_df = inbox_batch_scoring(spark, data_dir, output, model_dir)
    ((latest_day,),) = predictions_df.agg(F.max("day")).collect()
    if latest_day is not None:
        inbox_batch_scoring(spark, data_dir, output, model_dir, latest_day)
    return verdict_totals(spark, output)


STORED_VERDICTS_REPORT_SQL = f"""
SELECT day, count(*) AS n_messages, count(*) - count(prediction) AS n_unreadable,
       count(*) FILTER (prediction = 1) AS n_spam, count(*) FILTER (prediction = 0) AS n_ham,
       avg(probability) AS mean_probability
FROM ({INBOX_BATCH_SCORING_SQL}) GROUP BY day
"""


def sender_spam_rates(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute message volume and predicted spam rate per sender, to identify bulk spammers."""
    return (
        _score_messages(spark, data_dir, model_dir, "sender_id")
        .groupBy("sender_id")
        .agg(
            *_message_count_columns(),
            F.avg("prediction").alias("flagged_share"),
            F.avg("probability").alias("mean_probability"),
        )
    )


SENDER_SPAM_RATES_SQL = f"""
WITH {INBOX_MARGINS_CTES}
SELECT sender_id, count(*) AS n_messages, count(*) FILTER (margin > 0) AS n_flagged,
       n_flagged / n_messages AS flagged_share, avg(1 / (1 + exp(-margin))) AS mean_probability
FROM margins GROUP BY sender_id
"""


def carrier_daily_spam_share(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each carrier's daily share of flagged spam. Unknown gateways have a null carrier."""
    day = truncate_to_day("received_at").alias("day")
    gateway_counts_df = (
        _score_messages(spark, data_dir, model_dir, day, "gateway_id")
        .groupBy("day", "gateway_id")
        .agg(*_message_count_columns())
    )
    carrier_counts_df = (
        lookup_join(
            gateway_counts_df,
            read_table(spark, data_dir, "gateways"),
            "gateway_id",
            "left",
        )
        .groupBy("day", "carrier")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )
    daily_flagged_total = F.sum("n_flagged").over(Window.partitionBy("day"))
    return carrier_counts_df.withColumn(
        "share_of_day", F.try_divide("n_flagged", daily_flagged_total)
    )


CARRIER_DAILY_SPAM_SHARE_SQL = f"""
WITH {INBOX_MARGINS_CTES}
SELECT received_at::DATE AS day, carrier, count(*) AS n_messages,
       count(*) FILTER (margin > 0) AS n_flagged,
       n_flagged / nullif(sum(n_flagged) OVER (PARTITION BY day), 0) AS share_of_day
FROM margins LEFT JOIN gateways USING (gateway_id) GROUP BY day, carrier
"""


def model_disagreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the messages each stored model would flag or unflag relative to the active model."""
    model_dir = resolve_model_folder(spark, model_dir or data_dir)
    active_classifier = load_classifier(spark, model_dir)
    messages_df = _read_messages(spark, data_dir)
    flagged_by_active = F.col("in_service") > 0

    def build_counts_struct(model_id: int, margin_col: str) -> Column:
        flagged = F.col(margin_col) > 0
        return F.struct(
            F.lit(model_id).cast("bigint").alias("model_id"),
            F.count("*").alias("n_messages"),
            F.count_if(flagged).alias("n_flagged"),
            F.count_if(flagged & ~flagged_by_active).alias("n_added"),
            F.count_if(~flagged & flagged_by_active).alias("n_released"),
        )

    def compare_model_batch(models: dict[int, scoring.LinearModel]) -> DataFrame:
        models_by_column = {
            f"margin_{index}": model for index, model in enumerate(models.values())
        }
        margins_df = scoring.compute_text_margins(
            messages_df,
            active_classifier.vectors,
            {**models_by_column, "in_service": active_classifier.model},
        )
        model_counts = F.array(
            *map(build_counts_struct, models, models_by_column)
        ).alias("tallies")
        return margins_df.agg(model_counts).select(F.inline("tallies"))

    return reduce(
        DataFrame.union, map(compare_model_batch, iter_model_batches(spark, model_dir))
    )


MODEL_DISAGREEMENT_SQL = f"""
WITH {MESSAGES_CTE}, {margin_ctes("messages", "message_id", "spam_models")},
verdicts AS (
    SELECT model_id, margin > 0 AS flagged,
           arg_max(margin > 0, model_id) OVER (PARTITION BY message_id) AS flagged_now
    FROM margins
)
SELECT model_id, count(flagged) AS n_messages, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND NOT flagged_now) AS n_added,
       count(*) FILTER (flagged_now AND NOT flagged) AS n_released
FROM spam_models LEFT JOIN verdicts USING (model_id) GROUP BY model_id
"""


def reported_quality_by_day(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the active model against recipient reports, grouped by day received.

    Each reported message counts once, with its latest label. A drop in spam recall indicates that
    the model is missing a new kind of spam.
    """
    labels_df = latest_labels(read_table(spark, data_dir, "sms_reports")).select(
        "message_id", "label"
    )
    messages_df = _read_messages(
        spark, data_dir, truncate_to_day("received_at").alias("day")
    )
    reported_df = prefilter_by_ids(messages_df, labels_df, "message_id")
    scored_df = load_classifier(spark, model_dir or data_dir).score(reported_df)
    return quality_report(
        checkpoint(scored_df.join(labels_df, "message_id")), "margin", ["day"]
    )


REPORTED_QUALITY_BY_DAY_SQL = f"""
WITH {INBOX_MARGINS_CTES},
judged AS (
    SELECT received_at::DATE AS day, label, round(margin, 12) AS score,
           ((margin > 0) = (label = 1))::INT AS correct
    FROM margins JOIN ({REPORT_LABEL_UPSERT_SQL}) USING (message_id)
), {auc_ctes("judged", "day", "score")}
SELECT day, count(*) AS n_rows, auc, avg(correct) AS accuracy,
       avg(correct) FILTER (label = 1) AS spam_recall, avg(correct) FILTER (label = 0) AS ham_recall
FROM judged JOIN aucs USING (day) GROUP BY day, auc
"""


def word_influence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Sum each vocabulary word's contribution to inbox margins (positive: spam, negative: ham)."""
    classifier = load_classifier(spark, model_dir or data_dir)
    deduplicated_df = deduplicate_messages(read_table(spark, data_dir, "sms_inbox"))
    return scoring.word_influence(deduplicated_df, classifier.vectors, classifier.model)


WORD_INFLUENCE_SQL = f"""
WITH {INBOX_MARGINS_CTES}
SELECT word, weight, count(pos) AS n_occurrences, coalesce(sum(weight / n_tokens), 0) AS influence
FROM word_weights LEFT JOIN tokens USING (word) GROUP BY word, weight
"""


def flagged_message_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 3
) -> DataFrame:
    """Return the top ``n`` contributing words per flagged message, to answer sender appeals."""
    classifier = load_classifier(spark, model_dir or data_dir)
    messages_df = _read_messages(spark, data_dir)
    deduplicated_df = deduplicate_messages(messages_df)
    text_bytes = measure_table_bytes(messages_df)
    return scoring.top_contributing_words(
        deduplicated_df,
        "message_id",
        classifier.vectors,
        classifier.model,
        n,
        text_bytes,
    )


FLAGGED_MESSAGE_REASONS_SQL = f"""
WITH {INBOX_MARGINS_CTES},
shares AS (
    SELECT message_id, word, count(*) / any_value(n_tokens) AS share FROM tokens GROUP BY ALL
)
SELECT message_id, margin,
       row_number() OVER (PARTITION BY message_id ORDER BY round(weight * share, 9) DESC, word)::INT
       AS position, word, weight * share AS push
FROM margins JOIN shares USING (message_id) JOIN word_weights USING (word)
WHERE margin > 0 AND weight > 0 QUALIFY position <= 3
"""


def _read_messages(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    inbox_df = read_table(spark, data_dir, "sms_inbox")
    return filter_messages_with_text(inbox_df).select("message_id", *columns, "text")


def _score_messages(
    spark: SparkSession, data_dir: str, model_dir: str | None, *columns: Column | str
) -> DataFrame:
    return load_classifier(spark, model_dir or data_dir).score(
        _read_messages(spark, data_dir, *columns)
    )


def _message_count_columns() -> list[Column]:
    flagged = F.col("prediction") == SPAM_LABEL
    return [F.count("*").alias("n_messages"), F.count_if(flagged).alias("n_flagged")]
