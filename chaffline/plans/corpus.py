"""Jobs that build labelled datasets from text files, imported lines and recipient reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.functions.labels import (
    DEFAULT_NUM_FOLDS,
    SEED,
    TRAIN,
    field_label,
    assign_fold,
    substring_label,
)
from chaffline.functions.text import utf16_length
from chaffline.functions.times import truncate_to_week, within_days
from chaffline.operators import corpus
from chaffline.operators.reports import (
    latest_labels,
    build_examples_from_reports,
    filter_valid_reports,
)
from chaffline.plans.shared_sql import MESSAGES_CTE, RECORDS_CTE
from chaffline.sources.tables import read_table, table_path, write_table
from chaffline.sources.text_files import read_lines, read_numbered_lines, steady_blocks
from chaffline.sources.upserts import UpsertTable
from chaffline.workspace import new_temp_path

LABELS_SCHEMA = (
    "message_id bigint, label double, report_id bigint, reported_at timestamp_ntz"
)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``sms_lines`` into records with text, label and split, skipping each file's header."""
    return corpus.parse_records(
        read_table(spark, data_dir, "sms_lines").where(F.col("line_no") > 1)
    )


def import_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the numbered lines of a folder of text files to the ``sms_lines`` table in ``output``."""
    path = table_path(output or new_temp_path(spark, "lines"), "sms_lines")
    with steady_blocks(spark):
        return write_table(read_numbered_lines(spark, folder), path)


def load_corpus(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    strict_labels: bool = False,
) -> DataFrame:
    """Load a folder of labelled text files into a corpus partitioned by split, and return its rows.

    Only the first line of each file is dropped. A line is labelled spam if it contains "spam"
    anywhere or, with ``strict_labels``, only if its class field is "spam".
    """
    label_rule = field_label if strict_labels else substring_label
    with steady_blocks(spark):
        records = corpus.parse_records(read_lines(spark, folder), label_rule).drop(
            "line"
        )
        return write_table(records, output or new_temp_path(spark, "corpus"), ["split"])


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with both rules, to show where "spam" in the message flips its label."""
    return read_records(spark, data_dir).select(
        "line_id",
        "text",
        "label",
        field_label("line").alias("field_label"),
        utf16_length("text").alias("text_length"),
    )


LABEL_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, text, label, (split_part(line, chr(9), 1) = 'spam')::INT::DOUBLE AS field_label,
       text_length
FROM records
"""


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance per split. Splitting by text length is only approximately 80/20."""
    return corpus.class_balance(read_records(spark, data_dir))


SPLIT_CLASS_BALANCE_SQL = f"""
WITH {RECORDS_CTE}
SELECT split, label, count(*) AS n_records,
       n_records / sum(n_records) OVER (PARTITION BY split) AS share_of_split,
       n_records / sum(n_records) OVER (PARTITION BY label) AS share_of_label,
       avg(text_length) AS mean_length
FROM records GROUP BY split, label
"""


def assign_folds(
    spark: SparkSession, data_dir: str, folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign training records to cross-validation folds, pseudo-randomly but reproducibly."""
    train_records = corpus.filter_by_split(read_records(spark, data_dir), TRAIN)
    return train_records.select(
        "line_id", "label", assign_fold("line_id", folds, seed).alias("fold")
    )


def labelled_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the corpus with one labelled example per report, keeping duplicate rows."""
    records = read_records(spark, data_dir)
    report_examples = build_examples_from_reports(
        read_table(spark, data_dir, "sms_reports"),
        read_table(spark, data_dir, "sms_inbox"),
    )
    return records.select("text", "label", F.lit("corpus").alias("origin")).union(
        report_examples.select("text", "label", F.lit("report"))
    )


LABELLED_SET_UNION_SQL = f"""
WITH {RECORDS_CTE}, {MESSAGES_CTE}
SELECT text, label, 'corpus' AS origin FROM records
UNION ALL
SELECT text, label, 'report'
FROM (SELECT DISTINCT * FROM sms_reports WHERE label IN (0, 1)) JOIN messages USING (message_id)
"""


def sms_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate lines and quarantine those that would be dropped, truncated or mislabelled on load.

    A single pass writes three partitions under ``output``: ``verdict=ok``, ``verdict=quarantine``
    and ``verdict=header``. Returns line counts per file and status.
    """
    validated_lines = corpus.with_line_status(read_table(spark, data_dir, "sms_lines"))
    status = F.col("status")
    verdict = F.when(
        status.isin(corpus.STATUS_OK, corpus.STATUS_HEADER), status
    ).otherwise("quarantine")
    output = output or new_temp_path(spark, "checked-lines")
    return (
        write_table(validated_lines.withColumn("verdict", verdict), output, ["verdict"])
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


SMS_LINE_VALIDATION_SQL = """
WITH parsed AS (
    SELECT *, string_split(line, chr(9)) AS fields, fields[1] IN ('ham', 'spam') AS known,
           len([field FOR field IN fields[2:] IF field <> '']) AS n_messages
    FROM sms_lines
)
SELECT file_name,
       CASE WHEN line_no = 1 AND known THEN 'lost_record'
            WHEN line_no = 1 THEN 'header'
            WHEN replace(line, chr(9), '') = '' THEN 'blank'
            WHEN len(fields) = 1 THEN 'no_tab'
            WHEN NOT known THEN 'unknown_class'
            WHEN n_messages = 0 THEN 'no_message'
            WHEN n_messages > 1 THEN 'extra_fields'
            WHEN fields[1] = 'ham' AND contains(line, 'spam') THEN 'mislabelled'
            ELSE 'ok' END AS status,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM parsed GROUP BY ALL
"""


def report_label_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert reports into a table of current labels, in weekly batches by ``received_at``.

    The table records the last week processed. The next run reprocesses that week, since it may have
    been incomplete; this is safe because the upsert is idempotent.
    """
    table = UpsertTable(
        spark, output or new_temp_path(spark, "labels"), LABELS_SCHEMA, latest_labels
    )
    reports = filter_valid_reports(read_table(spark, data_dir, "sms_reports"))
    resume_from = table.runs.last_batch() or 0
    for (week_start,) in sorted(
        reports.select(truncate_to_week("received_at")).distinct().collect()
    ):
        if week_start.toordinal() >= resume_from:
            weekly_reports = reports.where(within_days("received_at", week_start, 7))
            table.upsert(latest_labels(weekly_reports), week_start.toordinal())
    return table.read()


REPORT_LABEL_UPSERT_SQL = """
SELECT message_id, label, report_id, reported_at
FROM sms_reports WHERE message_id IS NOT NULL AND label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reported_at DESC, report_id DESC) = 1
"""
