"""Parse ``class<TAB>message`` lines into labelled records and validate those lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaffline.functions.labels import (
    HAM_CLASS,
    SPAM_CLASS,
    split_by_text_length,
    substring_label,
)
from chaffline.functions.text import TAB, first_field, last_field, utf16_length

LabelRule = Callable[[str], Column]

CORPUS_SCHEMA = (
    "line_id bigint, file_name string, text string, label double, split string"
)

STATUS_OK = "ok"
STATUS_HEADER = "header"


def parse_records(
    lines_df: DataFrame, label_rule: LabelRule = substring_label
) -> DataFrame:
    """Add ``text``, ``label`` and ``split`` columns. Nothing is trimmed, unquoted or dropped."""
    labelled_df = lines_df.withColumns(
        {"text": last_field("line"), "label": label_rule("line")}
    )
    return labelled_df.withColumn("split", split_by_text_length("text"))


def filter_by_split(records_df: DataFrame, split: str) -> DataFrame:
    """Return the records in the given split (training or test)."""
    return records_df.where(F.col("split") == split)


def class_balance(records_df: DataFrame) -> DataFrame:
    """Return the record count, shares and mean text length for each split and label pair."""
    stats_df = records_df.groupBy("split", "label").agg(
        F.count("*").alias("n_records"),
        F.avg(utf16_length("text")).alias("mean_length"),
    )

    def share_of(column: str) -> Column:
        total = F.sum("n_records").over(Window.partitionBy(column))
        return (F.col("n_records") / total).alias(f"share_of_{column}")

    return stats_df.select(
        "split",
        "label",
        "n_records",
        share_of("split"),
        share_of("label"),
        "mean_length",
    )


def with_line_status(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first data quality issue found in each numbered line.

    - ``header``, ``lost_record``: the first line, dropped on load; the latter if it is a record.
    - ``blank``, ``no_tab``, ``unknown_class``, ``no_message``: not a valid class and message pair.
    - ``extra_fields``: only the last field would be kept.
    - ``mislabelled``: ham that contains the spam marker and would therefore be labelled spam.
    - ``ok``: no issues found.
    """
    line = F.col("line")
    declared_class = first_field(line)
    is_known_class = declared_class.isin(HAM_CLASS, SPAM_CLASS)
    n_nonempty_fields = F.array_size(F.array_remove(F.split(line, TAB), ""))
    status = (
        F.when(
            F.col("line_no") == 1,
            F.when(is_known_class, "lost_record").otherwise(STATUS_HEADER),
        )
        .when(n_nonempty_fields == 0, "blank")
        .when(~line.contains(TAB), "no_tab")
        .when(~is_known_class, "unknown_class")
        .when(n_nonempty_fields == 1, "no_message")
        .when(n_nonempty_fields > 2, "extra_fields")
        .when((declared_class == HAM_CLASS) & line.contains(SPAM_CLASS), "mislabelled")
        .otherwise(STATUS_OK)
    )
    return lines_df.withColumn("status", status)
