"""Incrementally ingest text files from a landing folder into the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaffline.functions.text import utf16_length
from chaffline.operators.corpus import CORPUS_SCHEMA, parse_records
from chaffline.sources.tables import read_table_or_empty
from chaffline.streaming.launch import start_stream


def ingest_corpus(
    lines_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Assign each streamed line a label and split, and write it to ``<output>/corpus`` exactly once."""
    writer = (
        parse_records(lines_df)
        .drop("line")
        .writeStream.format("parquet")
        .partitionBy("split")
    )
    return start_stream(writer.option("path", f"{output}/corpus"), output, interval)


def read_ingested_corpus(spark: SparkSession, output: str) -> DataFrame:
    """Read the records ingested so far."""
    return read_table_or_empty(spark, f"{output}/corpus", CORPUS_SCHEMA)


def summarize_ingest(spark: SparkSession, output: str) -> DataFrame:
    """Compute control totals of the ingested records per file, split and label."""
    return (
        read_ingested_corpus(spark, output)
        .groupBy("file_name", "split", "label")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(utf16_length("text")).alias("total_length"),
        )
    )
