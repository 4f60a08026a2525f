"""Parquet I/O helpers and schemas for the input tables at ``<folder>/<name>.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaffline.sources import folders

# Dimension of the stored word vectors, model weights and feature rows.
VECTOR_DIM = 50

SCHEMAS = {
    "sms_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "sms_inbox": (
        "message_id bigint, sender_id bigint, gateway_id bigint, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, text string"
    ),
    "sms_reports": (
        "report_id bigint, message_id bigint, label double, reported_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "gateways": "gateway_id bigint, carrier string",
    "token_vectors": "word string, vector array<float>",
    "spam_models": "model_id bigint, intercept double, weights array<double>",
    "feature_rows": "row_id bigint, label double, features array<float>",
    "score_log": (
        "score_id bigint, classifier string, scored_at timestamp_ntz, label double, "
        "probability double, prediction double"
    ),
    "trial_scores": (
        "search_id bigint, vector_size int, reg_param double, fold int, example_id bigint, "
        "label double, margin double"
    ),
    "cars": (
        "car string, mpg double, cyl int, disp double, hp int, drat double, wt double, "
        "qsec double, vs int, am int, gear int, carb int"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder with the named table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing_dir)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table. Concurrent writers are not supported."""
    # With the default attempt id, this write would also commit task files left behind by a crashed
    # write, duplicating their rows.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    return read_partitions(
        spark, path, [path] if folders.list_folder(spark, path) else [], schema
    )


def read_partitions(
    spark: SparkSession, path: str, partition_paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given partition folders without listing others. Columns are in schema order."""
    if not partition_paths:
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
    return df.select(*StructType.fromDDL(schema).names)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, matching fields to the schema by position.

    Using Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
