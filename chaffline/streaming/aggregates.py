"""Running aggregates kept in Spark's state store and upserted into a table each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaffline.operators.metrics import is_correct, is_decided
from chaffline.sources.upserts import UpsertTable, keep_latest_by
from chaffline.streaming.launch import start_stream

RECALL_SCHEMA = (
    "classifier string, label double, n_rows bigint, n_correct bigint, recall double, "
    "last_scored_at timestamp_ntz"
)
CAR_MEANS_SCHEMA = "car string, cyl int, n_rows bigint, avg_mpg double, avg_wt double"


def track_class_recall(
    scores_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each classifier's running recall on spam and ham from a stream of scored rows."""
    n_rows = F.count("*")
    n_correct = F.count_if(is_correct())
    recalls_df = (
        scores_df.where(is_decided())
        .groupBy("classifier", "label")
        .agg(
            n_rows.alias("n_rows"),
            n_correct.alias("n_correct"),
            (n_correct / n_rows).alias("recall"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    return _start_upsert_stream(recalls_df, _recalls_table, output, interval)


def read_class_recalls(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics written by :func:`track_class_recall`."""
    return _recalls_table(spark, output).read()


def track_car_means(
    cars_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running mpg and weight averages for the car charts from road-test records."""
    means_df = cars_df.groupBy("car", "cyl").agg(
        F.count("*").alias("n_rows"),
        F.avg("mpg").alias("avg_mpg"),
        F.avg("wt").alias("avg_wt"),
    )
    return _start_upsert_stream(means_df, _car_means_table, output, interval)


def read_car_means(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest averages written by :func:`track_car_means`."""
    return _car_means_table(spark, output).read()


def _start_upsert_stream(
    aggregates_df: DataFrame,
    table_factory: Callable[[SparkSession, str], UpsertTable],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert changed groups each batch. Update mode emits full totals, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_factory(batch_df.sparkSession, output).upsert(batch_df, batch_id)

    return start_stream(
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        interval,
    )


def _recalls_table(spark: SparkSession, output: str) -> UpsertTable:
    resolve_fn = keep_latest_by(["classifier", "label"])
    return UpsertTable(spark, f"{output}/recalls", RECALL_SCHEMA, resolve_fn)


def _car_means_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output}/means", CAR_MEANS_SCHEMA, keep_latest_by(["car", "cyl"])
    )
