"""Full-table aggregates and lookup joins for load reconciliation and throughput benchmarking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.operators.joins import lookup_join
from chaffline.sources.tables import read_table

# Default sizes of the id ranges used for the sum and the join.
SUMMED_IDS = 1_000_000_000
JOINED_IDS = 1_005_000_000


def id_range_sum_and_join(
    spark: SparkSession,
    data_dir: str,
    summed_ids: int = SUMMED_IDS,
    joined_ids: int = JOINED_IDS,
) -> DataFrame:
    """Sum one generated id range and count the rows from joining another to the gateways table.

    Both ranges are deliberately generated in full, because the job is a benchmark of cluster
    throughput.
    """
    gateway_ids_df = (
        read_table(spark, data_dir, "gateways").select("gateway_id").toDF("id")
    )
    join_count_df = lookup_join(spark.range(joined_ids), gateway_ids_df, "id").agg(
        F.count("*")
    )
    id_sum_df = spark.range(summed_ids).agg(F.sum("id").alias("id_sum"))
    return id_sum_df.withColumn("join_count", join_count_df.scalar())


ID_RANGE_SUM_AND_JOIN_SQL = """
SELECT 999999999::BIGINT * 1000000000 // 2 AS id_sum, count(*) AS join_count
FROM gateways WHERE gateway_id BETWEEN 0 AND 1004999999
"""


def inbox_count_and_id_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inbox row count and exact id sum, including redeliveries, to reconcile a load."""
    id_sum = F.sum(F.col("message_id").cast("decimal(38, 0)"))
    inbox_df = read_table(spark, data_dir, "sms_inbox")
    return inbox_df.agg(F.count("*").alias("n_rows"), id_sum.alias("id_sum"))


INBOX_COUNT_AND_ID_SUM_SQL = """
SELECT count(*) AS n_rows, sum(message_id)::DECIMAL(38, 0) AS id_sum FROM sms_inbox
"""


def inbox_gateway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the inbox to the gateways table to add each row's carrier."""
    inbox_df = read_table(spark, data_dir, "sms_inbox").select(
        "gateway_id", "message_id", "sender_id"
    )
    return lookup_join(inbox_df, read_table(spark, data_dir, "gateways"), "gateway_id")


INBOX_GATEWAY_JOIN_SQL = """
SELECT gateway_id, message_id, sender_id, carrier FROM sms_inbox JOIN gateways USING (gateway_id)
"""
