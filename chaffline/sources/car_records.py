"""Reader for car road-test records in JSON Lines, which distinguishes null from empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaffline.sources.tables import SCHEMAS


def read_car_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records using the twelve-field ``cars`` schema. A malformed record fails the job."""
    return spark.read.json(path, schema=SCHEMAS["cars"], mode="FAILFAST")
