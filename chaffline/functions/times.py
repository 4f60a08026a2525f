"""Truncation and range filters for ``timestamp_ntz`` columns. All ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(truncate_to_day(column), "week")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(column), truncate_to_day(column).cast("timestamp_ntz")
    )


def within_days(column: str, start_date: dt.date, days: int = 1) -> Column:
    """Check whether a timestamp is in a date range, in a form that allows Parquet pushdown."""
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (start_date, start_date + dt.timedelta(days))
    )
    return (F.col(column) >= start) & (F.col(column) < end)
