"""Expressions for long literal lists, built as SQL text to avoid one JVM call per value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(numbers: Iterable[int | float]) -> Column:
    """Build an array literal of 64-bit integers or doubles."""
    return F.expr(f"array({_format_sql_literals(numbers)})")


def is_in_literals(expression: str, numbers: Iterable[int | float]) -> Column:
    """Check whether a SQL expression equals any of the numbers. An empty list gives false."""
    literals_sql = _format_sql_literals(numbers)
    return F.expr(f"{expression} IN ({literals_sql})") if literals_sql else F.lit(False)


def _format_sql_literals(numbers: Iterable[int | float]) -> str:
    return ", ".join(
        f"{n}L" if isinstance(n, int) else f"double('{n}')" for n in numbers
    )
