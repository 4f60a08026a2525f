"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(base_dir, scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result for ``sql``, using :func:`assert_same_table`."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to ``TOLERANCE``."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(map(tuple, df.collect()), key=_nulls_last_key)


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert equal rows, ignoring row order and comparing floats to ``TOLERANCE``."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_nulls_last_key)
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by definition, as the fraction of correctly ranked spam/ham pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    spam = scores[labels == 1, None]
    ham = scores[None, labels == 0]
    return (
        float(((spam > ham) + (spam == ham) / 2).mean())
        if spam.size and ham.size
        else None
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=1e-12)
    return got == wanted


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 10)
        for name in table.schema.names
        if name not in non_float_cols
    }
    sort_keys = pa.table({**non_float_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
