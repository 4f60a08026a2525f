"""Shared pytest fixtures for the SparkSession and test data directories."""

from __future__ import annotations

import pytest

from chaffline.operators import bands
from chaffline.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from chaffline.session import build_session
from chaffline.sources.tables import SCHEMAS
from tests.made_up import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession that retries failed tasks once and uses a time zone with DST."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Force large-table code paths on small inputs: no broadcast, hot key handling, many bands."""
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(HOT_KEY_ROWS_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(bands, "ROWS_PER_BAND", 10)
    monkeypatch.setattr(bands, "SAMPLED_PER_BAND", 4)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates, hot keys and unusual text."""
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write tables that are all empty except for ``spam_models``."""
    tables = {
        **dict.fromkeys(SCHEMAS, []),
        "spam_models": make_edge_case_tables()["spam_models"],
    }
    return write_tables(spark, tmp_path_factory.mktemp("empty"), **tables)
