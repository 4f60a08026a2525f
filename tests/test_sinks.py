"""Tests for partitioned tables, append-only tables and upserts, including crash recovery."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from chaffline.plans import corpus
from chaffline.sources import folders
from chaffline.sources.ledger import AppendOnlyTable
from chaffline.sources.stored_table import PartitionedTable
from chaffline.sources.tables import create_local_df
from chaffline.sources.upserts import RUNS_PER_MERGE, UpsertTable, keep_latest_by
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.crashes import Crash, crash_on_call
from tests.made_up import hours_after_start, write_tables

SCHEMA = "name string, part int, n int"
DAY = dt.date(2025, 1, 1)
NEXT_DAY = dt.date(2025, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    assert table.read().count() == 0 and table.last_batch() is None
    table.replace(
        create_local_df(spark, [("a", 0, 1), (None, 0, 1), ("b", 1, 1)], SCHEMA),
        batch=0,
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    def sum_counts(existing_df, updates_df):
        grouped = existing_df.union(updates_df).groupBy("name", "part")
        return grouped.agg(F.sum("n").cast("int").alias("n"))

    unaffected_files = table.read([1]).inputFiles()
    table.merge(
        create_local_df(spark, [(None, 0, 2), ("c", 2, 2)], SCHEMA), sum_counts, 1
    )
    assert_rows_equal(
        table.read(), [("a", 0, 1), (None, 0, 3), ("b", 1, 1), ("c", 2, 2)]
    )
    assert table.read([1]).inputFiles() == unaffected_files and table.last_batch() == 1
    assert [folder.rpartition("/")[2] for folder in table.stale_folders()] == ["part=0"]


def test_sparse_upserts_do_not_rewrite_base_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, batch int", keep_latest_by(["key"])
    )
    keys_df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("key"))
    table.upsert(keys_df.withColumn("batch", F.lit(0)))
    n_batches = RUNS_PER_MERGE + 1
    for batch_id in range(1, n_batches + 1):
        updates_df = keys_df.where(F.coalesce("key", F.lit(0)) % 1000 == batch_id % 2)
        table.upsert(updates_df.withColumn("batch", F.lit(batch_id)), batch_id)

    total_rows_written = spark.read.parquet(str(tmp_path / "data")).count()
    assert total_rows_written <= 100_000 + 2 * 100 * n_batches
    assert len(table.runs.partitions()) == 3 and table.runs.last_batch() == n_batches
    batch_counts_df = table.read().groupBy("batch").count()
    assert_rows_equal(
        batch_counts_df, [(0, 99_800), (n_batches - 1, 100), (n_batches, 100)]
    )


def test_replace_with_empty_df_clears_partition(spark, table):
    table.replace(create_local_df(spark, [], SCHEMA), [0])
    assert_rows_equal(table.read(), [("b", 1, 1)])


def test_last_batch_reflects_latest_commit(spark, table):
    for batch_id in range(1, 9):
        table.replace(create_local_df(spark, [], SCHEMA), batch=batch_id)
        assert table.last_batch() == batch_id


def test_uncommitted_write_leaves_table_unchanged(spark, table, monkeypatch):
    crash_on_call(monkeypatch, folders, "publish", 1)
    with pytest.raises(Crash):
        table.replace(create_local_df(spark, [("z", 0, 9)], SCHEMA), batch=1)
    assert table.read().count() == 3 and table.last_batch() == 0


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    folders.write_json(spark, path, {"é": 1})
    with pytest.raises(FileExistsError):
        folders.write_json(spark, path, {})
    assert folders.read_json(spark, path) == {"é": 1}


def test_append_only_table_deduplicates_keys_after_crashed_write(spark, tmp_path):
    schema = "id int, day date"
    table = AppendOnlyTable(spark, str(tmp_path / "ledger"), schema, "id")
    table.add(create_local_df(spark, [(1, DAY)], schema))

    # Simulate the files left by a write that fails between task commit and job commit.
    (week_dir,) = (tmp_path / "ledger").glob("week=*")
    orphaned_dir = (
        tmp_path
        / "ledger"
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / week_dir.name
    )
    shutil.copytree(week_dir, orphaned_dir)
    for file in orphaned_dir.glob("*.parquet"):
        shutil.copy(file, orphaned_dir / "part-crashed.parquet")

    table.add(create_local_df(spark, [(1, DAY), (2, DAY), (3, NEXT_DAY)], schema))
    assert_rows_equal(table.read(), [(1, DAY), (2, DAY), (3, NEXT_DAY)])
    assert_rows_equal(table.read([NEXT_DAY, dt.date(2030, 1, 1)]), [(3, NEXT_DAY)])


def test_label_upsert_resumes_after_crash(spark, awkward_dir, tmp_path, monkeypatch):
    crash_on_call(monkeypatch, folders, "publish", 3)
    with pytest.raises(Crash):
        corpus.report_label_upsert(spark, awkward_dir, str(tmp_path))
    labels_df = corpus.report_label_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(labels_df, awkward_dir, corpus.REPORT_LABEL_UPSERT_SQL)


def test_incremental_upsert_completes_partial_week_and_keeps_latest_labels(
    spark, tmp_path
):
    initial_reports = [(1, 10, 1.0, hours_after_start(30), hours_after_start(30))]
    new_reports = [
        (2, 11, 0.0, hours_after_start(40), hours_after_start(40)),
        (3, 10, 0.0, hours_after_start(29), hours_after_start(400)),
    ]
    output_dir = str(tmp_path / "labels")
    initial_dir = write_tables(spark, tmp_path / "a", sms_reports=initial_reports)
    corpus.report_label_upsert(spark, initial_dir, output_dir)
    updated_dir = write_tables(
        spark, tmp_path / "b", sms_reports=initial_reports + new_reports
    )
    labels_df = corpus.report_label_upsert(spark, updated_dir, output_dir)
    assert_rows_equal(
        labels_df,
        [(10, 1.0, 1, hours_after_start(30)), (11, 0.0, 2, hours_after_start(40))],
    )
