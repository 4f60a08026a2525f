"""Tests for running the corpus preparation jobs from the command line."""

from __future__ import annotations

import runpy

from tests.compare import assert_rows_equal
from tests.llm.made_up import write_tables


def test_job_parses_options_and_saves_result(spark, tmp_path, monkeypatch):
    embeddings = [(0, [1.0], None), (1, [2.0], None), (2, [3.0], None)]
    data_dir = write_tables(spark, tmp_path, embeddings=embeddings)
    output_path = f"{tmp_path}/result"
    arguments = [
        "exact_top_matches",
        data_dir,
        "--k",
        "1",
        "--scale",
        "2",
        "--save",
        output_path,
    ]
    monkeypatch.setattr("sys.argv", ["chaffline.llm", *arguments])
    runpy.run_module("chaffline.llm", run_name="__main__")
    assert_rows_equal(spark.read.parquet(output_path), [(0, 1, 2, 12)])
