"""Tests that the CLI forwards its arguments to the jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from chaffline import cli
from tests.made_up import START


def test_prints_result(spark, awkward_dir, capsys):
    cli.main(["query_cars", awkward_dir, "SELECT max(cyl) AS most FROM cars"])
    assert "|  12|" in capsys.readouterr().out


def test_parses_dates_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    day = START.date()
    cli.main(
        ["inbox_batch_scoring", awkward_dir, "--day", str(day), "--save", output_path]
    )
    assert {row.day for row in spark.read.parquet(output_path).collect()} == {day}


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert "--save" in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text()
