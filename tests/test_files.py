"""Round-trip tests for reading text files and car record files."""

from __future__ import annotations

import gzip
import json
import shutil
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from chaffline.plans.cars import load_cars
from chaffline.plans.corpus import (
    import_lines,
    label_lines,
    load_corpus,
    sms_line_validation,
)
from chaffline.sources.tables import read_table
from chaffline.sources.text_files import OPEN_COST_KEY, read_lines, read_numbered_lines
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import EDGE_CASE_LINES, make_labelled_lines

FILES = {
    "big.csv": ["kind\tbody", *make_labelled_lines(400), *EDGE_CASE_LINES],
    "long header.csv": ["h" * 5000, "ham\tafter a header longer than a block"],
    "blank+first%20.csv": ["", "", "ham\tkept"],
    "héader-only.csv": ["kind\tbody"],
    "empty.csv": [],
    **{f"small-{n}.csv": make_labelled_lines(3, seed=n) for n in range(12)},
}


@pytest.fixture
def text_folder(tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


@pytest.fixture(
    params=[1000, 2**27], ids=["many blocks per file", "many files per task"]
)
def block_size(request, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.mark.usefixtures("block_size")
def test_read_lines_drops_only_first_line_of_each_file(spark, text_folder):
    lines = read_lines(spark, text_folder).collect()
    expected = [(name, line) for name, content in FILES.items() for line in content[1:]]
    assert sorted((row.file_name, row.line) for row in lines) == sorted(expected)
    assert len({row.line_id for row in lines}) == len(expected)


@pytest.mark.usefixtures("block_size")
def test_lines_are_numbered_across_blocks(spark, text_folder):
    expected = [
        (name, *line)
        for name, content in FILES.items()
        for line in enumerate(content, 1)
    ]
    assert_rows_equal(read_numbered_lines(spark, text_folder).drop("line_id"), expected)


def test_numbered_line_ids_are_contiguous_for_any_block_size(
    spark, text_folder, configure
):
    baseline_rows = collect_sorted_rows(read_numbered_lines(spark, text_folder))
    assert [row[0] for row in baseline_rows] == [*range(sum(map(len, FILES.values())))]
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_sorted_rows(read_numbered_lines(spark, text_folder)) == baseline_rows


def test_load_corpus_compacts_small_files(spark, tmp_path, configure):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"kind\tbody\nham\t{i}\n")
    configure("spark.sql.files.maxPartitionBytes", "16m")
    configure("spark.sql.files.minPartitionNum", 2)
    corpus_df = load_corpus(spark, str(tmp_path))
    assert sorted(int(row.text) for row in corpus_df.collect()) == [*range(60)]
    assert len(corpus_df.inputFiles()) <= 3
    assert spark.conf.get(OPEN_COST_KEY, None) is None


def test_line_ids_and_folds_are_independent_of_block_size(
    spark, text_folder, configure
):
    baseline_rows = collect_sorted_rows(load_corpus(spark, text_folder))
    lazy_df = read_lines(spark, text_folder)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert collect_sorted_rows(load_corpus(spark, text_folder)) == baseline_rows
    with pytest.raises(PySparkException, match="cut into other blocks"):
        lazy_df.collect()


def test_line_ids_are_independent_of_folder_path(spark, text_folder, tmp_path):
    copy_dir = shutil.copytree(text_folder, tmp_path / "other place")
    assert collect_sorted_rows(
        read_lines(spark, f"{copy_dir}/")
    ) == collect_sorted_rows(read_lines(spark, text_folder))


def test_downstream_filter_does_not_affect_header_removal(spark, text_folder):
    spam_df = read_lines(spark, text_folder).where("line LIKE 'spam%'")
    assert spam_df.count() == sum(
        line.startswith("spam") for lines in FILES.values() for line in lines[1:]
    )


def test_read_lines_handles_line_endings_compression_and_subfolders(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "a.csv").write_bytes(b"head\r\none\rtwo\nthree")
    (tmp_path / "old" / "a.csv").write_bytes(b"head\nfour\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"head\nfive\n"))
    lines_by_id = {
        row.line_id: row.line for row in read_lines(spark, str(tmp_path)).collect()
    }
    assert set(lines_by_id.values()) == {"one", "two", "three", "four", "five"}


def test_corpus_is_partitioned_by_split(spark, text_folder, tmp_path):
    corpus_df = load_corpus(spark, text_folder, str(tmp_path / "corpus"))
    import_lines(spark, text_folder, str(tmp_path / "tables"))
    expected_df = label_lines(spark, str(tmp_path / "tables"))
    assert collect_sorted_rows(
        corpus_df.select("text", "label")
    ) == collect_sorted_rows(expected_df.select("text", "label"))

    test_split_df = spark.read.parquet(str(tmp_path / "corpus" / "split=test")).select(
        "text"
    )
    assert collect_sorted_rows(test_split_df) == collect_sorted_rows(
        expected_df.where("text_length % 10 >= 8").select("text")
    )

    strict_df = load_corpus(spark, text_folder, strict_labels=True).select(
        "text", "label"
    )
    assert collect_sorted_rows(strict_df) == collect_sorted_rows(
        expected_df.select("text", "field_label")
    )


def test_load_corpus_fails_if_output_exists(spark, text_folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        load_corpus(spark, text_folder, text_folder)


def test_validation_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "checked"
    summary = sms_line_validation(spark, awkward_dir, str(output_dir)).collect()
    valid_df = spark.read.parquet(str(output_dir / "verdict=ok"))
    quarantined_df = spark.read.parquet(str(output_dir / "verdict=quarantine"))
    assert valid_df.count() == sum(row.n_lines for row in summary if row.status == "ok")
    assert quarantined_df.count() == sum(
        row.n_lines for row in summary if row.status not in ("ok", "header")
    )
    quarantined_rows = collect_sorted_rows(
        quarantined_df.select("file_name", "line_no", "status")
    )
    assert ("_headless.gz", 1, "lost_record") in quarantined_rows


def test_load_cars_round_trips_records(spark, awkward_dir, tmp_path):
    cars = read_table(spark, awkward_dir, "cars").collect()
    (tmp_path / "cars.json").write_text(
        "\n".join(json.dumps(car.asDict()) for car in cars)
    )
    table_name = f"cars_{uuid.uuid4().hex}"
    load_cars(spark, str(tmp_path), table_name)
    expected = [(*car, bool({car.vs, car.am} - {0, 1, None})) for car in cars]
    assert_rows_equal(spark.sql(f"SELECT * FROM {table_name}"), expected)


def test_load_cars_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "cars.json").write_text('{"car": "alder", "cyl": "four"}')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_cars(spark, str(tmp_path), f"cars_{uuid.uuid4().hex}")
