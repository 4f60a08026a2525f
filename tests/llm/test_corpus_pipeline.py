"""End-to-end tests for the five-stage pipeline on a corpus with injected defects."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from chaffline.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.crashes import Crash, crash_on_call
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
    write_tables,
)


def test_each_stage_removes_its_defect_and_run_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    corpus = make_labelled_corpus()
    original = prose(rng, 3000)
    passage = prose(rng, 60)
    unique_parts = [prose(rng, 300) for _ in range(2)]
    injected_docs = {
        1000: original,
        1001: original,
        1002: f"{original} ka",
        1003: f"{unique_parts[0]}\n{passage}",
        1004: f"{passage}\n{unique_parts[1]}",
        1005: passage,
    }
    clean_ids = {
        doc_id
        for doc_id, high_quality, toxic in corpus["labels"]
        if high_quality and not toxic
    }
    toxic_ids = {doc_id for doc_id, _, toxic in corpus["labels"] if toxic}
    corpus["documents"] += [
        (i, text, None, None, len(text)) for i, text in injected_docs.items()
    ]
    data_dir = write_tables(spark, tmp_path, **corpus)
    output_dir = str(tmp_path / "out")

    crash_on_call(monkeypatch, corpus_pipeline.substrings, "remove_repeats", 1)
    with pytest.raises(Crash):
        corpus_pipeline.run(spark, data_dir, output_dir)
    crash_on_call(monkeypatch, corpus_pipeline.quality, "fit_quality_model", 1)
    pieces = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    high_quality, non_toxic, deduplicated, trimmed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert set(high_quality) == clean_ids | toxic_ids | set(injected_docs)
    assert set(non_toxic) == clean_ids | set(injected_docs)
    assert set(deduplicated) == set(non_toxic) - {1001, 1002}
    assert (
        set(trimmed) == set(deduplicated) - {1005} == {piece.doc_id for piece in pieces}
    )
    assert [trimmed[1003].text, trimmed[1004].text] == [
        f"{unique_parts[0]}\n",
        unique_parts[1],
    ]
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert all(trimmed[doc_id] == high_quality[doc_id] for doc_id in clean_ids)


def test_edge_case_rows_pass_all_stages_without_labels(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[3], (None, "a text without an id", None, None, None)]
    data_dir = write_tables(spark, tmp_path, documents=rows, labels=[])
    docs = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs = with_conflicting_columns(
            docs, "score", "flagged", "fingerprint", "kept_text", "length"
        )
        docs = stage(spark, docs, data_dir).checkpoint()
    # The three texts without words count as duplicates of each other.
    expected = [0, *range(3, len(EDGE_CASE_TEXTS)), None]
    assert collect_sorted_rows(docs.where("piece = 0").select("doc_id")) == [
        (doc_id,) for doc_id in expected
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[(1, 1, 0)])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
