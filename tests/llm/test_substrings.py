"""Tests for substring deduplication, checked against a brute-force count of all word windows."""

from __future__ import annotations

import random

import pytest

from chaffline.llm import queries
from chaffline.llm.substrings import RepeatSearchConfig, remove_repeats
from tests.compare import assert_matches_sql, get_physical_plan, get_sample_dir
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)


def assert_matches_brute_force(spark, texts: list, config: RepeatSearchConfig) -> None:
    result = sorted(
        remove_repeats(make_texts_df(spark, enumerate(texts)), config).collect()
    )
    for row, expected in zip(
        result, remove_duplicate_windows(texts, config.min_words), strict=True
    ):
        assert (row.kept_text or "").encode().split() == expected, row.doc_id
        assert row.n_words == len((row.text or "").encode().split())
        assert (
            row.n_removed
            == row.n_words - len(expected)
            == sum(end - start for start, end in row.repeats)
        )


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for data_dir in (
        get_sample_dir("sf0.01"),
        write_tables(spark, tmp_path, documents=rows),
    ):
        result = queries.substring_dedup(spark, data_dir)
        assert_matches_sql(result, data_dir, queries.SUBSTRING_DEDUP_SQL)


@pytest.mark.parametrize("lane_occurrences", [3, 10_000])
@pytest.mark.parametrize(("min_words", "seed_words"), [(8, 1), (12, 5), (13, 12)])
def test_handles_overlapping_repeats_in_small_vocabulary(
    spark, min_words, seed_words, lane_occurrences
):
    rng = random.Random(min_words)
    vocabulary = "ab" if min_words > 8 else "abc"
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(80)]
    assert_matches_brute_force(
        spark, texts, RepeatSearchConfig(min_words, seed_words, lane_occurrences)
    )


def test_finds_rare_repeats_adjacent_to_frequent_line(spark):
    rng = random.Random(1)
    line, passage = prose(rng, 30), prose(rng, 60)
    contexts = [(prose(rng, n), prose(rng, 5 - n)) for n in range(6) for _ in range(10)]
    texts = [
        f"{prose(rng, 9)} {a} {line} {b} {prose(rng, 9)}"
        for a, b in contexts + contexts[::3]
    ]
    texts += [
        f"{prose(rng, 20)} {shared} {prose(rng, 20)}"
        for shared in [line, passage] * 150
    ]
    assert_matches_brute_force(spark, texts, RepeatSearchConfig(lane_occurrences=16))


def test_min_words_boundary_and_repeats_within_document(spark):
    rng = random.Random(2)
    below_threshold = prose(rng, 34)
    at_threshold = prose(rng, 35)
    passage = prose(rng, 50)
    texts = [
        below_threshold,
        f"X {below_threshold} Y",
        at_threshold,
        f"X {at_threshold}",
        "a " * 35,
        "b " * 36,
        "c d " * 20_000,
    ]
    texts += [
        at_threshold.upper(),
        f"{passage} {prose(rng, 200_000)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, RepeatSearchConfig())


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " keep\tthis\na b  c d\nand this \n"),
        (2, "a\nb c d"),
        (None, "x a b c d"),
    ]
    rows += [(3, "p q r s"), (3, "p q r s"), (3, "another text  here"), (None, None)]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "row_id", "n_words", "start", "anchor"
    )
    result = remove_repeats(docs, RepeatSearchConfig(3, 2)).collect()
    assert len(result) == len(rows) and {row.row_id for row in result} == {
        "the caller's"
    }
    assert {row.text: (row.kept_text, row.repeats) for row in result} == {
        rows[0][1]: (" keep\tthis\nand this \n", [(2, 6)]),
        "a\nb c d": ("", [(0, 4)]),
        "x a b c d": ("x ", [(1, 5)]),
        "p q r s": ("", [(0, 4)]),
        "another text  here": ("another text  here", []),
        None: (None, []),
    }


def test_texts_are_shuffled_only_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = queries.substring_dedup(spark, get_sample_dir("sf0.001"))
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_texts_df(spark, [])).collect() == []


def test_seed_words_must_be_less_than_min_words():
    with pytest.raises(ValueError, match="shorter"):
        RepeatSearchConfig(min_words=10)
