"""Test column expressions against known examples, plain Python and MLlib."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from chaffline.functions.labels import field_label, assign_fold
from chaffline.functions.literals import array_literal, is_in_literals
from chaffline.functions.text import last_field, tokenize, utf16_length
from chaffline.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    truncate_to_week,
    within_days,
)
from chaffline.functions.vectors import dot, prediction_columns
from chaffline.operators.corpus import parse_records, with_line_status
from chaffline.sources.tables import create_local_df
from tests.compare import assert_rows_equal, collect_sorted_rows

EDGE_CASE_CHARS = " \t\n\x0b\x0c\r\x1c\x85\xa0aZİΣé,\U0001f600"
EDGE_CASE_TEXT_STRATEGY = st.lists(st.text(EDGE_CASE_CHARS, max_size=8), min_size=30)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parses_lines_into_records(spark):
    # Synthetic cases: line, text, label, split, label from the first field, UTF-16 length.
    cases = [
        ("spam\tclaim a prize", "claim a prize", 1.0, "train", 1.0, 13),
        ("ham\tsee you at noon", "see you at noon", 0.0, "train", 0.0, 15),
        ("ham\tthat was spam", "that was spam", 1.0, "train", 0.0, 13),
        ("SPAM\twin cash", "win cash", 0.0, "test", 0.0, 8),
        ("spam\tpart one\tpart two!", "part two!", 1.0, "test", 1.0, 9),
        ("ham\t", "ham", 0.0, "train", 0.0, 3),
        ("no tabs", "no tabs", 0.0, "train", 0.0, 7),
        ("", "", 0.0, "train", 0.0, 0),
        ('ham\t"open quote', '"open quote', 0.0, "train", 0.0, 11),
        ("ham\tthanks\U0001f600", "thanks\U0001f600", 0.0, "test", 0.0, 8),
        ("\t", "", 0.0, "train", 0.0, 0),
    ]
    records_df = parse_records(
        create_local_df(spark, [case[:1] for case in cases], "line string")
    )
    assert_rows_equal(
        records_df.select("*", field_label("line"), utf16_length("text")), cases
    )


def test_line_status_uses_first_matching_rule(spark):
    # Synthetic lines, most of them deliberately malformed.
    cases = [
        (1, "kind\tbody", "header"),
        (1, "spam", "lost_record"),
        (2, "\t\t", "blank"),
        (2, "ham", "no_tab"),
        (2, "\thello", "unknown_class"),
        (2, "Ham\ta\tb", "unknown_class"),
        (2, "ham\t\t", "no_message"),
        (2, "ham\tspam\tb", "extra_fields"),
        (2, "ham\tnot spam", "mislabelled"),
        (2, "ham\t\t \t", "ok"),
    ]
    lines_df = create_local_df(
        spark, [case[:2] for case in cases], "line_no bigint, line string"
    )
    assert_rows_equal(with_line_status(lines_df), cases)


def test_tokenize_returns_expected_tokens(spark):
    cases = {
        "Hi,  YOU!": ["hi,", "", "you!"],
        " a b  ": ["", "a", "b"],
        "a\tb\t": ["a", "b"],
        "": [""],
        " \n": [],
        "a\xa0b": ["a\xa0b"],
        "a\x0bb": ["a", "b"],
        None: None,
    }
    assert evaluate(spark, tokenize("x"), cases) == [*cases.values()]


def test_tokenize_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, tokenize("x"), ["WIN É"]) == [["win", "é"]]
    finally:
        locale_class.setDefault(original_locale)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_text_functions_match_mllib_and_python(spark, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    mllib_df = Tokenizer(inputCol="text", outputCol="stock").transform(df)
    result_df = mllib_df.select(
        "*", tokenize("text"), last_field("text"), utf16_length("text")
    )
    for text, mllib_tokens, actual_tokens, field, length in result_df.collect():
        # When lowercasing, Java detects a final sigma by word boundaries; Unicode uses cased letters.
        if "Σ" not in text:
            assert actual_tokens == mllib_tokens
        assert "".join(actual_tokens) == "".join(
            c for c in text.lower() if c not in " \t\n\x0b\x0c\r"
        )
        assert field == ["", *filter(None, text.split("\t"))][-1]
        assert length == len(text.encode("utf-16-le")) // 2


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    ids_df = spark.range(2**40, 2**40 + 50_000, 5)
    folds_df = ids_df.withColumn("fold", assign_fold("id"))
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 2000), abs=200)
    assert collect_sorted_rows(folds_df) == collect_sorted_rows(
        ids_df.repartition(3).withColumn("fold", assign_fold("id"))
    )
    assert collect_sorted_rows(folds_df) != collect_sorted_rows(
        ids_df.withColumn("fold", assign_fold("id", seed=1))
    )


def test_time_functions_ignore_session_time_zone(spark):
    new_york_dst_gap = dt.datetime(2025, 3, 9, 2, 30)
    time_struct = F.struct(
        truncate_to_hour("x"),
        truncate_to_day("x"),
        truncate_to_week("x"),
        within_days("x", dt.date(2025, 3, 9)),
    )
    sunday, monday = evaluate(
        spark,
        time_struct,
        [new_york_dst_gap, dt.datetime(2025, 3, 10)],
        "timestamp_ntz",
    )
    assert sunday == (
        dt.datetime(2025, 3, 9, 2),
        dt.date(2025, 3, 9),
        dt.date(2025, 3, 3),
        True,
    )
    assert monday == (
        dt.datetime(2025, 3, 10),
        dt.date(2025, 3, 10),
        dt.date(2025, 3, 10),
        False,
    )


def test_dot_returns_null_for_incomplete_vectors(spark):
    vectors = [[1.0, 2.0], [1.0], [1.0, None], None]
    assert evaluate(spark, dot("x", [3.0, 1e-5]), vectors, "array<float>") == [
        3.00002,
        *[None] * 3,
    ]


def test_predictions_at_threshold_and_extreme_margins(spark):
    predictions = F.struct(*prediction_columns("x").values())
    assert evaluate(spark, predictions, [0.0, 1e6, -1e6, None], "double") == [
        (0.5, 0.0),
        (1.0, 1.0),
        (0.0, 0.0),
        (None, None),
    ]


def test_literals_preserve_full_precision(spark):
    doubles = [0.1 + 0.2, 5e-324, -math.inf]
    longs = [-(2**63), 2**63 - 1]
    assert evaluate(
        spark, F.struct(array_literal(doubles), array_literal(longs)), [""]
    ) == [(doubles, longs)]
    assert evaluate(
        spark, is_in_literals("x", doubles), [0.3, 0.1 + 0.2], "double"
    ) == [False, True]
    assert evaluate(spark, is_in_literals("x", []), [0.3], "double") == [False]
