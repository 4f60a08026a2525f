"""Test reports and chart tables on a small dataset against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from chaffline.plans import cars, evaluation, inbox, words
from tests.compare import assert_rows_equal
from tests.made_up import START, hours_after_start, make_line_rows, write_tables

DAY = START.date()
NEXT_DAY = START.date() + dt.timedelta(1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    car_rows = [("a", 4, 20, 2), ("a", 4, 30, 4), ("a", 6, 15, 5), ("b", 4, 10, 1)]
    car_rows += [(None, 8, None, None)]
    lines = ["header", *["spam\twin  cash"] * 4, "ham\tWin cash now", "spam\tnow now"]
    # On the first day spam scores 0.9 and ham 0.6; on the next, spam 0.4 and ham 0.1.
    scores = [("m", 0, 1, 0.9), ("m", 0, 0, 0.6), ("m", 24, 1, 0.4), ("m", 24, 0, 0.1)]
    scores += [("stuck", 0, 1, 0.5), ("stuck", 0, 0, 0.5), ("silent", 0, 1, None)]
    # In the first search, size 50 has an AUC of 1 and size 100 an AUC of 0. They tie in the second.
    margins = {(1, 50): (2, 1), (1, 100): (1, 2), (2, 50): (1, 1), (2, 100): (3, 3)}
    messages = [
        (1, 0, "win win cash what"),
        (2, 0, "home"),
        (3, 24, "cash home"),
        (4, 24, None),
    ]
    reports = [(1, 1, 1), (2, 2, 1), (3, 2, 0), (4, 3, 1)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        cars=[
            (car, mpg, cyl, *[None] * 3, wt, *[None] * 5)
            for car, cyl, mpg, wt in car_rows
        ],
        sms_lines=make_line_rows({"f": lines}),
        score_log=[
            (i, model, hours_after_start(h), *label_score, 1)
            for i, (model, h, *label_score) in enumerate(scores)
        ],
        trial_scores=[
            (*trial_key, 0.1, 0, i, 1 - i, margin_pair[i])
            for trial_key, margin_pair in margins.items()
            for i in (0, 1)
        ],
        token_vectors=[
            ("win", [4.0]),
            ("cash", [2.0]),
            ("home", [-3.0]),
            ("unused", [1.0]),
        ],
        spam_models=[(1, -1.0, [1.0])],
        sms_inbox=[
            (message_id, 1, 1, None, hours_after_start(h), text)
            for message_id, h, text in messages * 2
        ],
        sms_reports=[
            (*report, hours_after_start(30 + report[0]), hours_after_start(40))
            for report in reports
        ],
    )


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


# The car charts use mean (mpg, wt) per cylinder count: (25, 3) and (15, 5) for car a, and (10, 1)
# for car b. The margins of the three messages with non-null text are 1.5, -4 and -1.5.
WORKED_EXAMPLES = [
    (cars.chart_weight_series, {}, [(6, 5, 1), (4, 2, 2), (8, None, 3)]),
    (
        cars.chart_car_cloud,
        {},
        [("a", 20, 4, 1), ("b", 10, 1, 2), (None, None, None, 3)],
    ),
    (cars.chart_car_chords, {}, [("a", "a", 40, 4), ("b", "b", 10, 1), (None,) * 4]),
    (cars.chart_car_bubbles, {}, [("a", 40, 0.8), ("b", 10, 0.2), (None,) * 3]),
    (
        words.chart_spam_word_cloud,
        {},
        [("cash", 4, 0.8, 1), ("win", 4, 0.8, 2), ("now", 1, 0.5, 3)],
    ),
    (words.context_pair_counts, {}, [("win", "cash", 5, 0.8)]),
    (
        evaluation.chart_calibration_bins,
        {"bins": 2},
        [
            ("m", 0, 2, 0.25, 0.5, 0.5),
            ("m", 1, 2, 0.75, 0.5, 0.5),
            ("stuck", 1, 2, 0.5, 0.5, 1),
        ],
    ),
    (
        evaluation.roc_auc_standard_error,
        {},
        [("m", 2, 2, 0.75, math.sqrt(1 / 8)), ("stuck", 1, 1, 0.5, None)],
    ),
    (
        evaluation.threshold_at_false_alarm_rate,
        {"rate": 0.5},
        [
            ("m", 0.4, 2, 1, 1, 0.5),
            ("stuck", None, 0, 0, 0, 0),
            ("silent", None, 0, 0, None, None),
        ],
    ),
    (
        evaluation.score_drift_by_day,
        {"bins": 2},
        [("m", DAY, 2, 0.5), ("m", NEXT_DAY, 2, 0.5), ("stuck", DAY, 2, 0)],
    ),
    (
        evaluation.setting_track_record,
        {},
        [(50, 0.1, 2, 2, 0, 0), (100, 0.1, 2, 0, 0.5, 1)],
    ),
    (
        inbox.word_influence,
        {},
        [
            ("win", 4, 2, 2),
            ("cash", 2, 2, 1.5),
            ("home", -3, 2, -4.5),
            ("unused", 1, 0, 0),
        ],
    ),
    (
        inbox.flagged_message_reasons,
        {},
        [(1, 1.5, 1, "win", 2), (1, 1.5, 2, "cash", 0.5)],
    ),
    (
        inbox.reported_quality_by_day,
        {},
        [(DAY, 2, 1, 1, 1, 1), (NEXT_DAY, 1, None, 0, 0, None)],
    ),
    (
        inbox.stored_verdicts_report,
        {},
        [
            (DAY, 2, 0, 1, 1, (sigmoid(1.5) + sigmoid(-4)) / 2),
            (NEXT_DAY, 2, 1, 0, 1, sigmoid(-1.5)),
        ],
    ),
]


@pytest.mark.parametrize(
    "job, options, rows",
    WORKED_EXAMPLES,
    ids=[job.__name__ for job, _, _ in WORKED_EXAMPLES],
)
def test_job_returns_expected_rows(spark, data_dir, job, options, rows):
    assert_rows_equal(job(spark, data_dir, **options), rows)


def test_reading_stored_verdicts_deduplicates_reruns_and_is_read_only(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        inbox.inbox_batch_scoring(spark, data_dir, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    totals_df = inbox.verdict_totals(spark, str(tmp_path)).select("day", "n_messages")
    assert_rows_equal(totals_df, [(DAY, 2), (NEXT_DAY, 2)])
    assert sorted(tmp_path.rglob("*")) == files_before
    with pytest.raises(FileNotFoundError):
        inbox.stored_verdicts(spark, str(tmp_path / "mistyped"))
