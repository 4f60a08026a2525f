"""Check that each job with a reference SQL statement matches DuckDB's result for that SQL."""

from __future__ import annotations

import sys

import pytest

from chaffline.cli import discover_jobs
from tests.compare import assert_matches_sql, get_sample_dir

JOBS_WITH_SQL = {
    name: (job, statement)
    for name, job in discover_jobs().items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

JOBS_WITH_LARGE_INPUT_PATH = [
    "average_precision",
    "best_f1_threshold",
    "carrier_daily_spam_share",
    "chart_car_cloud",
    "daily_classifier_report",
    "document_vectors",
    "flagged_message_reasons",
    "inbox_batch_scoring",
    "inbox_gateway_join",
    "labelled_set_union",
    "reported_quality_by_day",
    "roc_auc",
    "roc_auc_standard_error",
    "roc_curve_points",
    "setting_mean_auc",
    "stored_models_test_report",
    "threshold_at_false_alarm_rate",
    "training_vocabulary",
    "vocabulary_coverage_by_day",
]


def assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    job, statement = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    assert_job_matches_sql(spark, name, get_sample_dir("sf0.01"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_matches_sql_on_large_input_code_path(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)
