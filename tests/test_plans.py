"""Tests for the physical plan properties that job performance depends on."""

from __future__ import annotations

import re

import pytest

from chaffline.operators import curves
from chaffline.plans import cars, corpus, evaluation, features, inbox, totals, words
from chaffline.sources.tables import read_table
from tests.compare import assert_rows_equal, get_physical_plan


def get_shuffle_types(df) -> list[str]:
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df, "simple"))


@pytest.mark.parametrize("generated_code", [False, True])
def test_id_range_sum_and_join_with_and_without_codegen(
    spark, awkward_dir, configure, generated_code
):
    configure("spark.sql.codegen.wholeStage", generated_code)
    assert_rows_equal(
        totals.id_range_sum_and_join(spark, awkward_dir, 10_000, 3), [(49_995_000, 3)]
    )
    assert_rows_equal(
        totals.id_range_sum_and_join(spark, awkward_dir, 0, 0), [(None, 0)]
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(cars.cars_sql_gear_filter(spark, awkward_dir))
    assert (
        "LessThanOrEqual(gear,5)" in plan
        and "ReadSchema: struct<car:string,gear:int>" in plan
    )
    assert "LessThan(mpg,18.0)" in get_physical_plan(
        cars.cars_low_mpg(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus.label_lines,
        corpus.assign_folds,
        words.document_vectors,
        features.logistic_score,
        totals.inbox_gateway_join,
        cars.cars_first_rows,
    ],
)
def test_no_shuffle(spark, awkward_dir, job):
    assert get_shuffle_types(job(spark, awkward_dir)) == []


@pytest.mark.parametrize(
    "job",
    [
        inbox.sender_spam_rates,
        inbox.model_disagreement,
        words.vocabulary_coverage_by_day,
    ],
)
def test_inbox_reports_scan_once_without_python_udfs_or_shuffling_text(
    spark, awkward_dir, job
):
    result_df = job(spark, awkward_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("sms_inbox.parquet") == 1 and plan.count("split(") == 1
    assert (
        len(get_shuffle_types(result_df)) == 2
        and "Python" not in plan
        and "Arrow" not in plan
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\btext#", line) for line in shuffle_inputs
    )


def test_confident_mistakes_applies_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        evaluation.confident_mistakes(spark, awkward_dir)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_auc,
        evaluation.roc_curve_points,
        evaluation.best_params,
        words.training_vocabulary,
        words.context_pair_counts,
        words.document_vectors,
        inbox.carrier_daily_spam_share,
    ],
)
def test_large_input_avoids_single_partition_broadcast_and_cross_join(
    spark, awkward_dir, job
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian",
        get_physical_plan(job(spark, awkward_dir)),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("measure", [curves.roc_auc, curves.roc_points])
def test_exact_roc_metrics_scan_scores_once(spark, awkward_dir, measure):
    scores_df = read_table(spark, awkward_dir, "score_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    measure(
        scores_df.mapInArrow(count_rows, scores_df.schema),
        "probability",
        ["classifier"],
    ).collect()
    assert rows_read.value == scores_df.count()
