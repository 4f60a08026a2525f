"""Tests for logistic regression convergence and block aggregation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from chaffline.functions.text import tokenize
from chaffline.operators import blocks as blocks_module
from chaffline.operators.blocks import example_blocks
from chaffline.operators.reports import build_examples_from_reports
from chaffline.operators.scoring import LinearModel
from chaffline.plans import features
from chaffline.sources.tables import read_table, create_local_df
from tests.compare import collect_sorted_rows


def objective_and_max_gradient(x, y, intercept, weights, reg_param):
    """Return the L2-regularised log loss and its largest absolute gradient in standardised units."""
    margins = x @ weights + intercept
    std = x.std(0, ddof=1)
    weights = np.array(weights)
    loss = np.mean(np.logaddexp(0, margins) - y * margins)
    residuals = (1 + np.tanh(margins / 2)) / 2 - y
    gradient = (residuals @ (x - x.mean(0)) / len(y) + reg_param * std**2 * weights)[
        std > 1e-12
    ]
    max_gradient = max(abs(residuals.mean()), *abs(gradient / std[std > 1e-12]))
    return loss + reg_param / 2 * np.sum((std * weights) ** 2), max_gradient


def make_training_df(spark, x, y, folds=None):
    rows = zip(
        y.tolist(), x.tolist(), [0] * len(y) if folds is None else folds.tolist()
    )
    return create_local_df(
        spark, rows, "label double, features array<double>, fold int"
    )


def fit_mllib_reference(df, reg_param):
    vectors_df = df.select(
        "label", array_to_vector("features").alias("features")
    ).coalesce(1)
    return LogisticRegression(regParam=reg_param, tol=1e-12, maxIter=500).fit(
        vectors_df
    )


@pytest.fixture
def xy():
    """Return features and labels for an ill-conditioned problem.

    The features vary widely in scale and include a large offset, a duplicate and a constant column.
    """
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 3))
    x = np.column_stack(
        [base * [1e-4, 1, 1e4] + [0, 1e6, 0], base[:, 2], np.full(400, 0.1)]
    )
    return x, (base.sum(1) + rng.normal(size=400) > 1).astype(float)


def test_block_tree_aggregation_is_correct_after_task_retry(spark, xy, monkeypatch):
    monkeypatch.setattr(blocks_module, "BLOCK_BYTES", 400)
    monkeypatch.setattr(blocks_module, "TASK_BYTES", 1)
    monkeypatch.setattr(blocks_module, "MERGE_FAN_IN", 2)

    def flaky_column_sums(block):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a failure made up for the test")
        return block.features.sum(0)

    with example_blocks(make_training_df(spark, *xy).repartition(7), 5) as blocks:
        assert blocks.partitions == 7
        np.testing.assert_allclose(blocks.total(flaky_column_sums), xy[0].sum(0))


@pytest.mark.parametrize("path", ["broadcast", "shuffled"])
def test_refit_on_reports_converges(spark, awkward_dir, request, path):
    reports_df, inbox_df = (
        read_table(spark, awkward_dir, name) for name in ("sms_reports", "sms_inbox")
    )
    examples = (
        build_examples_from_reports(reports_df, inbox_df)
        .select(tokenize("text"), "label")
        .collect()
    )
    embeddings = dict(read_table(spark, awkward_dir, "token_vectors").collect())
    x = np.array(
        [
            np.mean([embeddings.get(t, [0] * 50) for t in tokens or [None]], 0)
            for tokens, _ in examples
        ]
    )
    y = np.array([label for _, label in examples])

    if path == "shuffled":
        request.getfixturevalue("as_if_huge")
    rows = np.array(
        collect_sorted_rows(features.logistic_refit_on_reports(spark, awkward_dir))
    )
    objective, max_gradient = objective_and_max_gradient(
        x, y, rows[0, 1], rows[1:, 1], 0.001
    )
    assert max_gradient < 5e-4
    np.testing.assert_allclose(rows[:, 2:], [[len(y), objective]] * 51, rtol=1e-10)
