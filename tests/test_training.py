"""Tests for text classifier training and cross-validation fold assignment."""

from __future__ import annotations

import random
import threading
from pathlib import Path

import numpy as np
import pytest

from chaffline.functions.labels import TRAIN
from chaffline.operators import classifier
from chaffline.operators.classifier import Hyperparameters, fit_classifier
from chaffline.operators.corpus import filter_by_split
from chaffline.operators.joins import BROADCAST_BYTES_SETTING
from chaffline.plans import words
from chaffline.plans.corpus import assign_folds, read_records
from chaffline.sources.tables import read_table
from tests.compare import pairwise_auc, collect_sorted_rows


def compute_auc(scores_df, score_col="margin"):
    return pairwise_auc(*zip(*scores_df.select("label", score_col).collect()))


def test_model_is_independent_of_broadcast_threshold(spark, awkward_dir, configure):
    train_df = filter_by_split(read_records(spark, awkward_dir), TRAIN)
    baseline = fit_classifier(train_df, Hyperparameters(8, 0.001))
    configure(BROADCAST_BYTES_SETTING, 0)
    no_broadcast = fit_classifier(train_df.repartition(5), Hyperparameters(8, 0.001))
    assert collect_sorted_rows(no_broadcast.vectors.table) == collect_sorted_rows(
        baseline.vectors.table
    )
    assert all(any(row.vector) for row in no_broadcast.vectors.table.collect())
    # Summation order differs, and the solver only converges to within its tolerance of the optimum.
    assert no_broadcast.model.weights == pytest.approx(baseline.model.weights, abs=1e-4)


def test_each_training_record_is_assigned_one_fold(spark, awkward_dir):
    folds_df = assign_folds(spark, awkward_dir)
    train_df = filter_by_split(read_records(spark, awkward_dir), TRAIN)
    assert collect_sorted_rows(folds_df.drop("fold")) == collect_sorted_rows(
        train_df.select("line_id", "label")
    )
    duplicates_df = folds_df.join(train_df.where("text = 'win a prize'"), "line_id")
    assert {row.fold for row in duplicates_df.collect()} == set(range(5))


def write_text_folder(parent_dir: Path, lines: list[str]) -> str:
    (parent_dir / "files").mkdir()
    (parent_dir / "files" / "sms.csv").write_text("\n".join(["kind\tbody", *lines]))
    return str(parent_dir / "files")
