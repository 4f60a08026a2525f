"""Tests for mean word vectors, text scoring and model persistence."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array

from chaffline.functions.text import tokenize
from chaffline.operators import scoring
from chaffline.operators.classifier import TextClassifier
from chaffline.operators.embedding import WordVectors, mean_vectors
from chaffline.operators.joins import BROADCAST_BYTES_SETTING
from chaffline.operators.scoring import LinearModel
from chaffline.plans import evaluation, inbox
from chaffline.plans.corpus import read_records
from chaffline.sources import models
from chaffline.sources.tables import SCHEMAS, create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import HAM_WORDS, SPAM_WORDS, START


@pytest.fixture(
    params=[None, 30, 0], ids=["broadcast", "one word broadcast", "shuffled"]
)
def every_path(request, configure):
    if request.param is not None:
        request.getfixturevalue("as_if_huge")
        configure(BROADCAST_BYTES_SETTING, request.param)


def make_word_vectors(spark, **vectors):
    return WordVectors.measure(
        create_local_df(spark, vectors.items(), SCHEMAS["token_vectors"])
    )


@pytest.mark.usefixtures("every_path")
def test_mean_vectors_match_expected_values(spark):
    cases = [
        (["a", "b"], [0.5, 1.0]),
        ([], [0.0, 0.0]),
        (["a", "a", "a", "b"], [0.75, 0.5]),
        (["a", "unknown"], [0.5, 0.0]),
        (["unknown"], [0.0, 0.0]),
        ([], [0.0, 0.0]),
    ]
    tokens_df = create_local_df(
        spark, cases, "tokens array<string>, expected array<double>"
    )
    for input_df in (tokens_df.coalesce(1), tokens_df):
        means_df = mean_vectors(
            input_df, make_word_vectors(spark, a=[1.0, 0.0], b=[0.0, 2.0])
        )
        assert_rows_equal(means_df, [(mean, mean) for _, mean in cases])


def test_mean_vectors_match_mllib(spark, awkward_dir):
    tokens_df = read_records(spark, awkward_dir).select(
        tokenize("text").alias("tokens")
    )
    mllib_model = Word2Vec(
        inputCol="tokens", outputCol="stock", vectorSize=7, seed=1
    ).fit(tokens_df)
    vectors_df = mllib_model.getVectors().withColumn(
        "vector", vector_to_array("vector", "float32")
    )
    for row in mean_vectors(
        mllib_model.transform(tokens_df), WordVectors.measure(vectors_df)
    ).collect():
        np.testing.assert_allclose(row.features, row.stock.toArray(), atol=1e-12)


@pytest.mark.usefixtures("every_path")
def test_scores_are_identical_regardless_of_token_order_and_duplicate_rows(
    spark, awkward_dir
):
    rng = random.Random(1)
    words = (SPAM_WORDS + HAM_WORDS + ["unknown"]) * 3
    rows = [(n, " ".join(rng.sample(words, len(words))).title()) for n in range(30)]
    duplicated_rows = [
        row for n_copies, row in enumerate(rows, 1) for _ in range(n_copies)
    ]
    texts_df = create_local_df(spark, duplicated_rows, "id bigint, text string")
    scores = models.load_classifier(spark, awkward_dir).score(texts_df).collect()
    assert len(scores) == 30 and len({row.margin for row in scores}) == 1


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        make_word_vectors(spark, a=[1.0], b=[1.0, 2.0])
    mismatched = TextClassifier(
        make_word_vectors(spark, a=[1.0]), LinearModel(0.0, (1.0, 2.0))
    )
    with pytest.raises(ValueError, match="2 weights"):
        mismatched.score(create_local_df(spark, [(1, "a")], "id int, text string"))


def test_save_and_load_preserves_scores(spark, awkward_dir, tmp_path):
    original = models.load_classifier(spark, awkward_dir)
    models.save_classifier(
        TextClassifier(original.vectors, original.model, {"seed": 3}), str(tmp_path)
    )
    reloaded = models.load_classifier(spark, str(tmp_path))
    texts_df = read_records(spark, awkward_dir).select("line_id", "text")
    assert reloaded.settings == {"seed": 3}
    assert collect_sorted_rows(reloaded.score(texts_df)) == collect_sorted_rows(
        original.score(texts_df)
    )


def test_scoring_models_in_multiple_passes_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(models, "MODELS_PER_PASS", 2)
    disagreement_df = inbox.model_disagreement(spark, awkward_dir)
    assert_matches_sql(disagreement_df, awkward_dir, inbox.MODEL_DISAGREEMENT_SQL)
    report_df = evaluation.stored_models_test_report(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, evaluation.STORED_MODELS_TEST_REPORT_SQL)


def test_single_day_rerun_overwrites_only_that_day(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "verdicts")
    model_dir = str(tmp_path / "model")
    day = START.date()
    initial_rows = collect_sorted_rows(
        inbox.inbox_batch_scoring(spark, awkward_dir, output_dir)
    )
    assert (
        collect_sorted_rows(inbox.inbox_batch_scoring(spark, awkward_dir, output_dir))
        == initial_rows
    )

    constant_classifier = TextClassifier(
        make_word_vectors(spark, a=[1.0]), LinearModel(0.0, (0.0,))
    )
    models.save_classifier(constant_classifier, model_dir)
    expected = [
        (*row[:2], 0.5, 0.0) if row[1] == day and row[2] is not None else row
        for row in initial_rows
    ]
    assert expected != initial_rows
    assert_rows_equal(
        inbox.inbox_batch_scoring(spark, awkward_dir, output_dir, model_dir, day),
        expected,
    )


def test_top_contributing_words_scales_partitions_with_text_size(
    spark, every_path, monkeypatch
):
    monkeypatch.setattr(scoring, "TEXT_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(scoring, "task_count", lambda _: 2)
    vectors_df = create_local_df(
        spark, [("win", [3.0]), ("cash", [1.0])], SCHEMAS["token_vectors"]
    )
    vectors = WordVectors.measure(vectors_df)
    model = LinearModel(-1.0, (1.0,))
    for n_texts, expected_partitions in [(100, 5), (400, 20)]:
        rows = [(text_id, "win cash win today") for text_id in range(n_texts)]
        texts_df = create_local_df(spark, rows, "id bigint, text string")
        top_words_df = scoring.top_contributing_words(texts_df, "id", vectors, model, 1)
        assert top_words_df.rdd.getNumPartitions() == expected_partitions
        assert_rows_equal(
            top_words_df, [(text_id, 0.75, 1, "win", 1.5) for text_id in range(n_texts)]
        )
