"""Tests for the quality and toxicity classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chaffline.llm import cnn_training, labelled_texts, queries, text_cnn, toxicity
from chaffline.llm.examples import (
    Calibration,
    TrainingSample,
    SampleLimits,
    sample_examples,
    sigmoid,
)
from chaffline.llm.quality import fit_quality_model
from chaffline.llm.tables import SCHEMAS, read_table
from chaffline.llm.text_cnn import CnnConfig, TokenizedTexts, TextCnn
from chaffline.llm.toxicity import fit_toxicity_model
from chaffline.sources.tables import create_local_df
from tests.compare import pairwise_auc, collect_sorted_rows, get_sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    insulting,
    junk,
    make_labelled_corpus,
    prose,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)

JOBS = {
    "quality": (queries.quality_scores, 4, 2),
    "toxic": (queries.toxicity_scores, 3, 1),
}
FIT_FUNCTIONS = [fit_quality_model, fit_toxicity_model]


@pytest.fixture(scope="module")
def tables(spark):
    return [
        create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in make_labelled_corpus().items()
    ]


@pytest.mark.parametrize(("label", "accuracy"), [("quality", 0.98), ("toxic", 0.98)])
def test_held_out_accuracy_on_sample_documents(spark, label, accuracy):
    (job, modulus, remainder), data_dir = JOBS[label], get_sample_dir("sf0.1")
    labels = read_table(spark, data_dir, "labels")
    rows = job(spark, data_dir).join(labels, "doc_id", "left").toPandas()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    checksums = rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    assert rows.held_out.equals(checksums % modulus == remainder)
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    held_out = rows[rows.held_out].dropna()
    assert (held_out.predicted == held_out[label]).mean() > accuracy
    assert pairwise_auc(held_out[label], held_out.score) > 0.95


@pytest.mark.parametrize("label", JOBS)
def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path, label):
    (job, modulus, remainder), corpus = JOBS[label], make_labelled_corpus()
    baseline_dir = write_tables(spark, tmp_path / "plain", **corpus)
    flips = [
        zlib.crc32(str(row[0]).encode()) % modulus == remainder
        for row in corpus["labels"]
    ]
    perturbed_dir = write_tables(
        spark,
        tmp_path / "spoiled",
        documents=[
            (i, text, None, "elsewhere", 0) for i, text, *_ in corpus["documents"][::-1]
        ],
        labels=[
            (i, a ^ flip, b ^ flip) for (i, a, b), flip in zip(corpus["labels"], flips)
        ],
    )
    before, after = (
        collect_sorted_rows(job(spark, d).select("doc_id", "score"))
        for d in (baseline_dir, perturbed_dir)
    )
    np.testing.assert_allclose(before, after, atol=1e-5)


def test_quality_score_uses_full_text(tables):
    rng = random.Random(5)
    model = fit_quality_model(*tables)
    mostly_junk = " ".join([prose(rng, 2000), *(junk(rng, 200) for _ in range(100))])
    good_score, bad_score = model.probabilities(
        pa.array([prose(rng, 200_000), mostly_junk])
    )
    assert good_score > 0.9 and bad_score < 0.1


def test_detects_insult_at_end_of_long_text(tables):
    rng = random.Random(6)
    model = fit_toxicity_model(*tables)
    clean_text = prose(rng, 200_000)
    scores = model.probabilities(
        pa.array([clean_text, f"{clean_text} {insulting(rng, 5).upper()}!", ""])
    )
    assert (scores >= toxicity.DEFAULT_THRESHOLD).tolist() == [False, True, False]
    assert set(model.thresholds) == {"en", "xx"}


def test_threshold_tuning_uses_all_labelled_texts(spark):
    # Synthetic languages, each with the minimum examples per class needed for its own threshold.
    rng = random.Random(3)
    langs = [f"lang{i}" for i in range(400)]
    lang_labels = [
        (lang, n % 2)
        for lang in langs
        for n in range(2 * toxicity.MIN_EXAMPLES_PER_CLASS)
    ]
    rows = [
        (doc_id, f"{(insulting if toxic else prose)(rng, 10)} {doc_id}", lang, toxic)
        for doc_id, (lang, toxic) in enumerate(lang_labels)
    ]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, toxic int"
    )
    assert set(fit_toxicity_model(docs, docs).thresholds) == set(langs)


def test_toxicity_model_trains_on_long_texts(spark):
    rng = random.Random(4)
    rows = [(n, prose(rng, 30), 0) for n in range(3)]
    rows += [(3, f"{prose(rng, 50_000)} {insulting(rng, 5)}", 1)]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, toxic int")
    assert fit_toxicity_model(docs, docs).knows_both_classes


def test_sharded_training_deduplicates_texts_and_fits_one_model(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(labelled_texts, "SHARD_BYTES", 50_000)
    (docs, labels), config = tables, CnnConfig(table_bits=16, epochs=0)
    texts = labelled_texts.build_labelled_texts(docs.union(docs), labels, "toxic", 3)
    rows = docs.join(labels, "doc_id").select("text", "toxic").distinct().toPandas()
    assert texts.blocks.rdd.getNumPartitions() > 2
    assert texts.counts.sum(axis=0).tolist() == np.bincount(rows.toxic).tolist()

    tokenized = TokenizedTexts.parse(pa.array(rows.text), config.table_bits)
    local_network = TextCnn.fit(tokenized, rows.toxic.to_numpy() == 1, config)
    np.testing.assert_array_equal(
        cnn_training.cross_fit(texts, config)[0].table, local_network.table
    )

    network, margins = cnn_training.cross_fit(texts, CnnConfig(table_bits=16))
    out_of_fold = margins.toPandas()
    assert not np.array_equal(network.filters, local_network.filters)
    assert (
        len(out_of_fold) == len(rows)
        and pairwise_auc(out_of_fold.label.astype(int), out_of_fold.margin) > 0.98
    )


def test_multiple_toxic_keywords_score_higher_than_one():
    # The keywords are synthetic. Half the clean texts contain one; toxic texts contain five.
    rng = random.Random(8)
    keywords = [f"grub{suffix}" for suffix in "abcdefghijklmnop"]

    def make_text(n_keywords: int) -> str:
        words = [*prose(rng, 100).split(), *rng.sample(keywords, n_keywords)]
        return " ".join(rng.sample(words, len(words)))

    counts = np.resize([0, 1, 5], 900)
    config = CnnConfig()
    tokenized = TokenizedTexts.parse(
        pa.array(map(make_text, counts.tolist())), config.table_bits
    )
    network = TextCnn.fit(tokenized.take(np.arange(600)), counts[:600] == 5, config)
    held_out_indices = 600 + np.flatnonzero(counts[600:])
    margins = network.margins(tokenized.take(held_out_indices))
    assert pairwise_auc((counts[held_out_indices] == 5).astype(int), margins) > 0.98


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_edge_case_rows(spark, tables, fit):
    model = fit(*tables)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    # The last text is a synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.lit(99), F.unhex(F.lit("61FF20C3")).cast("string")
    )
    docs = with_conflicting_columns(
        make_texts_df(spark, rows).union(invalid_utf8_df), "score", "flagged", "label"
    )
    scored = model.score(docs).select("doc_id", "score", "label").collect()
    assert len(scored) == len(rows) + 1 and {row.label for row in scored} == {
        "the caller's"
    }
    scores = {row.doc_id: row.score for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[0], scores[None]) == pytest.approx((scores[1], scores[3]))
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    "labels", [[], [(3, 1, 1)], [(0, 0, 0), (1, 1, 1), (11, 1, 1)]]
)
def test_returns_scores_with_few_or_no_labels(spark, fit, labels):
    docs = make_texts_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit(docs, create_local_df(spark, labels, SCHEMAS["labels"]))
    scores = model.probabilities(pa.array(EDGE_CASE_TEXTS))
    assert model.knows_both_classes == (len(labels) > 1)
    assert ((0 <= scores) & (scores <= 1)).all() if labels else (scores == 0.5).all()


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)] + [
        (100, "x" * 500),
        (0, "text 0"),
    ]
    labels = [(doc_id, int(doc_id >= 20), None) for doc_id in range(3, 101)]
    labels += [
        (0, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
        (1, 1, 0),
        (2, None, 0),
        (None, 1, 0),
        (500, 1, 0),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "label", "quality", "size", "place"
    )
    labels = create_local_df(spark, labels, SCHEMAS["labels"])

    full_sample = sample_examples(
        docs, labels, "quality", SampleLimits(document_bytes=400)
    )
    assert sorted(full_sample.texts.to_pylist()) == sorted(
        f"text {n}" for n in (0, *range(3, 100))
    )
    capped_sample = sample_examples(docs, labels, "quality", SampleLimits(documents=10))
    assert np.bincount(capped_sample.labels).tolist() == [10, 10]
    assert np.average(
        capped_sample.labels, weights=capped_sample.weights
    ) == pytest.approx(81 / 99)
    assert (
        len(sample_examples(docs, labels, "quality", SampleLimits(10, 300, 400)).labels)
        <= 8
    )


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(1)
    outputs = rng.normal(size=(20_000, 1)) / 100
    labels = rng.random(len(outputs)) < sigmoid(300 * outputs[:, 0] - 1)
    calibration = Calibration.fit(
        outputs, TrainingSample(None, None, labels, np.ones(len(labels)))
    )
    assert (calibration.slopes[0], calibration.intercept) == pytest.approx(
        (300, -1), rel=0.08
    )


def test_per_language_thresholds_separate_classes():
    groups = [
        ("shy", 0.05, 0.32),
        ("bold", 0.83, 0.99),
        ("usual", 0.1, 0.9),
        (None, 0.1, 0.2),
    ]
    rows = [
        (lang, class_scores[n % 2], n % 2 == 1)
        for lang, *class_scores in groups
        for n in range(40)
    ]
    langs, scores, labels = map(
        np.array, zip(*rows, ("rare", 0.2, True), ("rare", 0.1, False))
    )
    examples = TrainingSample(None, langs, labels, np.ones(len(labels)))
    thresholds = toxicity.tune_language_thresholds(scores, examples)
    assert thresholds == {"shy": 0.3, "bold": 0.85, "usual": 0.7}


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(text_cnn, "PLACES_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    labels = np.array([True, False, True, False])
    texts = pa.array([prose(random.Random(n), n) for n in (12, 1, 0, 20)])
    tokenized = TokenizedTexts.parse(texts, 6)
    network = TextCnn(CnnConfig(6), np.zeros(64))
    param_names = ("filters", "filter_bias", "output", "output_bias", "table")
    for name in param_names:
        setattr(network, name, rng.normal(0, 0.3, getattr(network, name).shape))
    network.filters *= network.in_use

    def compute_loss() -> float:
        margins = network.margins(tokenized)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    dense_grads, row_indices, row_grads = network.gradients(tokenized, labels)
    table_grad = np.zeros_like(network.table)
    table_grad[row_indices] = row_grads
    for name, gradient in zip(param_names, (*dense_grads, table_grad)):
        weights = getattr(network, name)
        delta = 1e-4 * np.sign(gradient)
        setattr(network, name, weights + delta)
        loss_plus = compute_loss()
        setattr(network, name, weights - delta)
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=0.02
        ), name
        setattr(network, name, weights)
