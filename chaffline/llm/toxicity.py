"""Detect toxic documents with a convolutional classifier and per-language thresholds.

The score depends only on the text. The language selects the decision threshold, because a single
network is more confident in the languages best represented in its training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffline.functions.vectors import probability
from chaffline.llm.batches import broadcast_with_worker_cache, with_arrow_columns
from chaffline.llm.cnn_training import cross_fit
from chaffline.llm.examples import Calibration, TrainingSample, language_column, sigmoid
from chaffline.llm.labelled_texts import build_labelled_texts
from chaffline.llm.text_cnn import CnnConfig, TokenizedTexts, TextCnn

NUM_FOLDS = 3
DEFAULT_THRESHOLD = 0.7
MARGIN_BINS = 2**14

CANDIDATE_THRESHOLDS = np.arange(2, 20) / 20
MIN_EXAMPLES_PER_CLASS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its probability calibration and per-language thresholds."""

    network: TextCnn
    curve: Calibration
    thresholds: dict[str, float]
    knows_both_classes: bool

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        margins = self.network.margins(
            TokenizedTexts.parse(texts, self.network.shape.table_bits)
        )
        return sigmoid(self.curve.log_odds(margins[:, None]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``flagged`` columns based on each row's full ``text``.

        Null texts are scored as empty, and long texts by their most toxic passages. Identical texts
        get the same score, and scores at or above the threshold are flagged. ``DEFAULT_THRESHOLD``
        applies when ``lang`` is null, missing or had too few training examples. Existing columns
        with the output names are replaced and others are preserved. Empty input gives empty output.
        """
        get_model = broadcast_with_worker_cache(
            docs.sparkSession, cloudpickle.loads, cloudpickle.dumps(self)
        )

        def score_batch(texts: pa.Array, langs: pa.Array) -> list:
            scores = get_model().probabilities(texts)
            lang_thresholds = get_model().thresholds
            thresholds = np.array(
                [
                    lang_thresholds.get(lang, DEFAULT_THRESHOLD)
                    for lang in langs.to_pylist()
                ]
            )
            return [scores, thresholds, scores >= thresholds]

        inputs = [F.make_valid_utf8("text"), language_column(docs)]
        schema = "score double, threshold double, flagged boolean"
        return with_arrow_columns(docs, inputs, schema, score_batch)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    shape: CnnConfig = CnnConfig(),
) -> ToxicityModel:
    """Train on all documents labelled toxic (1) or non-toxic (0), regardless of length.

    The calibration and thresholds are fitted on out-of-fold predictions. See
    :func:`build_labelled_texts` for which rows are used. With no examples, every text scores 0.5.
    """
    texts = build_labelled_texts(docs, labels, label, NUM_FOLDS)
    network, out_of_fold = cross_fit(texts, shape)
    calibration = _fit_calibration(out_of_fold)
    thresholds = tune_language_thresholds(
        *_count_by_threshold(out_of_fold, calibration)
    )
    return ToxicityModel(
        network, calibration, thresholds, bool(texts.counts.sum(axis=0).all())
    )


def tune_language_thresholds(
    scores: np.ndarray, examples: TrainingSample
) -> dict[str, float]:
    """Return the F1-maximising threshold for each language with enough examples of both classes.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``. An example's weight is the number of
    texts it represents.
    """
    candidates = CANDIDATE_THRESHOLDS[
        np.argsort(np.abs(CANDIDATE_THRESHOLDS - DEFAULT_THRESHOLD), kind="stable")
    ]
    thresholds = {}
    for lang in set(examples.langs) - {None}:
        lang_mask = examples.langs == lang
        is_toxic = examples.labels[lang_mask]
        weights = examples.weights[lang_mask]
        if min(is_toxic @ weights, ~is_toxic @ weights) >= MIN_EXAMPLES_PER_CLASS:
            flagged = scores[lang_mask] >= candidates[:, None]
            f1 = (
                2
                * (flagged & is_toxic)
                @ weights
                / (flagged @ weights + is_toxic @ weights)
            )
            thresholds[lang] = float(candidates[f1.round(9).argmax()])
    return thresholds


def _fit_calibration(out_of_fold: DataFrame) -> Calibration:
    """Calibrate on per-bin counts and mean margins, with ``MARGIN_BINS`` bins each side of zero."""
    max_abs_margin = out_of_fold.agg(F.max(F.abs("margin"))).first()[0] or 1.0
    margin_bin = F.floor(F.col("margin") / max_abs_margin * MARGIN_BINS).alias("step")
    histogram = (
        out_of_fold.groupBy("label", margin_bin)
        .agg(F.avg("margin"), F.count("*"))
        .toArrow()
    )
    histogram = histogram.sort_by([("label", "ascending"), ("step", "ascending")])
    labels, _, margins, counts = (column.to_numpy() for column in histogram.columns)
    return Calibration.fit_tally(margins[:, None], labels, counts, counts)


def _count_by_threshold(
    out_of_fold: DataFrame, calibration: Calibration
) -> tuple[np.ndarray, TrainingSample]:
    """Count texts by language, label and the highest candidate threshold their score meets."""
    score = probability(
        F.col("margin") * float(calibration.slopes[0]) + calibration.intercept
    )
    score_bin = F.greatest(
        F.lit(0.0),
        *(
            F.when(score >= threshold, threshold)
            for threshold in CANDIDATE_THRESHOLDS.tolist()
        ),
    )
    histogram = (
        out_of_fold.groupBy("lang", "label", score_bin.alias("reached"))
        .count()
        .toArrow()
    )
    langs, labels, scores, counts = (column.to_numpy() for column in histogram.columns)
    return scores, TrainingSample(
        pa.nulls(len(histogram), pa.string()), langs, labels, counts
    )
