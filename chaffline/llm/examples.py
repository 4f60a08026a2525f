"""Training data sampling and probability calibration for binary text classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffline.functions.literals import is_in_literals
from chaffline.workspace import checkpoint

ROW_BYTES = 64
NEWTON_STEPS = 25


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on a training sample. Oversized documents are skipped, not truncated."""

    documents: int = 4000
    text_bytes: int = 12_000_000
    document_bytes: int = 100_000


class TrainingSample(NamedTuple):
    """Distinct labelled texts, deterministically shuffled and weighted to restore class priors."""

    texts: pa.Array
    langs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return bool(self.labels.any() and not self.labels.all())

    def where(self, mask: np.ndarray) -> TrainingSample:
        """Return the examples selected by a boolean mask."""
        return TrainingSample(
            self.texts.filter(mask), *(field[mask] for field in self[1:])
        )

    def folds(self, n_folds: int) -> np.ndarray:
        """Return a fold index for each example, stratified by class."""
        return (
            np.where(self.labels, self.labels.cumsum(), (~self.labels).cumsum())
            % n_folds
        )


class Calibration(NamedTuple):
    """A logistic mapping from raw model outputs (one row per text) to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, outputs: np.ndarray, examples: TrainingSample) -> Calibration:
        """Fit Platt scaling on outputs for held-out examples. With no examples, it predicts 0.5."""
        return cls.fit_tally(
            outputs, examples.labels, np.ones(len(outputs)), examples.weights
        )

    @classmethod
    def fit_tally(
        cls,
        outputs: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        weights: np.ndarray,
    ) -> Calibration:
        """Like :meth:`fit`, but each row aggregates ``counts`` examples with total ``weights``."""
        n_pos = counts[labels].sum()
        n_neg = counts[~labels].sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        scales = np.abs(outputs).max(axis=0, initial=1e-9)
        inputs = np.c_[outputs / scales, np.ones(len(outputs))].T
        coefs = np.zeros(len(inputs))

        def loss(candidate: np.ndarray) -> float:
            margins = candidate @ inputs
            return weights @ (np.logaddexp(0, margins) - targets * margins)

        for _ in range(NEWTON_STEPS):
            predicted = sigmoid(coefs @ inputs)
            hessian = (inputs * weights * predicted * (1 - predicted)) @ inputs.T
            gradient = inputs @ (weights * (predicted - targets))
            step = np.linalg.solve(hessian + 1e-6 * np.eye(len(coefs)), gradient)
            coefs = min(
                (coefs - step / 2**halvings for halvings in range(10)), key=loss
            )
        return cls(coefs[:-1] / scales, float(coefs[-1]))

    def log_odds(self, outputs: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds. Apply :func:`sigmoid` to get probabilities."""
        return (outputs * self.slopes).sum(axis=1) + self.intercept


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def is_held_out(modulus: int, remainder: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string has this remainder; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def language_column(docs: DataFrame) -> Column:
    """Return the ``lang`` column, or a null column if it is missing."""
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for ids labelled 0 or 1, dropping conflicts."""
    return (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .where(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("boolean"))
    )


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> TrainingSample:
    """Sample the documents labelled 0 or 1 in ``labels``, using a hash of ``doc_id``.

    Null ids, null labels and ids with conflicting labels are excluded. Null text is treated as
    empty. Texts are deduplicated within each class.
    """
    doc_labels = get_consistent_labels(labels, label_col).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    eligible = checkpoint(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    totals = dict(eligible.groupBy("label").count().collect())
    by_class = [
        _take_lowest_draws(eligible, label, totals.get(label, 0), limits)
        for label in (False, True)
    ]

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    texts = checkpoint(
        docs.select("doc_id", "text", language_column(docs).alias("lang"))
        .join(F.broadcast(by_class[0].union(by_class[1])), "doc_id")
        .select("draw", "label", "lang", text, F.xxhash64(text, "label").alias("hash"))
    )
    sample = texts.where(
        is_in_literals("draw", _select_draws_within_limits(texts, limits))
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("draw", "lang")])
    sample = sample.take(np.unique(sample["hash"].to_numpy(), return_index=True)[1])

    is_positive = sample["label"].to_numpy().astype(bool)
    priors = np.array([totals.get(0, 0), totals.get(1, 0)]) / max(
        1, sum(totals.values())
    )
    weights = (
        priors * len(sample) / np.maximum(np.bincount(is_positive, minlength=2), 1)
    )
    langs = np.array(sample["lang"].to_pylist(), object)
    return TrainingSample(
        sample["text"].combine_chunks(),
        langs,
        is_positive,
        weights[is_positive.astype(int)],
    )


def _take_lowest_draws(
    eligible: DataFrame, label: bool, total: int, limits: SampleLimits
) -> DataFrame:
    """Return the rows of one class with the lowest ``draw`` values.

    The values are uniformly distributed, so a threshold can filter out most rows before the sort.
    """
    fraction = min(1.0, (2 * limits.documents + 100) / max(total, 1))
    is_candidate = (F.col("label") == label) & (
        F.col("draw") <= (2 * fraction - 1) * 2.0**63
    )
    return eligible.where(is_candidate).orderBy("draw").limit(limits.documents)


def _select_draws_within_limits(texts: DataFrame, limits: SampleLimits) -> list[int]:
    """Return the ``draw`` values of documents within the per-document and per-class byte limits."""
    size = F.sum(F.octet_length("text") + ROW_BYTES).alias("size")
    sizes = (
        texts.groupBy("draw", "label")
        .agg(size)
        .where(F.col("size") <= limits.document_bytes)
    )
    selected = []
    remaining_bytes = [limits.text_bytes] * 2
    for draw, label, n_bytes in sorted(sizes.collect()):
        remaining_bytes[label] -= n_bytes
        if remaining_bytes[label] >= 0:
            selected.append(draw)
    return selected
