"""Score text quality by comparing compressed sizes under high- and low-quality dictionaries.

One Zstandard dictionary is trained per class. Each text is compressed with both, in short segments
so that the dictionaries have the same effect throughout the text. Two features are calibrated into
a probability: the size difference per byte and the compression ratio. The ratio is needed because
repetitive text compresses well with either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chaffline.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    run_indices_and_positions,
    with_arrow_columns,
)
from chaffline.llm.examples import (
    Calibration,
    TrainingSample,
    SampleLimits,
    sample_examples,
    sigmoid,
)

SEGMENT_BYTES = 1024
DICTIONARY_BYTES = 8192
LEVEL = 3
FOLDS = 2
CUTOFF = 0.7
SAMPLE = SampleLimits(documents=4000, text_bytes=6_000_000)

# Additive smoothing: treat every text as having this many extra bytes that compress to half their
# size under both dictionaries, so that a byte or two cannot dominate a very short text's score.
NEUTRAL_BYTES = 100


class ClassDictionaries(NamedTuple):
    """A Zstandard dictionary for each class."""

    good: bytes
    bad: bytes

    @classmethod
    def fit(cls, examples: TrainingSample) -> ClassDictionaries:
        """Train each dictionary on the text segments of its class."""
        class_masks = (examples.labels, ~examples.labels)
        return cls(
            *(_train_dictionary(examples.texts.filter(mask)) for mask in class_masks)
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return two smoothed features per text, both normalized by its length in bytes.

        They are the bytes saved by the ``good`` dictionary relative to the ``bad`` one, and the
        compressed size under the ``good`` dictionary.
        """
        segments, text_indices, lengths = _split_into_segments(texts)
        good_sizes, bad_sizes = (
            np.bincount(
                text_indices, _compressed_sizes(segments, dictionary), len(texts)
            )
            for dictionary in self
        )
        return (
            np.c_[bad_sizes - good_sizes, good_sizes + NEUTRAL_BYTES / 2]
            / (lengths + NEUTRAL_BYTES)[:, None]
        )


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of dictionary pairs, each calibrated on its held-out fold."""

    members: tuple[tuple[ClassDictionaries, Calibration], ...]
    knows_both_classes: bool

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being high quality, from the mean ensemble log odds."""
        log_odds = [
            calibration.log_odds(dictionaries.measure(texts))
            for dictionaries, calibration in self.members
        ]
        return sigmoid(np.mean(log_odds, axis=0))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column computed only from each row's full, untruncated ``text``.

        Null text is scored as empty text, for which the dictionaries tie. Identical texts get
        identical scores. An existing ``score`` column is replaced and other columns are preserved.
        Empty input returns an empty DataFrame.
        """
        return with_arrow_columns(
            docs, ["text"], "score double", lambda texts: [self.probabilities(texts)]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample: SampleLimits = SAMPLE,
) -> QualityModel:
    """Fit a model on a bounded sample of documents labeled high (1) or low (0) quality.

    See :func:`sample_examples` for which rows are eligible. With no training examples, every text
    scores 0.5.
    """
    examples = sample_examples(docs, labels, label, sample)
    members = []
    for fold in range(FOLDS):
        holdout_mask = examples.folds(FOLDS) == fold
        dictionaries = ClassDictionaries.fit(examples.where(~holdout_mask))
        holdout = examples.where(holdout_mask)
        members.append(
            (
                dictionaries,
                Calibration.fit(dictionaries.measure(holdout.texts), holdout),
            )
        )
    return QualityModel(tuple(members), examples.has_both_classes)


def _split_into_segments(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split each text evenly into segments of at most ``SEGMENT_BYTES``.

    Return the segments, the text index of each segment, and the byte length of each text.
    """
    data, offsets = to_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    n_segments = -(-lengths // SEGMENT_BYTES)
    text_indices, segment_indices = run_indices_and_positions(n_segments)
    starts = (
        offsets[text_indices]
        + lengths[text_indices] * segment_indices // n_segments[text_indices]
    )
    segments = to_binary_array(data, np.r_[starts, len(data)]).to_numpy(
        zero_copy_only=False
    )
    return segments.tolist(), text_indices, lengths


def _train_dictionary(texts: pa.Array) -> bytes:
    segments, _, lengths = _split_into_segments(texts)
    if len(segments) < 16 or lengths.sum() < 2 * DICTIONARY_BYTES:
        # Too little data to train on. Fall back to raw content, which is also a valid dictionary.
        return b"".join(segments)[-DICTIONARY_BYTES:]
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, segments, k=200, d=6, level=LEVEL
    )
    return dictionary.as_bytes()


def _compressed_sizes(segments: list[bytes], dictionary: bytes) -> list[int]:
    compressor = zstandard.ZstdCompressor(
        level=LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return list(map(len, map(compressor.compress, segments)))
