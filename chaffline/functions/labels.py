"""Column expressions for assigning labels, train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaffline.functions.text import first_field, utf16_length

# Class names used in labelled files, and their numeric labels.
SPAM_CLASS = "spam"
HAM_CLASS = "ham"
SPAM_LABEL = 1.0
HAM_LABEL = 0.0

TRAIN = "train"
TEST = "test"

DEFAULT_NUM_FOLDS = 5
SEED = 42


def substring_label(line: Column | str, marker: str = SPAM_CLASS) -> Column:
    """Return 1 if the marker occurs anywhere in the line, including the message body, else 0."""
    return F.contains(line, F.lit(marker)).cast("double")


def field_label(line: Column | str, marker: str = SPAM_CLASS) -> Column:
    """Return 1 if the line's first field equals the marker, else 0."""
    return (first_field(line) == marker).cast("double")


def is_binary(column: str) -> Column:
    """Check whether a label or prediction is 0 or 1. As a filter, this also drops nulls."""
    return F.col(column).isin(HAM_LABEL, SPAM_LABEL)


def split_by_text_length(
    text: Column | str, modulus: int = 10, threshold: int = 8
) -> Column:
    """Assign a train/test split based only on text length, roughly 80/20 by default.

    Identical texts always get the same split, so duplicate messages cannot leak into the test set.
    """
    return F.when(utf16_length(text) % modulus < threshold, TRAIN).otherwise(TEST)


def assign_fold(
    key: Column | str, num_folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
) -> Column:
    """Assign a fold by hashing the record's key, independent of row order and partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_folds)).cast("int")
