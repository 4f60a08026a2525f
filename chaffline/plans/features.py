"""Logistic regression on precomputed features or features derived from stored word vectors."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chaffline.functions.labels import DEFAULT_NUM_FOLDS, SEED, assign_fold
from chaffline.operators import logistic
from chaffline.operators.blocks import example_blocks
from chaffline.operators.classifier import tokenize_labelled_examples, sentence_blocks
from chaffline.operators.reports import build_examples_from_reports
from chaffline.operators.scoring import score_features
from chaffline.operators.tuning import REG_PARAMS, validate_penalties
from chaffline.plans.shared_sql import ACTIVE_MODEL_CTE
from chaffline.sources.models import load_vectors, load_active_model
from chaffline.sources.tables import VECTOR_DIM, read_table, create_local_df

INTERCEPT_TERM = -1

_WELL_FORMED = "len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50"


def feature_moments(
    spark: SparkSession, data_dir: str, width: int = VECTOR_DIM
) -> DataFrame:
    """Compute each feature's standardisation statistics (mean and stddev) and per-class means."""
    return logistic.feature_moments(_read_examples(spark, data_dir, width))


FEATURE_MOMENTS_SQL = f"""
SELECT pos, count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS std,
       avg(value) FILTER (label = 1) AS spam_mean, avg(value) FILTER (label = 0) AS ham_mean
FROM (
    SELECT label, (generate_subscripts(features, 1) - 1)::INT AS pos,
           unnest(features)::DOUBLE AS value
    FROM feature_rows WHERE label IN (0, 1) AND {_WELL_FORMED}
)
GROUP BY pos
"""


def logistic_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every feature row with the active model. Malformed vectors get null scores."""
    _, model = load_active_model(spark, model_dir or data_dir)
    scored_df = score_features(read_table(spark, data_dir, "feature_rows"), model)
    return scored_df.select("row_id", "margin", "probability", "prediction")


LOGISTIC_SCORE_SQL = f"""
WITH {ACTIVE_MODEL_CTE}
SELECT row_id,
       CASE WHEN {_WELL_FORMED}
            THEN list_dot_product(features::DOUBLE[], weights) + intercept END AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT::DOUBLE AS prediction
FROM feature_rows, in_service
"""


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    reg_params: Sequence[float] = REG_PARAMS,
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Fit a logistic regression for each regularisation parameter and return the weights.

    The result is empty unless both classes are present. Term -1 is the intercept. Weights apply
    to the original, unstandardised features.
    """
    with example_blocks(_read_examples(spark, data_dir, width), width) as blocks:
        return _build_weights_table(spark, logistic.fit_logistic(blocks, reg_params))


def logistic_refit_on_reports(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    reg_param: float = 0.001,
) -> DataFrame:
    """Refit the weights on recipient reports, reusing stored word vectors to keep it cheap."""
    vectors = load_vectors(spark, model_dir or data_dir, VECTOR_DIM)
    examples_df = build_examples_from_reports(
        read_table(spark, data_dir, "sms_reports"),
        read_table(spark, data_dir, "sms_inbox"),
    )
    sentences_df = tokenize_labelled_examples(examples_df.select("text", "label"))
    with sentence_blocks(sentences_df, vectors, np.float64) as blocks:
        weights_df = _build_weights_table(
            spark, logistic.fit_logistic(blocks, [reg_param])
        )
    return weights_df.drop("reg_param").withColumnRenamed("n_rows", "n_examples")


def feature_cross_validation(
    spark: SparkSession,
    data_dir: str,
    reg_params: Sequence[float] = REG_PARAMS,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Compute the mean held-out ROC AUC for each regularisation parameter.

    The best parameter is marked ``chosen``, with ties broken by the smallest value.
    """
    examples_df = _read_examples(spark, data_dir, width).withColumn(
        "fold", assign_fold("row_id", folds, seed)
    )
    with example_blocks(examples_df, width) as blocks:
        fold_scores = validate_penalties(blocks, reg_params, range(folds))

    n_rows = sum(score.n_held_out for score in fold_scores) // len(reg_params)
    mean_aucs = {}
    for reg_param in sorted(reg_params):
        if aucs := [
            s.auc for s in fold_scores if s.reg_param == reg_param and s.auc is not None
        ]:
            mean_aucs[reg_param] = fmean(aucs)
    best_reg_param = max(mean_aucs, key=mean_aucs.get, default=None)
    rows = [
        (reg_param, n_rows, mean_aucs.get(reg_param), reg_param == best_reg_param)
        for reg_param in reg_params
    ]
    return create_local_df(
        spark, rows, "reg_param double, n_rows bigint, mean_auc double, chosen boolean"
    )


def _read_examples(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return logistic.usable_examples(read_table(spark, data_dir, "feature_rows"), width)


def _build_weights_table(
    spark: SparkSession, fits: Sequence[logistic.LogisticFit]
) -> DataFrame:
    rows = [
        (fit.reg_param, term, weight, fit.n_rows, fit.objective)
        for fit in fits
        if fit.objective is not None
        for term, weight in enumerate(
            (fit.model.intercept, *fit.model.weights), INTERCEPT_TERM
        )
    ]
    return create_local_df(
        spark,
        rows,
        "reg_param double, term int, weight double, n_rows bigint, objective double",
    )
