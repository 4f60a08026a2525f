"""Classifier evaluation on logged scores, past grid searches and the labelled test split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaffline.functions.labels import TEST
from chaffline.functions.times import truncate_to_day
from chaffline.functions.vectors import prediction_columns
from chaffline.operators import curves, metrics, sketches, tuning
from chaffline.operators.corpus import filter_by_split
from chaffline.operators.scoring import LinearModel, compute_text_margins
from chaffline.plans.corpus import read_records
from chaffline.plans.shared_sql import RECORDS_CTE, auc_ctes, margin_ctes
from chaffline.sources.models import (
    load_vectors,
    resolve_model_folder,
    iter_model_batches,
)
from chaffline.sources.tables import read_table
from chaffline.workspace import checkpoint

BY_CLASSIFIER = ("classifier",)
PERCENTILES = (1, 10, 50, 90, 99)

_RANKED = "ranked AS (SELECT * FROM score_log WHERE label IN (0, 1) AND probability IS NOT NULL)"
_DECIDED = "decided AS (SELECT * FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1))"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per classifier over the full score log, without binning."""
    return curves.roc_auc(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


ROC_AUC_SQL = f"""
WITH {_RANKED}, {auc_ctes("ranked", "classifier", "probability")}
SELECT classifier, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT DISTINCT classifier FROM score_log) LEFT JOIN aucs USING (classifier)
"""


def roc_auc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and its standard error per classifier, for significance testing."""
    return curves.roc_auc_with_error(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


ROC_AUC_STANDARD_ERROR_SQL = f"""
WITH {_RANKED},
placed AS (
    SELECT classifier, label,
           (sum(1 - label) OVER upwards - sum(1 - label) OVER tied / 2)
               / nullif(sum(1 - label) OVER whole, 0) AS ham_below,
           (sum(label) OVER upwards - sum(label) OVER tied / 2)
               / nullif(sum(label) OVER whole, 0) AS spam_below
    FROM ranked
    WINDOW whole AS (PARTITION BY classifier), tied AS (PARTITION BY classifier, probability),
           upwards AS (PARTITION BY classifier ORDER BY probability)
)
SELECT classifier, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       avg(ham_below) FILTER (label = 1) AS auc,
       sqrt(var_samp(ham_below) FILTER (label = 1) / n_pos
            + var_samp(spam_below) FILTER (label = 0) / n_neg) AS std_error
FROM placed GROUP BY classifier
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per classifier to about 3 decimals, in one pass without shuffling scores."""
    return sketches.approx_roc_auc(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per classifier and class, to help choose thresholds."""
    scores_df = _read_score_log(spark, data_dir)
    return sketches.score_quantiles(
        scores_df, "probability", BY_CLASSIFIER, PERCENTILES
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's true and false positive rates at every distinct score."""
    return curves.roc_points(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


ROC_CURVE_POINTS_SQL = f"""
WITH {_RANKED}
SELECT DISTINCT classifier, probability AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
       tp / nullif(sum(label) OVER whole, 0) AS tpr,
       fp / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM ranked
WINDOW whole AS (PARTITION BY classifier),
       at_or_above AS (PARTITION BY classifier ORDER BY probability DESC)
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per classifier, a metric suited to imbalanced classes."""
    return curves.average_precision(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


AVERAGE_PRECISION_SQL = f"""
WITH {_RANKED}
SELECT classifier, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_pos,
       avg(spam_share) FILTER (label = 1) AS average_precision
FROM (
    SELECT *, avg(label) OVER (PARTITION BY classifier ORDER BY probability DESC) AS spam_share
    FROM ranked
)
GROUP BY classifier
"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises each classifier's F1 score for spam."""
    return curves.best_f1_threshold(
        _read_score_log(spark, data_dir), "probability", BY_CLASSIFIER
    )


BEST_F1_THRESHOLD_SQL = f"""
SELECT classifier, threshold, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (
    SELECT *, max(tp) OVER (PARTITION BY classifier) - tp AS fn
    FROM ({ROC_CURVE_POINTS_SQL}) WHERE tpr IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY classifier ORDER BY f1 DESC, threshold DESC) = 1
"""


def threshold_at_false_alarm_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.01
) -> DataFrame:
    """Find each classifier's highest-recall threshold with a false positive rate <= ``rate``."""
    scores_df = _read_score_log(spark, data_dir)
    return curves.threshold_at_false_alarm_rate(
        scores_df, "probability", rate, BY_CLASSIFIER
    )


THRESHOLD_AT_FALSE_ALARM_RATE_SQL = f"""
WITH best AS (
    SELECT * FROM ({ROC_CURVE_POINTS_SQL}) WHERE fpr <= 0.01 AND tp > 0
    QUALIFY row_number() OVER (PARTITION BY classifier ORDER BY tp DESC, fp) = 1
)
SELECT classifier, threshold, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
       coalesce(tpr, 0 / nullif(n_pos, 0)) AS tpr, coalesce(fpr, 0 / nullif(n_neg, 0)) AS fpr
FROM ({ROC_AUC_SQL}) LEFT JOIN best USING (classifier)
"""


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each classifier's logged predictions."""
    return metrics.accuracy(_read_score_log(spark, data_dir), BY_CLASSIFIER)


CLASSIFIER_ACCURACY_SQL = """
SELECT classifier, count(*) FILTER (label IN (0, 1) AND prediction IN (0, 1)) AS n_rows,
       count(*) FILTER (label IN (0, 1) AND prediction = label) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy
FROM score_log GROUP BY classifier
"""


def class_recall_and_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, precision and F1 per classifier and class.

    Accuracy alone hides poor performance on the minority class.
    """
    return metrics.class_measures(_read_score_log(spark, data_dir), BY_CLASSIFIER)


CLASS_RECALL_AND_PRECISION_SQL = f"""
WITH {_DECIDED},
counts AS (
    SELECT classifier, class, count(*) FILTER (label = class) AS n_actual,
           count(*) FILTER (prediction = class) AS n_predicted,
           count(*) FILTER (label = class AND prediction = class) AS n_correct
    FROM (SELECT *, unnest([0, 1])::DOUBLE AS class FROM decided) GROUP BY classifier, class
)
SELECT classifier, class AS label, n_actual, n_predicted, n_correct,
       n_correct / nullif(n_actual, 0) AS recall, n_correct / nullif(n_predicted, 0) AS "precision",
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM counts
"""


def scores_matching_predicate(
    spark: SparkSession, data_dir: str, predicate: str = "prediction = label"
) -> DataFrame:
    """Filter the score log by a SQL predicate. The default selects correct predictions."""
    filtered_df = _read_score_log(spark, data_dir).where(predicate)
    return filtered_df.select("score_id", "classifier", "label", "probability")


SCORES_MATCHING_PREDICATE_SQL = """
SELECT score_id, classifier, label, probability FROM score_log WHERE prediction = label
"""


def confident_mistakes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return each classifier's most confident false positives and negatives, for error analysis."""
    errors_df = metrics.confident_mistakes(
        _read_score_log(spark, data_dir), BY_CLASSIFIER, "score_id", n
    )
    return errors_df.select(
        "classifier", "label", "position", "score_id", "probability"
    )


CONFIDENT_MISTAKES_SQL = f"""
WITH {_DECIDED}
SELECT classifier, label,
       row_number() OVER (
           PARTITION BY classifier, label ORDER BY probability * (2 * label - 1), score_id
       )::INT AS position,
       score_id, probability
FROM decided WHERE prediction <> label AND probability IS NOT NULL QUALIFY position <= 20
"""


def chart_calibration_bins(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Return bar chart data of predicted probability against observed spam rate, per classifier."""
    return metrics.calibration_bins(
        _read_score_log(spark, data_dir), BY_CLASSIFIER, bins
    )


CHART_CALIBRATION_BINS_SQL = f"""
WITH {_RANKED}
SELECT classifier, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS spam_rate,
       n_rows / sum(n_rows) OVER (PARTITION BY classifier) AS share
FROM ranked GROUP BY classifier, bin
"""


def daily_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ROC AUC, accuracy and per-class recall for each classifier, to detect drift."""
    scores_df = _read_score_log(spark, data_dir).withColumn(
        "day", truncate_to_day("scored_at")
    )
    return metrics.quality_report(scores_df, "probability", [*BY_CLASSIFIER, "day"])


DAILY_CLASSIFIER_REPORT_SQL = f"""
WITH {_DECIDED},
dated AS (
    SELECT *, scored_at::DATE AS day, (prediction = label)::INT AS correct
    FROM decided WHERE probability IS NOT NULL
), {auc_ctes("dated", "classifier, day", "probability")}
SELECT classifier, day, count(*) AS n_rows, auc, avg(correct) AS accuracy,
       avg(correct) FILTER (label = 1) AS spam_recall, avg(correct) FILTER (label = 0) AS ham_recall
FROM dated JOIN aucs USING (classifier, day) GROUP BY classifier, day, auc
"""


def score_drift_by_day(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Measure daily drift from each classifier's overall score distribution. Needs no labels."""
    scores_df = _read_score_log(spark, data_dir).withColumn(
        "day", truncate_to_day("scored_at")
    )
    return metrics.score_drift(scores_df, BY_CLASSIFIER, "day", bins)


SCORE_DRIFT_BY_DAY_SQL = """
WITH binned AS (
    SELECT classifier, scored_at::DATE AS day, least(floor(probability * 10), 9) AS bin
    FROM score_log WHERE probability IS NOT NULL
),
usual AS (
    SELECT classifier, bin, count(*) / sum(count(*)) OVER (PARTITION BY classifier) AS share
    FROM binned GROUP BY classifier, bin
),
days AS (SELECT classifier, day, count(*) AS n_rows FROM binned GROUP BY ALL),
cells AS (SELECT classifier, day, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT classifier, day, n_rows, sum(abs(coalesce(n, 0) / n_rows - share)) / 2 AS drift
FROM days JOIN usual USING (classifier) LEFT JOIN cells USING (classifier, day, bin) GROUP BY ALL
"""


def setting_mean_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated ROC AUC per search and hyperparameter setting from logged scores."""
    return tuning.setting_summary(_compute_fold_aucs(spark, data_dir), ["search_id"])


SETTING_MEAN_AUC_SQL = f"""
WITH usable AS (SELECT DISTINCT * FROM trial_scores WHERE label IN (0, 1) AND margin IS NOT NULL),
{auc_ctes("usable", "search_id, vector_size, reg_param, fold", "margin")}
SELECT search_id, vector_size, reg_param, count(auc)::INT AS n_folds,
       avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc
FROM (SELECT DISTINCT search_id, vector_size, reg_param FROM trial_scores)
LEFT JOIN aucs USING (search_id, vector_size, reg_param) GROUP BY ALL
"""


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from each past grid search."""
    return tuning.best_settings(_compute_fold_aucs(spark, data_dir), ["search_id"])


BEST_PARAMS_SQL = f"""
SELECT search_id, vector_size, reg_param, n_folds, mean_auc
FROM ({SETTING_MEAN_AUC_SQL}) WHERE n_folds > 0
QUALIFY row_number() OVER (
    PARTITION BY search_id ORDER BY round(mean_auc, 9) DESC, vector_size, reg_param
) = 1
"""


def setting_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each hyperparameter setting across past searches, to help prune the next grid."""
    return tuning.track_record(_compute_fold_aucs(spark, data_dir), "search_id")


SETTING_TRACK_RECORD_SQL = f"""
SELECT vector_size, reg_param, count(*) AS n_searches, count(winners.mean_auc) AS n_wins,
       avg(shortfall) AS mean_shortfall, max(shortfall) AS max_shortfall
FROM (
    SELECT *, max(mean_auc) OVER (PARTITION BY search_id) - mean_auc AS shortfall
    FROM ({SETTING_MEAN_AUC_SQL}) WHERE n_folds > 0
)
LEFT JOIN ({BEST_PARAMS_SQL}) winners USING (search_id, vector_size, reg_param) GROUP BY ALL
"""


def stored_models_test_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report ROC AUC and per-class recall for every stored model on the labelled test split.

    Margins that are equal when rounded to nine decimals are treated as ties.
    """
    model_dir = resolve_model_folder(spark, model_dir or data_dir)
    vectors = load_vectors(spark, model_dir)
    test_df = filter_by_split(read_records(spark, data_dir), TEST).select(
        "line_id", "label", "text"
    )

    def score_model_batch(models: dict[int, LinearModel]) -> DataFrame:
        models_by_column = {str(model_id): model for model_id, model in models.items()}
        margins_df = compute_text_margins(test_df, vectors, models_by_column)
        return margins_df.unpivot(
            "label", [*models_by_column], "model_id", "margin"
        ).select(
            F.col("model_id").cast("bigint"),
            "label",
            F.round("margin", 9).alias("margin"),
        )

    scored_df = checkpoint(
        reduce(
            DataFrame.union,
            map(score_model_batch, iter_model_batches(spark, model_dir)),
        )
    )
    report_df = metrics.quality_report(
        scored_df.withColumns(prediction_columns()), "margin", ["model_id"]
    )
    n_test = F.coalesce("n_rows", F.lit(0)).alias("n_test")
    return (
        read_table(spark, model_dir, "spam_models")
        .join(report_df, "model_id", "left")
        .select("model_id", n_test, "auc", "spam_recall", "ham_recall")
    )


STORED_MODELS_TEST_REPORT_SQL = f"""
WITH {RECORDS_CTE}, test AS (SELECT * FROM records WHERE split = 'test'),
{margin_ctes("test", "line_id", "spam_models")},
scored AS (SELECT model_id, label, round(margin, 9) AS score FROM margins),
{auc_ctes("scored", "model_id", "score")}
SELECT model_id, count(score) AS n_test, auc,
       avg((score > 0)::INT) FILTER (label = 1) AS spam_recall,
       avg((score <= 0)::INT) FILTER (label = 0) AS ham_recall
FROM spam_models LEFT JOIN scored USING (model_id) LEFT JOIN aucs USING (model_id)
GROUP BY model_id, auc
"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _compute_fold_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, "trial_scores")
    group_cols = ["search_id", "vector_size", "reg_param", "fold"]
    return curves.roc_auc(scores_df, "margin", group_cols, once_per="example_id")
