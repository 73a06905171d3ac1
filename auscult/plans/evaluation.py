"""Model evaluation queries over the score log.

Metrics use only rows with a label of 0 or 1 and a score between 0 and 1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.columns import truncate_to_month
from auscult.functions.metrics import prediction
from auscult.operators import calibration, confusion, ranking
from auscult.operators.resampling import bootstrap_intervals
from auscult.plans.inputs import IS_USABLE_SCORE, load_logged_scores
from auscult.sources.catalog import load_table

_MODEL_KEYS = ("model_name",)
_RATIO_METRICS = ("accuracy", "sensitivity", "specificity", "precision")


def label_prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each model's labels and predictions as a wide, zero-filled table."""
    return confusion.crosstab(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with one row per label and prediction."""
    return confusion.confusion_matrix(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics for all logged models, even those with no usable rows."""
    score_log = load_table(spark, data_dir, "score_log")
    predictions = score_log.withColumn(
        "prediction", F.when(F.expr(IS_USABLE_SCORE), prediction("score"))
    )
    return confusion.classification_metrics(predictions, _MODEL_KEYS)


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy overall, per region and per clinic."""
    clinics = load_table(spark, data_dir, "clinics")
    return confusion.accuracy_by_location(
        load_logged_scores(spark, data_dir), clinics, _MODEL_KEYS
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's classification metrics by sex, by age decade, by both and overall."""
    records = load_table(spark, data_dir, "exam_records")
    metrics = confusion.metrics_by_sex_and_age(
        load_logged_scores(spark, data_dir), records, _MODEL_KEYS
    )
    return metrics.select(*_MODEL_KEYS, "sex_group", "age_group", "n", *_RATIO_METRICS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at thresholds in 1% steps."""
    return confusion.metrics_by_threshold(
        load_logged_scores(spark, data_dir), _MODEL_KEYS
    ).drop("n")


def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's net benefit with treat-all and treat-none at each risk threshold."""
    return confusion.net_benefit(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def rolling_model_quality(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute each model's accuracy, sensitivity and specificity over a trailing ``days`` window."""
    metrics = confusion.rolling_metrics(
        load_logged_scores(spark, data_dir), _MODEL_KEYS, "scored_at", days
    )
    return metrics.select(
        *_MODEL_KEYS, "day", "n", "accuracy", "sensitivity", "specificity"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the records that both scored, using McNemar's test."""
    return confusion.pairwise_mcnemar_test(load_logged_scores(spark, data_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals for each model's accuracy, sensitivity, specificity and precision."""
    return bootstrap_intervals(
        load_logged_scores(spark, data_dir), _MODEL_KEYS, _RATIO_METRICS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return ranking.area_under_roc(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def clinic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC per clinic."""
    return ranking.area_under_roc(
        load_logged_scores(spark, data_dir), [*_MODEL_KEYS, "clinic_id"]
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC to within 0.005, in one pass over the log."""
    scores = load_logged_scores(spark, data_dir).withColumn(
        "month", truncate_to_month("scored_at")
    )
    return ranking.approximate_auc(scores, [*_MODEL_KEYS, "month"])


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC with its standard error and 95% confidence interval."""
    return ranking.auc_with_interval(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return ranking.roc_points(load_logged_scores(spark, data_dir), _MODEL_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, with prevalence as the random baseline."""
    return ranking.compute_average_precision(
        load_logged_scores(spark, data_dir), _MODEL_KEYS
    )


def threshold_for_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds at which each model reaches 90%, 95% and 99% sensitivity."""
    return ranking.find_sensitivity_thresholds(
        load_logged_scores(spark, data_dir), _MODEL_KEYS, (90, 95, 99)
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive count and lift per risk decile."""
    return ranking.decile_lift(
        load_logged_scores(spark, data_dir), _MODEL_KEYS, tiebreak="record_id"
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed risk in ten score bins."""
    return calibration.compute_reliability_bins(
        load_logged_scores(spark, data_dir), _MODEL_KEYS
    )


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Platt scaling slope and intercept that recalibrate each model's scores."""
    return calibration.fit_platt_scaling(
        load_logged_scores(spark, data_dir), "model_name"
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of observed risk on each model's scores."""
    return calibration.fit_isotonic_regression(
        load_logged_scores(spark, data_dir), _MODEL_KEYS
    )
