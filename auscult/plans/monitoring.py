"""Queries that profile exam records and monitor live messages for drift."""

from pyspark.sql import DataFrame, SparkSession

from auscult.functions.columns import truncate_to_month
from auscult.functions.validity import is_labelled
from auscult.operators import monitoring, profiling
from auscult.operators.messages import decode_messages
from auscult.operators.outcomes import follow_up_rates
from auscult.operators.records import trainable, filter_valid
from auscult.operators.scoring import score, score_valid_messages
from auscult.plans.inputs import load_archived_messages, exams, load_serving_model
from auscult.schema import (
    CATEGORY_MAX_CODES,
    FIELDS,
    NUMERIC_FIELDS,
    TARGET,
    FeatureSet,
)
from auscult.sources.catalog import load_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of records per label, including invalid labels."""
    return profiling.value_distribution(exams(spark, data_dir), "label")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and distinct value counts and summary statistics for each field."""
    return profiling.profile_fields(load_table(spark, data_dir, "exam_records"), FIELDS)


def numeric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature by label."""
    labelled_df = exams(spark, data_dir).where(is_labelled())
    return profiling.percentiles(
        labelled_df, NUMERIC_FIELDS, ["label"], (1, 5, 25, 50, 75, 95, 99)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the target."""
    records_df = trainable(exams(spark, data_dir)).withColumnRenamed("label", TARGET)
    return profiling.correlations(records_df, [*NUMERIC_FIELDS, TARGET])


def code_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V between each categorical feature and the label."""
    return profiling.label_association(
        trainable(exams(spark, data_dir)), list(CATEGORY_MAX_CODES)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live feature's monthly population stability index (PSI) against exam records."""
    live_df = filter_valid(decode_messages(_load_messages_with_month(spark, data_dir)))
    return monitoring.compute_psi(
        filter_valid(exams(spark, data_dir)), live_df, "month"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of the serving model's live scores against its exam record scores."""
    model = load_serving_model(spark, data_dir)
    baseline_df = score(filter_valid(exams(spark, data_dir)), model)
    live_df = score_valid_messages(_load_messages_with_month(spark, data_dir), model)
    drift_df = monitoring.compute_psi(
        baseline_df, live_df, "month", FeatureSet(("probability",))
    )
    return drift_df.drop("feature")


def inputs_outside_fitted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live values outside the serving model's fitted range per numeric feature and clinic."""
    live_df = filter_valid(decode_messages(load_archived_messages(spark, data_dir)))
    return monitoring.summarize_out_of_range(
        live_df, load_serving_model(spark, data_dir).layout, ["clinic_id"]
    )


def flagged_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients the serving model flags per region and month."""
    messages_df = _load_messages_with_month(spark, data_dir).where(
        "patient_id IS NOT NULL"
    )
    flagged_df = score_valid_messages(
        messages_df, load_serving_model(spark, data_dir)
    ).where("prediction = 1")
    return monitoring.count_patients_by_region(
        flagged_df, load_table(spark, data_dir, "clinics"), "month"
    )


def diagnosis_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnosis follow-up rates per clinic for flagged and unflagged exams."""
    scored_df = score_valid_messages(
        load_archived_messages(spark, data_dir), load_serving_model(spark, data_dir)
    )
    return follow_up_rates(
        scored_df, load_table(spark, data_dir, "outcome_reports"), ["clinic_id"]
    )


def _load_messages_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_archived_messages(spark, data_dir).withColumn(
        "month", truncate_to_month("received_at")
    )
