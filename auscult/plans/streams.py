"""Queries that replay the archives through the streaming jobs and return their final tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.jobs.labels import merge_reports, store_message_labels
from auscult.models.store import save_model
from auscult.operators.ordering import split_into_ranges
from auscult.operators.records import accepted
from auscult.plans.inputs import (
    ALL_MODELS,
    SERVING_MODEL,
    load_archived_messages,
    open_archived_topic,
    model_folder,
    export_saved_models,
    replay_ordered_batches,
    replay_options,
    saved_models,
    with_archive_ids,
)
from auscult.schema import ALL_FEATURES
from auscult.sources.catalog import load_table
from auscult.sources.csv_files import restore_csv_files
from auscult.sources.topics import FolderTopic
from auscult.sources.workspace import create_scratch_folder
from auscult.streaming import monitors, outcomes, patients, retraining, scoring


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status (scored, malformed or invalid) and its score, if any."""
    status = (
        F.when(F.col("malformed"), "malformed")
        .when(F.isnotnull("reason"), "invalid")
        .otherwise("scored")
    )
    scored_df = _replay(spark, data_dir, scoring.score_topic).withColumn(
        "status", status
    )
    return scored_df.select(
        "message_id", "status", "label", "probability", "prediction"
    )


def stream_restart_new_model(
    spark: SparkSession, data_dir: str, changed_on: str = "2025-07-01"
) -> DataFrame:
    """Score a stream with the numeric model, restarting with the full model at ``changed_on``."""
    scratch_dir = create_scratch_folder(spark)
    topic = FolderTopic(f"{scratch_dir}/topic")
    serving_dir = f"{scratch_dir}/model"
    messages_df = load_archived_messages(spark, data_dir)
    is_pre_cutover = F.col("received_at") < F.to_timestamp_ntz(F.lit(changed_on))
    models = saved_models(spark, data_dir, "logistic_numeric", "logistic_full")
    for model, arrival_filter in zip(models, (is_pre_cutover, ~is_pre_cutover)):
        save_model(spark, model, serving_dir)
        topic.publish(messages_df.where(arrival_filter))
        scored_df = scoring.score_topic(
            spark, topic, serving_dir, f"{scratch_dir}/output", features=ALL_FEATURES
        )
    return accepted(scored_df).select(
        "message_id", "model_name", "label", "probability", "prediction"
    )


def stream_score_once_per_exam(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Deduplicate messages by exam, scoring the first valid one."""
    return _replay_in_order(spark, data_dir, scoring.score_each_exam_once, deliveries)


def stream_score_csv_folder(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Score the holdout files with the random forest as they land over several runs."""
    scratch_dir = create_scratch_folder(spark)
    model_dir = model_folder(spark, data_dir, "forest")
    for batch_df in split_into_ranges(
        load_table(spark, data_dir, "replay_lines"), "file_id", runs
    ):
        restore_csv_files(batch_df, f"{scratch_dir}/landing")
        scored_df = scoring.score_csv_folder(
            spark, f"{scratch_dir}/landing", model_dir, f"{scratch_dir}/output"
        )
    return with_archive_ids(accepted(scored_df)).drop("line")


def stream_running_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's confusion matrix over the labelled messages."""
    return _replay(spark, data_dir, monitors.track_confusion)


def stream_daily_clinic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and flagged exams per clinic and send date."""
    return _replay(spark, data_dir, monitors.track_daily_risk)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid and late messages per clinic and arrival date."""
    topic = open_archived_topic(spark, data_dir)
    options = replay_options(spark, data_dir)
    return monitors.track_feed_health(
        spark, topic, create_scratch_folder(spark), options
    )


def stream_shadow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model with the other saved models running in shadow mode."""
    shadow_names = [name for name in ALL_MODELS if name != SERVING_MODEL]
    serving_dir, *shadow_dirs = export_saved_models(
        spark, data_dir, SERVING_MODEL, *shadow_names
    )
    topic = open_archived_topic(spark, data_dir)
    options = replay_options(spark, data_dir)
    return monitors.track_shadow_models(
        spark, topic, serving_dir, shadow_dirs, create_scratch_folder(spark), options
    )


def stream_latest_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's risk from their most recently sent message."""
    return _replay(spark, data_dir, patients.track_latest_risk)


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the messages where a patient's prediction turned positive."""
    return _replay_in_order(spark, data_dir, patients.raise_risk_alerts, deliveries)


def stream_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to every diagnosis reported for its exam within 30 days."""
    return outcomes.match_outcomes(
        spark,
        open_archived_topic(spark, data_dir),
        open_archived_topic(spark, data_dir, "outcome_reports"),
        model_folder(spark, data_dir),
        create_scratch_folder(spark),
        replay_options(spark, data_dir),
        backfill=True,
    )


def stream_retraining(
    spark: SparkSession, data_dir: str, period: str = "quarter"
) -> DataFrame:
    """Compare a continually retrained model with the frozen serving model in each period."""
    scratch_dir = create_scratch_folder(spark)
    serving_dir = model_folder(spark, data_dir)
    topic = FolderTopic(f"{scratch_dir}/topic", order_by=("received_at", "message_id"))
    topic.publish(load_table(spark, data_dir, "topic_messages"))
    predictions_df = retraining.score_and_retrain(
        spark, topic, serving_dir, scratch_dir, period=period
    )
    return retraining.evaluate_by_period(predictions_df)


def merge_outcome_labels(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert all diagnoses into the message labels and return each exam's final label."""
    table_dir = create_scratch_folder(spark)
    reports_df = load_table(spark, data_dir, "outcome_reports")
    labels_df = store_message_labels(load_archived_messages(spark, data_dir), table_dir)
    dated_reports_df = reports_df.withColumn(
        "day", F.unix_date(F.col("received_at").cast("date"))
    )
    for batch_df in split_into_ranges(dated_reports_df, "day", deliveries):
        labels_df = merge_reports(batch_df, table_dir)
    return labels_df.drop("reported_at")


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    """Run an order-independent job over the whole archive with the serving model."""
    topic = open_archived_topic(spark, data_dir)
    options = replay_options(spark, data_dir)
    return job(
        spark,
        topic,
        model_folder(spark, data_dir),
        create_scratch_folder(spark),
        options,
    )


def _replay_in_order(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], deliveries: int
) -> DataFrame:
    """Replay the archive in ordered batches, restarting the job after each batch."""
    serving_dir = model_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    options = replay_options(spark, data_dir)
    for topic in replay_ordered_batches(spark, data_dir, deliveries):
        result_df = job(spark, topic, serving_dir, output_dir, options)
    return result_df
