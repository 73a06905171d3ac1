"""Streaming jobs that track risk per patient.

Patient IDs can be heavily skewed, for example by the placeholder ID for unidentified patients.
Neither job shuffles all of a patient's messages to a single task.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auscult.functions.columns import message_timestamp
from auscult.functions.metrics import is_predicted_positive, prediction
from auscult.models.store import load_model
from auscult.operators.ordering import (
    compute_quantile_boundaries,
    slice_at,
    with_previous_row,
)
from auscult.operators.scoring import score_valid_messages
from auscult.sources.stored import StoredTable
from auscult.sources.topics import Topic
from auscult.sources.workspace import materialize
from auscult.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
    upsert_into_table,
)

_ALERT_SCHEMA = """message_id BIGINT, patient_id BIGINT, probability DOUBLE,
    previous_message_id BIGINT, previous_probability DOUBLE"""


def track_latest_risk(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``patients`` table: the score of each patient's most recently sent message."""
    message = F.struct(
        message_timestamp().alias("sent"), "message_id", "clinic_id", "probability"
    )
    patients = (
        _score_patient_messages(topic.subscribe(spark), model_folder)
        .groupBy("patient_id")
        .agg(F.max(message).alias("latest"), F.count("*").alias("n_messages"))
        .select(
            "patient_id",
            "latest.message_id",
            "latest.clinic_id",
            "latest.probability",
            prediction("latest.probability").alias("prediction"),
            "n_messages",
        )
    )
    return upsert_into_table(patients, ["patient_id"], output, "patients", options)


def raise_risk_alerts(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append a row to ``alerts`` whenever a patient's prediction turns positive.

    Within a batch, messages are ordered by ID. The ``last_scores`` table stores each patient's
    latest score between batches, and a batch reads only its own patients' buckets. That table is
    written after the alerts, so a batch retried between the writes is not compared with itself.
    """
    scored_df = _score_patient_messages(topic.subscribe(spark), model_folder)
    stream = scored_df.select("patient_id", "message_id", "probability")
    alerts = StoredTable(spark, f"{output}/alerts").declare(_ALERT_SCHEMA)
    state_table = StoredTable(spark, f"{output}/last_scores").declare(
        stream.schema, ["patient_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        scores = materialize(batch_df.observe(observation, F.count("*").alias("size")))
        latest_scores = state_table.prepare(
            scores.groupBy("patient_id").agg(
                F.max("message_id").alias("message_id"),
                F.max_by("probability", "message_id").alias("probability"),
            )
        )
        prior_scores = state_table.read(matching=latest_scores)
        alerts.add(
            find_positive_transitions(scores, prior_scores, observation.get["size"]),
            batch=batch_id,
        )
        state_table.add(latest_scores, batch=batch_id)

    for_each_batch(stream, process_batch, output, options)
    return alerts.read()


def find_positive_transitions(
    scores: DataFrame, prior_scores: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the positive ``scores`` where the patient's previous score is negative or missing.

    The previous score may come from ``scores`` or ``prior_scores``. ``size`` is the row count of
    ``scores``, if known.
    """
    sliced_df = slice_at(
        scores,
        "message_id",
        compute_quantile_boundaries(scores, "message_id", size=size),
    )
    history = sliced_df.unionByName(prior_scores.withColumn("slice", F.lit(-1)))
    history = history.withColumn("is_new", F.col("slice") >= 0)
    was_positive = F.coalesce(
        is_predicted_positive("previous.probability"), F.lit(False)
    )
    return (
        with_previous_row(
            history, ["patient_id"], "message_id", ["message_id", "probability"]
        )
        .where(F.col("is_new") & is_predicted_positive() & ~was_positive)
        .selectExpr(
            "message_id",
            "patient_id",
            "probability",
            "previous.message_id AS previous_message_id",
            "previous.probability AS previous_probability",
        )
    )


def _score_patient_messages(messages: DataFrame, model_folder: str) -> DataFrame:
    model = load_model(messages.sparkSession, model_folder)
    return score_valid_messages(messages.where("patient_id IS NOT NULL"), model)
