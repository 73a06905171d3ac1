"""Streaming jobs that score exams from a topic or a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.metrics import prediction
from auscult.functions.validity import rejection_reason
from auscult.models.store import load_model
from auscult.operators.csv_lines import parse_records_by_position, with_header_check
from auscult.operators.messages import decode_messages
from auscult.operators.records import null_unless_rejected, with_status
from auscult.operators.scoring import (
    score_messages,
    score_validated,
    score_valid_messages,
)
from auscult.schema import FEATURES, FeatureSet
from auscult.sources.csv_files import (
    number_lines,
    watch_csv_folder,
    add_missing_headers,
)
from auscult.sources.stored import StoredTable
from auscult.sources.topics import Topic
from auscult.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    write_aggregate_updates,
    append_to_table,
    for_each_batch,
)

_SCORED_LINE_SCHEMA = """file_id STRING, line_no BIGINT, label BIGINT, probability DOUBLE,
    prediction DOUBLE, line STRING, reason STRING, status STRING"""


def score_topic(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    features: FeatureSet | None = None,
) -> DataFrame:
    """Score each message with the folder's current model and append it to ``predictions``.

    Invalid messages never fail the stream. They are written to the table's ``status=rejected``
    partition, in the same commit as the scores of their micro-batch.
    """
    scored_df = score_messages(
        topic.subscribe(spark), load_model(spark, model_folder), features
    )
    return append_to_table(
        scored_df, output, "predictions", options, partition_by=["status"]
    )


def print_scores(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Print the first labels and predictions of each micro-batch for manual inspection.

    Uses a separate checkpoint, so printing does not advance the offsets of jobs that store results.
    """
    scored_df = score_valid_messages(
        topic.subscribe(spark), load_model(spark, model_folder)
    )
    predictions_df = scored_df.select("label", "prediction")
    for_each_batch(
        predictions_df, lambda df, _: df.show(), f"{output}/console", options
    )


def score_each_exam_once(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate by exam and append each exam's first valid message to ``predictions``.

    Duplicates are dropped no matter how late they arrive. ``dropDuplicates`` would keep an
    arbitrary message within a micro-batch, so an aggregation selects the lowest message ID instead.
    Its state also tracks the timestamps of the first and last batch containing the exam; the exam
    is new if and only if they are equal. Messages with a null ``exam_id`` bypass the aggregation
    and create no state.
    """
    messages_df = topic.subscribe(spark)
    model = load_model(spark, model_folder)
    columns = (
        "message_id",
        "exam_id",
        "label",
        "probability",
        prediction().alias("prediction"),
    )
    deduplicated_df = (
        score_valid_messages(messages_df.where("exam_id IS NOT NULL"), model)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("exam_id")
        .agg(
            F.min("message_id").alias("message_id"),
            F.min_by("label", "message_id").alias("label"),
            F.min_by("probability", "message_id").alias("probability"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select(*columns)
        .union(
            score_valid_messages(messages_df.where("exam_id IS NULL"), model).select(
                *columns
            )
        )
    )
    table = StoredTable(spark, f"{output}/predictions").declare(deduplicated_df.schema)
    return write_aggregate_updates(deduplicated_df, table, output, options)


def score_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score the CSV files added since the last run and append their lines to ``predictions``.

    Columns are mapped by position, so a file is rejected unless its header starts with the features
    in the expected order. Its lines, like all invalid lines, are stored as rejected with a reason.
    """
    model = load_model(spark, model_folder)
    table = StoredTable(spark, f"{output}/predictions")
    table.declare(_SCORED_LINE_SCHEMA, partition_by=["status"])
    validation_error = rejection_reason(model.layout.features)
    reason = F.when(F.col("header_ok"), validation_error).otherwise(
        "file refused for its header"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = add_missing_headers(number_lines(batch_df, csv_folder), csv_folder)
        records_df = parse_records_by_position(with_header_check(lines_df, FEATURES))
        scored_df = score_validated(with_status(records_df, reason), model)
        table.add(
            scored_df.withColumn("line", null_unless_rejected("line")), batch=batch_id
        )

    for_each_batch(watch_csv_folder(spark, csv_folder), score_batch, output, options)
    return table.read()


def decode_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Decode each message into typed columns and append it to the ``records`` table."""
    return append_to_table(
        decode_messages(topic.subscribe(spark)), output, "records", options
    )
