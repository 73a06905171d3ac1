"""Queries that load, validate and publish CSV files and messages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.jobs.loading import (
    CSV_MESSAGE_SCHEMA,
    export_csv,
    load_csv,
    load_messages,
    publish_csv,
    publish_records,
)
from auscult.operators.csv_lines import audit_files
from auscult.operators.messages import count_field_errors, parse_messages
from auscult.plans.inputs import (
    load_archived_messages,
    restore_csv_folder,
    with_archive_ids,
)
from auscult.schema import FEATURES, FIELDS
from auscult.sources.catalog import load_for_parsing, load_table
from auscult.sources.topics import FolderTopic
from auscult.sources.workspace import create_scratch_folder
from auscult.streaming.scoring import decode_topic


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training CSV files into a typed table, mapping columns by position."""
    folder = restore_csv_folder(spark, data_dir, "training_lines")
    return with_archive_ids(load_csv(spark, folder, create_scratch_folder(spark)))


def export_csv_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export train and test CSV files without ids and read them back with the declared schema."""
    records_df = load_table(spark, data_dir, "exam_records")
    return export_csv(records_df, "record_id", create_scratch_folder(spark))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and count valid and malformed lines in each training and replay file."""
    training_df, replay_df = (
        load_for_parsing(spark, data_dir, table).withColumn("source", F.lit(table))
        for table in ("training_lines", "replay_lines")
    )
    return audit_files(training_df.union(replay_df), ["source", "file_id"])


def publish_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the held-out CSV files to a topic and return each message with its parsed fields."""
    topic = FolderTopic(f"{create_scratch_folder(spark)}/topic", CSV_MESSAGE_SCHEMA)
    publish_csv(spark, restore_csv_folder(spark, data_dir, "replay_lines"), topic)
    field_cols = (F.nullif(name, F.lit("")).alias(name) for name in FIELDS)
    messages_df = parse_messages(with_archive_ids(topic.read(spark)))
    return messages_df.select(
        "file_id", "line_no", *field_cols, F.col("value").cast("string")
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived messages into a flat, typed table."""
    messages_df = load_archived_messages(spark, data_dir).select("message_id", "value")
    return load_messages(messages_df, create_scratch_folder(spark))


def message_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values for each message field."""
    return count_field_errors(load_archived_messages(spark, data_dir))


def replay_records_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Publish all exam records and decode the stream in roughly ``batches`` micro-batches."""
    folder = create_scratch_folder(spark)
    schema = "record_id BIGINT, value BINARY"
    record_count = load_table(spark, data_dir, "exam_records").count()
    messages_per_file = min(
        FolderTopic.messages_per_file, math.ceil(record_count / batches)
    )
    producer_topic = FolderTopic(
        f"{folder}/topic", schema, messages_per_file=messages_per_file
    )
    publish_records(
        load_for_parsing(spark, data_dir, "exam_records"), producer_topic, ["record_id"]
    )

    file_count = len(producer_topic.read(spark).inputFiles())
    consumer_topic = FolderTopic(
        producer_topic.folder, schema, files_per_batch=math.ceil(file_count / batches)
    )
    records_df = decode_topic(spark, consumer_topic, f"{folder}/output")
    return records_df.select(
        "record_id", *FEATURES, "label", F.col("value").cast("string")
    )
