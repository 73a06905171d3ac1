"""Ingest exams from CSV files and messages, export them to CSV and publish them to topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.operators.csv_lines import csv_lines_to_messages, parse_records_by_position
from auscult.operators.messages import decode_messages, encode_messages
from auscult.operators.splitting import split_by_key
from auscult.sources.csv_files import read_csv, read_csv_lines, write_csv
from auscult.sources.stored import replace_table
from auscult.sources.topics import Topic
from auscult.sources.workspace import scratch_scope

# Messages built from CSV lines include their source file and line number.
CSV_MESSAGE_SCHEMA = "file_id STRING, line_no BIGINT, value BINARY"


@scratch_scope()
def load_csv(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Load CSV files with headers into a typed table, overwriting any previous load."""
    with read_csv_lines(spark, csv_folder) as lines_df:
        return replace_table(parse_records_by_position(lines_df).drop("line"), output)


def export_csv(records: DataFrame, key: str, output: str) -> DataFrame:
    """Write ``train`` and ``test`` CSV folders under ``output`` and read them back.

    The files contain only the 14 columns that ``train_from_csv`` and ``publish_csv`` expect.
    """

    def export_split(split: str) -> DataFrame:
        write_csv(
            split_by_key(records, key).where(F.col("split") == split),
            f"{output}/{split}",
        )
        return read_csv(records.sparkSession, f"{output}/{split}").withColumn(
            "split", F.lit(split)
        )

    return export_split("train").union(export_split("test"))


def load_messages(messages: DataFrame, output: str) -> DataFrame:
    """Decode archived messages into a typed table, overwriting any previous load."""
    return replace_table(decode_messages(messages).drop("value"), output)


@scratch_scope()
def publish_csv(spark: SparkSession, csv_folder: str, topic: Topic) -> None:
    """Publish each CSV data row as a JSON message, taking field names from its file's header."""
    with read_csv_lines(spark, csv_folder) as lines_df:
        topic.publish(csv_lines_to_messages(lines_df))


def publish_records(
    records: DataFrame, topic: Topic, envelope_cols: Sequence[str] = ()
) -> None:
    """Publish each typed record as a JSON message, with ``envelope_cols`` alongside the payload."""
    topic.publish(encode_messages(records, envelope_cols))
