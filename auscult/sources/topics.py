"""Message topics backed by Kafka or by a folder of Parquet files.

A message is a binary ``value`` plus any number of envelope columns, such as IDs and timestamps.
Both topic types expose the same columns, so jobs can use either.
"""

import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auscult.sources.catalog import SCHEMAS
from auscult.sources.filesystem import StoragePath
from auscult.tuning import get_batch_bytes

EXAM_MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# Parsing a message costs much more than reading it, so files must allow small input splits.
_SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.enable.dictionary": "false",
}

# Defaults derived from Kafka record metadata for envelope columns that the producer omitted.
_ENVELOPE_DEFAULTS = {
    "message_id": "shiftleft(`offset`, 16) + `partition`",
    "received_at": "TIMESTAMP_NTZ '1970-01-01' + unix_micros(`timestamp`) * INTERVAL 1 MICROSECOND",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in a folder and consumed in file arrival order.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by the cluster size.
    ``tasks`` repartitions each batch into that many partitions, for feeds with very few files.
    With ``order_by``, published files are range-partitioned on those columns and arrive in sort
    order, so ordering is preserved across batches of any size.
    """

    folder: str
    schema: str = EXAM_MESSAGE_SCHEMA
    files_per_batch: int | None = None
    messages_per_file: int = 5_000_000
    tasks: int | None = None
    order_by: tuple[str, ...] = ()

    def publish(self, messages: DataFrame) -> None:
        if not self.order_by:
            self._write(messages, self.folder)
            return
        spark = messages.sparkSession
        staging = f"{self.folder}/_new/{uuid.uuid4().hex}"
        self._write(messages.orderBy(*self.order_by), staging)
        for name in sorted(
            StoragePath(spark, staging).names("*.parquet"), key=_part_file_sort_key
        ):
            # Spark orders new files by modification time in milliseconds, so each must be unique.
            time.sleep(0.002)
            file = StoragePath(spark, f"{staging}/{name}")
            now_ms = time.time_ns() // 1_000_000
            file.set_modified(now_ms)
            file.move_to(f"{self.folder}/{now_ms}-{name}")
        StoragePath(spark, staging).remove()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(self.schema).parquet(self.folder)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages in bounded micro-batches of whole files."""
        location = StoragePath(spark, self.folder)
        if not location.exists():
            location.make_folder()
        # Files keep their old modification times when they are moved in, and must still be read.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if location.is_file():
            # Spark can stream a single file only when partition discovery is disabled.
            reader = reader.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
        messages = reader.parquet(self.folder)
        return messages.repartition(self.tasks) if self.tasks else messages

    def _write(self, messages: DataFrame, folder: str) -> None:
        writer = messages.write.option("maxRecordsPerFile", self.messages_per_file)
        writer.options(**_SPLITTABLE_PARQUET_OPTIONS).mode("append").parquet(folder)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed messages, with envelope columns stored in the record headers.

    Requires Spark's ``spark-sql-kafka-0-10`` package. ``starting_offsets`` applies to a stream's
    first run; later runs resume from the checkpoint. ``options``, such as
    ``kafka.security.protocol``, are passed to the connector unchanged.
    """

    connector: ClassVar[str] = "kafka"
    servers: str
    topic: str
    schema: str = EXAM_MESSAGE_SCHEMA
    starting_offsets: str = "earliest"
    messages_per_batch: int = 500_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        self._connected(to_kafka_records(messages).write).save(
            mode="append", topic=self.topic
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        return self._load(spark.read)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages in micro-batches that follow each partition's offset order."""
        return self._load(
            spark.readStream.options(
                startingOffsets=self.starting_offsets,
                maxOffsetsPerTrigger=self.messages_per_batch,
                minPartitions=spark.sparkContext.defaultParallelism,
            )
        )

    def _load(self, reader) -> DataFrame:
        records = self._connected(reader).load(
            subscribe=self.topic, includeHeaders=True
        )
        return from_kafka_records(records, self.schema)

    def _connected(self, reader_or_writer):
        kafka_options = {"kafka.bootstrap.servers": self.servers, **self.options}
        return reader_or_writer.format(self.connector).options(**kafka_options)


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, schema: str = EXAM_MESSAGE_SCHEMA) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic.

    The query string may contain ``latest`` and connector ``option=value`` pairs, joined by ``&``.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, schema)
    base_uri, _, query = address.partition("?")
    servers, _, name = base_uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, got {base_uri}")
    starting_offsets = "latest" if "latest" in query.split("&") else "earliest"
    return KafkaTopic(
        servers, name, schema, starting_offsets, options=dict(parse_qsl(query))
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``value`` and ``headers`` columns that Spark's Kafka sink expects."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name != "value"
    ]
    value = F.col("value").cast("binary")
    return messages.select(
        value, *([F.array(*headers).alias("headers")] if headers else [])
    )


def from_kafka_records(records: DataFrame, schema: str) -> DataFrame:
    """Convert records from Spark's Kafka source to messages with the given ``schema``."""
    columns = []
    for column in StructType.fromDDL(schema):
        header_value = (
            _last_header(column.name).cast("string").try_cast(column.dataType)
        )
        envelope = F.coalesce(
            header_value, F.expr(_ENVELOPE_DEFAULTS.get(column.name, "NULL"))
        )
        columns.append(
            "value" if column.name == "value" else envelope.alias(column.name)
        )
    return records.select(*columns)


def _part_file_sort_key(name: str) -> list[int]:
    """Parse the task number and the per-task file counter from a part file name."""
    return list(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()))


def _last_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["value"]
