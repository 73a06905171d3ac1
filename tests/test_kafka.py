"""End-to-end Kafka topic tests, using a fake Spark connector that needs no broker."""

import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from auscult.jobs.loading import CSV_MESSAGE_SCHEMA, publish_csv
from auscult.operators.relational import create_small_df
from auscult.plans.inputs import model_folder
from auscult.sources.topics import KafkaTopic, open_topic
from auscult.streaming.scoring import score_topic
from tests.datasets import CSV_HEADER, make_csv_line, make_message


class FakeKafkaConnector(DataSource):
    """File-backed, single-partition source that reads and writes the Kafka connector's columns."""

    def schema(self):
        return """value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>,
            partition INT, offset BIGINT, timestamp TIMESTAMP"""

    def log(self) -> Path:
        path_options = "kafka.client.id", "kafka.bootstrap.servers"
        topic = self.options.get("topic") or self.options["subscribe"]
        return Path(*(self.options[name] for name in path_options), topic)

    def records(self) -> list[tuple]:
        assert self.options["includeHeaders"] == "true"
        files = sorted(
            self.log().iterdir(), key=lambda file: (file.stat().st_mtime_ns, file)
        )
        published = (
            record for file in files for record in pickle.loads(file.read_bytes())
        )
        return [
            (*record, 0, offset, datetime.now(UTC))
            for offset, record in enumerate(published)
        ]

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self)

    def reader(self, schema):
        return FakeKafkaBatchReader(self)

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(self)


class FakeKafkaClient:
    def __init__(self, connector: FakeKafkaConnector):
        self.connector = connector


class FakeKafkaWriter(FakeKafkaClient, DataSourceWriter):
    def write(self, rows):
        records = [
            (row.value, row.asDict(recursive=True).get("headers")) for row in rows
        ]
        self.connector.log().mkdir(parents=True, exist_ok=True)
        (self.connector.log() / uuid.uuid4().hex).write_bytes(pickle.dumps(records))
        return WriterCommitMessage()


class FakeKafkaBatchReader(FakeKafkaClient, DataSourceReader):
    def read(self, partition):
        return iter(self.connector.records())


class FakeKafkaStreamReader(FakeKafkaClient, SimpleDataSourceStreamReader):
    def initialOffset(self):
        assert self.connector.options["startingOffsets"] == "earliest"
        return {"offset": 0}

    def read(self, start):
        end = {"offset": len(self.connector.records())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(self.connector.records()[start["offset"] : end["offset"]])


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaConnector)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaConnector.name())
    # The broker address is a placeholder; the client ID sets the fake's storage directory.
    return open_topic(
        f"kafka://broker:9092/exams?kafka.client.id={tmp_path}", CSV_MESSAGE_SCHEMA
    )


def test_csv_lines_and_headerless_messages_are_scored_exactly_once(
    spark, tiny_dir, tmp_path, topic
):
    model_dir = model_folder(spark, tiny_dir)
    csv_path = tmp_path / "monday.csv"
    csv_path.write_text("\n".join([CSV_HEADER, make_csv_line(), make_csv_line(cp=9)]))
    publish_csv(spark, str(csv_path), topic)
    score_topic(spark, topic, model_dir, f"{tmp_path}/out")
    topic.publish(create_small_df(spark, [(make_message(),)], "value BINARY"))
    scores = (
        score_topic(spark, topic, model_dir, f"{tmp_path}/out")
        .orderBy("line_no")
        .collect()
    )

    assert [(row.file_id, row.line_no, row.status) for row in scores] == [
        (None, None, "accepted"),
        ("monday.csv", 2, "accepted"),
        ("monday.csv", 3, "rejected"),
    ]
    assert scores[0].probability == scores[1].probability
    assert topic.read(spark).count() == 3
