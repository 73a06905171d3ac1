"""Tests for CSV folders, stored tables, topics and scratch space. All file content is synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from auscult.operators.csv_lines import parse_records_by_position
from auscult.operators.relational import create_small_df
from auscult.schema import FEATURES
from auscult.sources.csv_files import read_csv, read_csv_lines, restore_csv_files
from auscult.sources.filesystem import StoragePath
from auscult.sources.stored import StoredTable, read_table, replace_table
from auscult.sources.topics import (
    EXAM_MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from auscult.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from auscult.tuning import overridden
from tests.comparing import assert_same_rows
from tests.datasets import CSV_HEADER, make_csv_line


def make_key_amount_df(spark, *rows):
    return create_small_df(spark, rows, "key STRING, amount INT")


def collect_csv_lines(spark, path):
    with read_csv_lines(spark, str(path)) as lines:
        return lines.collect()


def test_lines_are_numbered_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    files = {
        "big.csv": [f"line {i}" * (i % 5) for i in range(3000)],
        "ward 7/é+%.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    files["packed.csv.gz"] = ["x", "y"]
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]

    assert_same_rows(collect_csv_lines(spark, tmp_path), expected)


def test_line_reader_scans_source_files_and_fails_if_splits_change(spark, tmp_path):
    (tmp_path / "exams.csv").write_text("line\n" * 1000)
    with read_csv_lines(spark, str(tmp_path)) as lines:
        assert any(file.endswith("exams.csv") for file in lines.inputFiles())
        split_size_override = overridden(
            spark, {"spark.sql.files.maxPartitionBytes": "2048"}
        )
        with split_size_override, pytest.raises(
            PySparkException, match="cut differently"
        ):
            lines.select("line_no").collect()


def test_glob_assigns_distinct_ids_to_files_with_same_name(spark, tmp_path):
    for day in ("mon", "tue"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "exams.csv").write_text(day)
    lines = collect_csv_lines(spark, f"{tmp_path}/*/exams.csv")

    assert sorted(lines) == [("mon/exams.csv", 1, "mon"), ("tue/exams.csv", 1, "tue")]


def test_restored_files_round_trip_across_multiple_chunks(spark, tmp_path):
    rows = [
        ("1", line_no, f'"{line_no}", x') for line_no in range(1, 40) if line_no % 7
    ]
    rows += [
        ("2", 1, "\N{BYTE ORDER MARK}age"),
        ("2", 2, "ends with\r"),
        ("3", 10**12, "far"),
    ]
    lines = create_small_df(spark, rows, "file_id STRING, line_no BIGINT, line STRING")
    restore_csv_files(lines.repartition(3), str(tmp_path), lines_per_piece=10)

    assert len(list(tmp_path.glob("file_id=1/*/*.txt"))) == 4
    assert_same_rows(
        [row for row in collect_csv_lines(spark, tmp_path) if row.line], rows
    )


def test_both_csv_readers_return_same_records(spark, tmp_path):
    file = tmp_path / "exams.csv"
    lines = [
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(age="7.0", chol='" 7 "'),
        "61,1",
        make_csv_line() + ",x",
        "",
    ]
    file.write_text("\n".join(lines))
    with read_csv_lines(spark, str(file)) as lines_df:
        parsed_df = materialize(parse_records_by_position(lines_df))

    assert {row.file_id for row in parsed_df.collect()} == {"exams.csv"}
    assert_same_rows(
        read_csv(spark, str(file)).collect(),
        parsed_df.select(*FEATURES, "label").collect(),
    )


def test_replace_table_archives_old_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    replace_table(make_key_amount_df(spark, ("a", 1)), str(tmp_path))
    replace_table(
        make_key_amount_df(spark, ("b", 2)), str(tmp_path), partition_by=["key"]
    )
    [superseded_dir] = tmp_path.glob("_superseded/*/part=*")

    assert read_table(spark, str(tmp_path)).collect() == [("b", 2)]
    parquet_df = spark.read.parquet(str(tmp_path), pathGlobFilter="*.parquet")
    assert parquet_df.select("key", "amount").collect() == [("b", 2)]
    assert spark.read.parquet(str(superseded_dir)).collect() == [("a", 1)]
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(
        make_key_amount_df(spark, ("a", 1)), keys=["key"]
    )
    failing_df = spark.range(9).selectExpr(
        "string(id) AS key", "int(1 / (8 - id)) AS amount"
    )
    with pytest.raises(PySparkException):
        table.add(failing_df, batch=0)

    assert table.read().collect() == [("a", 1)]
    assert table.add(make_key_amount_df(spark, ("a", 2)), batch=0).read().collect() == [
        ("a", 2)
    ]


def test_upserts_apply_once_per_batch_and_leave_no_stale_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).declare("key STRING, amount INT", ["key"])
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.add(
            make_key_amount_df(spark, (None, batch_id), (str(batch_id), batch_id)),
            batch=batch_id,
        )
        table.add(make_key_amount_df(spark, ("repeat", 0)), batch=batch_id)

    assert_same_rows(
        table.read().collect(), [(None, 3), *((str(n), n) for n in range(4))]
    )
    assert table.read(
        matching=make_key_amount_df(spark, ("2", 0), ("9", 0))
    ).collect() == [("2", 2)]
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())
    assert len(list(tmp_path.glob("_commits/*.json"))) == 1


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    df = spark.range(1000).selectExpr("string(id) AS key", "0 AS amount")
    files_before = (
        StoredTable(spark, str(tmp_path)).replace(df, keys=["key"]).read().inputFiles()
    )
    table = StoredTable(spark, str(tmp_path)).add(make_key_amount_df(spark, ("7", 2)))
    rewritten_files = set(table.read().inputFiles()) - set(files_before)

    assert len({Path(file).parent for file in rewritten_files}) == 1
    assert (
        set(table.read(matching=make_key_amount_df(spark, ("7", 0))).inputFiles())
        == rewritten_files
    )
    totals = spark.read.parquet(str(tmp_path)).selectExpr("count(*)", "sum(amount)")
    assert totals.first() == (1000, 2)


def test_read_and_upsert_reuse_prepared_rows_without_rematerializing(
    spark, tmp_path, monkeypatch
):
    df = spark.range(1000).selectExpr("string(nullif(id, 0)) AS key", "0 AS amount")
    table = StoredTable(spark, str(tmp_path)).replace(df, keys=["key"])
    empty_changes = table.prepare(df.where("amount > 0").distinct())
    changes = table.prepare(make_key_amount_df(spark, ("7", 2), (None, 3), ("new", 4)))
    monkeypatch.delattr("auscult.sources.stored.materialize")
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    matched_df = table.read(matching=changes)
    scanned_files = set(matched_df.inputFiles()) - set(changes.rows.inputFiles())

    assert get_job_count() == jobs_before
    assert matched_df.collect() == [("7", 0)]
    assert {Path(file).parent.name for file in scanned_files} == {
        f"part={n}" for n in changes.buckets
    }
    assert len(changes.buckets) == 3
    assert table.read(matching=empty_changes).isEmpty()
    totals = (
        table.add(changes)
        .add(empty_changes)
        .read()
        .selectExpr("count(*)", "sum(amount)")
    )
    assert totals.first() == (1001, 9)


@pytest.mark.parametrize("moves", [0, 3, 11])
def test_recovers_write_interrupted_after_commit_marker(
    spark, tmp_path, monkeypatch, moves
):
    df = spark.range(100).selectExpr("string(id) AS key", "0 AS amount")
    StoredTable(spark, str(tmp_path)).replace(df, keys=["key"])
    original_move = StoragePath.move_to
    allowed_moves = iter(range(moves))

    def move_until_outage(source, destination):
        if next(allowed_moves, None) is None:
            raise OSError("made-up outage")
        original_move(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(StoragePath, "move_to", move_until_outage)
        StoredTable(spark, str(tmp_path)).add(df.selectExpr("key", "1 AS amount"))

    totals = read_table(spark, str(tmp_path)).selectExpr("count(*)", "sum(amount)")
    assert totals.first() == (100, 100)


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark)
    StoragePath(spark, str(tmp_path)).discard()

    assert not StoragePath(spark, scoped_dir).exists()
    assert StoragePath(spark, unscoped_dir).exists() and tmp_path.exists()


def test_create_text_fails_if_file_exists(spark, tmp_path):
    path = StoragePath(spark, str(tmp_path / "note.json"))
    path.create_text("first é")
    with pytest.raises(FileExistsError):
        path.create_text("second")

    assert path.read_text() == "first é"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()

    assert get_checkpoint_dir(spark).removeprefix("file:") in file
    assert create_scratch_folder(spark) != create_scratch_folder(spark)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_open_topic_parses_kafka_and_folder_uris():
    assert open_topic("s3a://bucket/exams") == FolderTopic("s3a://bucket/exams")
    assert open_topic("kafka://a:9092,b:9092/exams") == KafkaTopic(
        "a:9092,b:9092", "exams"
    )
    assert open_topic("kafka://a:9092/exams?latest").starting_offsets == "latest"
    assert open_topic(
        "kafka://a:9092/exams?latest&kafka.security.protocol=SSL"
    ) == KafkaTopic(
        "a:9092",
        "exams",
        starting_offsets="latest",
        options={"kafka.security.protocol": "SSL"},
    )
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://a:9092")


def test_envelope_round_trips_through_kafka_headers(spark):
    sent_at = datetime(2025, 9, 28, 2, 30, 0, 5)
    received_at = datetime(2025, 9, 28, 2, 45, 1, 7)
    envelope_schema = "exam_id BIGINT, clinic_id BIGINT, sent_at TIMESTAMP_NTZ"
    messages = create_small_df(
        spark, [(11, None, sent_at, b"{}")], f"{envelope_schema}, value BINARY"
    )
    micros = (
        int(received_at.replace(tzinfo=UTC).timestamp()) * 10**6
        + received_at.microsecond
    )
    records = to_kafka_records(messages)
    consumed_records = records.selectExpr(
        "*",
        "5L AS offset",
        "2 AS partition",
        f"timestamp_micros({micros}) AS timestamp",
    )

    assert records.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert from_kafka_records(consumed_records, EXAM_MESSAGE_SCHEMA).collect() == [
        (5 * 2**16 + 2, 11, None, None, sent_at, received_at, b"{}")
    ]
