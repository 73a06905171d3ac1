"""Jobs that stop midway, restart or see their input cut differently end with the same tables."""

import threading
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from auscult.jobs.labels import merge_reports, store_message_labels
from auscult.jobs.scoring import merge_predictions
from auscult.models.store import load_model
from auscult.operators.ordering import split_into_ranges
from auscult.operators.records import accepted, rejected, filter_valid
from auscult.operators.relational import create_small_df
from auscult.plans import scoring_sql, streams, streams_sql
from auscult.plans.inputs import (
    exams,
    model_folder,
    export_saved_models,
    replay_ordered_batches,
)
from auscult.sources.catalog import SCHEMAS, load_table
from auscult.sources.csv_files import restore_csv_files
from auscult.sources.filesystem import VersionedDocument
from auscult.sources.topics import FolderTopic
from auscult.streaming import monitors, outcomes, patients, retraining, scoring
from auscult.streaming.runner import StreamOptions, for_each_batch
from auscult.tuning import BATCH_BYTES_PER_TASK, PARSE_TASKS, MAX_SINGLE_PARTITION_ROWS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import CSV_HEADER, make_csv_line, make_message

ROCKSDB_STREAM_OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture(scope="module")
def serving(spark, tiny_dir):
    return model_folder(spark, tiny_dir)


def delete_last_commit(output_dir):
    """Simulate a failure just before the last batch was committed to the checkpoint."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitors.track_confusion, streams_sql.STREAM_RUNNING_CONFUSION),
        (monitors.track_daily_risk, streams_sql.STREAM_DAILY_CLINIC_RISK),
        (patients.track_latest_risk, streams_sql.STREAM_LATEST_RISK_UPSERT),
        (patients.raise_risk_alerts, streams_sql.STREAM_RISK_ALERTS),
        (scoring.score_each_exam_once, streams_sql.STREAM_SCORE_ONCE_PER_EXAM),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_is_idempotent(spark, hostile_dir, serving, tmp_path, job, sql):
    for topic in replay_ordered_batches(spark, hostile_dir, 3):
        job(spark, topic, serving, str(tmp_path), ROCKSDB_STREAM_OPTIONS)
        delete_last_commit(tmp_path)
        result = job(spark, topic, serving, str(tmp_path), ROCKSDB_STREAM_OPTIONS)

    assert_matches_sql(result, hostile_dir, sql)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitors.track_daily_risk, streams_sql.STREAM_DAILY_CLINIC_RISK),
        (patients.track_latest_risk, streams_sql.STREAM_LATEST_RISK_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_handles_messages_in_reverse_order(
    spark, hostile_dir, serving, tmp_path, job, sql
):
    topic = FolderTopic(f"{tmp_path}/topic", files_per_batch=1)
    messages = load_table(spark, hostile_dir, "topic_messages")
    for batch_df in reversed(split_into_ranges(messages, "message_id", 4)):
        topic.publish(batch_df)

    assert_matches_sql(
        job(spark, topic, serving, f"{tmp_path}/out", ROCKSDB_STREAM_OPTIONS),
        hostile_dir,
        sql,
    )


def test_outcome_join_is_independent_of_arrival_order(
    spark, hostile_dir, serving, tmp_path
):
    topics = (
        FolderTopic(f"{tmp_path}/exams"),
        FolderTopic(f"{tmp_path}/reports", SCHEMAS["outcome_reports"]),
    )
    messages = split_into_ranges(
        load_table(spark, hostile_dir, "topic_messages"), "message_id", 2
    )
    reports = load_table(spark, hostile_dir, "outcome_reports")
    for batches in zip(messages, (reports.where("month(received_at) > 6"), reports)):
        for topic, batch_df in zip(topics, batches):
            topic.publish(batch_df)
        outcomes.match_outcomes(
            spark, *topics, serving, f"{tmp_path}/out", ROCKSDB_STREAM_OPTIONS
        )
        delete_last_commit(tmp_path / "out")
        matches = outcomes.match_outcomes(
            spark, *topics, serving, f"{tmp_path}/out", ROCKSDB_STREAM_OPTIONS
        )

    assert_matches_sql(matches, hostile_dir, streams_sql.STREAM_OUTCOME_JOIN)


def test_outcome_join_salts_key_that_becomes_hot_after_startup(
    spark, serving, tmp_path
):
    ts = datetime(2025, 1, 1)
    options = StreamOptions(state_partitions=8)
    topic = FolderTopic(f"{tmp_path}/exams")
    reports = FolderTopic(f"{tmp_path}/reports", SCHEMAS["outcome_reports"])
    reports.publish(create_small_df(spark, [(1, 7, 1, ts, ts)], reports.schema))
    outcomes.match_outcomes(spark, topic, reports, serving, f"{tmp_path}/out", options)
    hot_key_rows = [(n, 7, None, None, ts, ts, make_message()) for n in range(400)]
    topic.publish(create_small_df(spark, hot_key_rows, topic.schema))
    matches = outcomes.match_outcomes(
        spark, topic, reports, serving, f"{tmp_path}/out", options
    )
    state = spark.read.format("statestore").load(
        f"{tmp_path}/out/checkpoint", joinSide="left"
    )
    key_counts = state.groupBy("key", "partition_id").count().collect()

    assert matches.count() == 400
    assert max(row["count"] for row in key_counts) < 130
    assert len({row.partition_id for row in key_counts}) > 3


def test_backfill_replicates_only_hot_key_rows(spark, serving, tmp_path):
    ts = datetime(2025, 1, 1)
    output_dir = f"{tmp_path}/out"
    topic = FolderTopic(f"{tmp_path}/exams")
    reports = FolderTopic(f"{tmp_path}/reports", SCHEMAS["outcome_reports"])
    cold_keys = range(100, 20_100)
    payload = make_message()
    message_rows = [
        (n, exam_id, None, None, ts, ts, payload)
        for n, exam_id in enumerate([*cold_keys, 8, *[7] * 400])
    ]
    report_rows = [
        (n, exam_id, 1, ts, ts) for n, exam_id in enumerate([*cold_keys, 7, *[8] * 400])
    ]
    topic.publish(create_small_df(spark, message_rows, topic.schema))
    reports.publish(create_small_df(spark, report_rows, reports.schema))
    matches = outcomes.match_outcomes(
        spark, topic, reports, serving, output_dir, backfill=True
    )

    assert matches.count() == len(cold_keys) + 800
    for side, hot_key, row_limit in (("left", 7, 130), ("right", 8, 260)):
        state = spark.read.format("statestore").load(
            f"{output_dir}/checkpoint", joinSide=side
        )
        key_counts = (
            state.where(f"value.exam_id = {hot_key}").groupBy("key").count().collect()
        )
        assert state.where("value.exam_id >= 100").count() == len(cold_keys)
        assert max(row["count"] for row in key_counts) < row_limit


@pytest.mark.parametrize("at_start", ["month(received_at) <= 6", "false"])
def test_backfill_resumes_with_initial_hot_keys(
    spark, hostile_dir, serving, tmp_path, at_start
):
    table_names = "topic_messages", "outcome_reports"
    topics = [FolderTopic(f"{tmp_path}/{name}", SCHEMAS[name]) for name in table_names]

    def run_backfill():
        output_dir = f"{tmp_path}/out"
        return outcomes.match_outcomes(
            spark, *topics, serving, output_dir, ROCKSDB_STREAM_OPTIONS, backfill=True
        )

    for predicate in (at_start, f"NOT ({at_start})"):
        for topic, name in zip(topics, table_names):
            topic.publish(load_table(spark, hostile_dir, name).where(predicate))
        run_backfill()
        delete_last_commit(tmp_path / "out")

    assert_matches_sql(run_backfill(), hostile_dir, streams_sql.STREAM_OUTCOME_JOIN)


def test_messages_with_null_exam_id_are_scored_without_state(spark, serving, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    ts = datetime(2025, 1, 1)
    rows = [
        (n, exam_id, None, None, ts, ts, make_message())
        for n, exam_id in enumerate([None, 7, None, 7])
    ]
    topic.publish(create_small_df(spark, rows, topic.schema))
    scores = scoring.score_each_exam_once(
        spark, topic, serving, f"{tmp_path}/out", ROCKSDB_STREAM_OPTIONS
    )
    state = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")

    assert sorted(row.message_id for row in scores.collect()) == [0, 1, 2]
    assert [row.key.exam_id for row in state.collect()] == [7]


@pytest.mark.parametrize("unsplit_rows", ["1", "100"])
def test_alert_state_persists_across_edge_case_and_empty_batches(
    spark, serving, tmp_path, settings, unsplit_rows
):
    settings(MAX_SINGLE_PARTITION_ROWS.setting, unsplit_rows)
    topic = FolderTopic(f"{tmp_path}/topic")
    ts = datetime(2025, 1, 1)
    # Synthetic messages: duplicated, missing a patient ID, truncated, and late with a lower ID.
    low_risk = make_message()
    high_risk = make_message(cp=0, exng=1, oldpeak=4, caa=3, thall=3)
    batches = [
        [
            (10, 1, high_risk),
            (10, 1, high_risk),
            (11, None, high_risk),
            (12, 2, high_risk),
            (13, 2, low_risk),
        ],
        [(14, 1, low_risk[:20]), (15, 2, None), (16, None, low_risk)],
        [
            (5, 2, high_risk),
            (17, 1, high_risk),
            (18, 1, low_risk),
            (19, 1, high_risk),
            (20, 2, high_risk),
        ],
    ]
    for batch in batches:
        rows = [
            (n, None, patient_id, None, ts, ts, payload)
            for n, patient_id, payload in batch
        ]
        topic.publish(create_small_df(spark, rows, topic.schema))
        alerts = patients.raise_risk_alerts(
            spark, topic, serving, f"{tmp_path}/out", ROCKSDB_STREAM_OPTIONS
        )

    assert_same_rows(
        alerts.select("message_id", "previous_message_id").collect(),
        [(10, None), (12, None), (5, 13), (19, 18)],
    )


def test_ordered_topic_is_read_in_order_in_bounded_batches(spark, tmp_path):
    topic = FolderTopic(
        f"{tmp_path}/topic", "id BIGINT", 3, messages_per_file=10, order_by=("id",)
    )
    for start in (0, 50):
        topic.publish(spark.range(start, start + 50).repartition(4))
    batches = []

    def collect_batch_ids(batch_df, _):
        batches.append(sorted(row.id for row in batch_df.collect()))

    for_each_batch(
        topic.subscribe(spark),
        collect_batch_ids,
        f"{tmp_path}/out",
        ROCKSDB_STREAM_OPTIONS,
    )

    assert [row_id for batch in batches for row_id in batch] == list(range(100))
    assert max(map(len, batches)) <= 30


def test_small_state_store_limits_disk_preallocation(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", "id BIGINT")
    topic.publish(spark.range(10))
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    allocated_bytes = []

    def record_manifest_sizes(batch_df, _):
        batch_df.collect()
        manifests = set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        allocated_bytes.extend(file.stat().st_blocks * 512 for file in manifests)

    for_each_batch(
        topic.subscribe(spark).dropDuplicates(),
        record_manifest_sizes,
        f"{tmp_path}/out",
        ROCKSDB_STREAM_OPTIONS,
    )

    assert max(allocated_bytes) < 1 << 20


def test_feed_health_and_shadow_metrics_resume_after_restart(
    spark, hostile_dir, tmp_path
):
    model_names = "logistic_full", "logistic_numeric", "forest", "perceptron"
    serving_dir, *shadow_dirs = export_saved_models(spark, hostile_dir, *model_names)

    def run_monitors(topic):
        return (
            monitors.track_feed_health(
                spark, topic, f"{tmp_path}/a", ROCKSDB_STREAM_OPTIONS
            ),
            monitors.track_shadow_models(
                spark,
                topic,
                serving_dir,
                shadow_dirs,
                f"{tmp_path}/b",
                ROCKSDB_STREAM_OPTIONS,
            ),
        )

    for topic in replay_ordered_batches(spark, hostile_dir, 2):
        run_monitors(topic)
        for output_dir in "ab":
            delete_last_commit(tmp_path / output_dir)
    feed_health, shadow_metrics = run_monitors(topic)

    assert_matches_sql(feed_health, hostile_dir, streams_sql.STREAM_FEED_HEALTH)
    assert_matches_sql(shadow_metrics, hostile_dir, streams_sql.STREAM_SHADOW_MODELS)


@pytest.mark.parametrize(("max_lateness", "kept"), [(None, [1, 2]), ("20 days", [2])])
def test_old_exam_state_is_evicted_only_with_max_lateness(
    spark, serving, tmp_path, max_lateness, kept
):
    sent_at = {1: datetime(2025, 1, 1), 2: datetime(2025, 9, 1)}
    topic = FolderTopic(f"{tmp_path}/exams")
    reports = FolderTopic(f"{tmp_path}/reports", SCHEMAS["outcome_reports"])
    messages = [
        (exam_id, exam_id, None, None, ts, ts, make_message())
        for exam_id, ts in sent_at.items()
    ]
    topic.publish(create_small_df(spark, messages, topic.schema))
    for exam_id in (2, 1):
        window_end = sent_at[exam_id] + timedelta(days=30)
        report = exam_id, exam_id, 1, window_end, window_end
        reports.publish(create_small_df(spark, [report, report], reports.schema))
        matches = outcomes.match_outcomes(
            spark,
            topic,
            reports,
            serving,
            f"{tmp_path}/out",
            ROCKSDB_STREAM_OPTIONS,
            max_lateness=max_lateness,
        )
    state = spark.read.format("statestore").load(
        f"{tmp_path}/out/checkpoint", joinSide="left"
    )

    assert sorted(row.exam_id for row in matches.collect()) == kept
    state_keys = sorted(
        (row.value.exam_id, row.value.salt_1) for row in state.collect()
    )
    assert state_keys == [
        (exam_id, report_salt) for exam_id in kept for report_salt in (0, 1)
    ]


@pytest.mark.parametrize(
    ("job", "second_write"),
    [
        (patients.raise_risk_alerts, "last_scores"),
        (retraining.score_and_retrain, "model"),
    ],
)
def test_recovers_from_failure_between_writes_in_a_batch(
    spark, tiny_dir, serving, tmp_path, monkeypatch, job, second_write
):
    original_write = VersionedDocument.write

    def fail_second_write(document, content):
        declares_empty_table = content.get("write") == ""
        if f"/stopped/{second_write}" in document.folder and not declares_empty_table:
            raise OSError("made-up outage")
        original_write(document, content)

    for topic in replay_ordered_batches(spark, tiny_dir, 2):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(VersionedDocument, "write", fail_second_write)
            job(spark, topic, serving, f"{tmp_path}/stopped")
        recovered_df, baseline_df = (
            job(spark, topic, serving, f"{tmp_path}/{run_name}")
            for run_name in ("stopped", "steady")
        )

    assert_same_rows(recovered_df.collect(), baseline_df.collect())


def test_retraining_scores_each_period_before_training_on_it(spark, regular_dir):
    period_metrics = (
        streams.stream_retraining(spark, regular_dir).orderBy("period").collect()
    )
    scored_df = streams.stream_score_messages(spark, regular_dir).where(
        "status = 'scored'"
    )

    assert sum(row.n for row in period_metrics) == scored_df.count()
    assert period_metrics[0].log_loss == period_metrics[0].frozen_log_loss
    assert sum(row.log_loss - row.frozen_log_loss for row in period_metrics) < 0


def test_retraining_does_not_depend_on_partitions_or_batch_sizes(
    spark, tiny_dir, settings
):
    single_batch_rows = streams.stream_retraining(spark, tiny_dir).collect()
    settings("spark.sql.shuffle.partitions", "5")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings(PARSE_TASKS.setting, "3")
    settings(BATCH_BYTES_PER_TASK.setting, "1")

    assert len(single_batch_rows) == 4
    assert_same_rows(
        streams.stream_retraining(spark, tiny_dir).collect(), single_batch_rows
    )


def test_retraining_does_not_modify_initial_model(
    spark, tiny_dir, models, serving, tmp_path
):
    for topic in replay_ordered_batches(spark, tiny_dir, 1):
        retraining.score_and_retrain(spark, topic, serving, str(tmp_path))

    assert load_model(spark, serving) == models["logistic_full"]
    assert load_model(spark, f"{tmp_path}/model") != models["logistic_full"]


def test_invalid_messages_are_quarantined_once_with_value_and_reason(
    spark, serving, tmp_path
):
    # Synthetic messages: one valid, one truncated and one with an out-of-range category code.
    payloads = [make_message(), make_message()[:20], make_message(cp=9)]
    topic = FolderTopic(f"{tmp_path}/topic", "value BINARY")
    assert scoring.score_topic(spark, topic, serving, f"{tmp_path}/out").isEmpty()
    topic.publish(create_small_df(spark, zip(payloads), topic.schema))
    scoring.score_topic(spark, topic, serving, f"{tmp_path}/out")
    delete_last_commit(tmp_path / "out")
    for _ in range(2):
        result = scoring.score_topic(spark, topic, serving, f"{tmp_path}/out")

    assert accepted(result).count() == 1
    assert_same_rows(
        rejected(result).select("value", "reason").collect(),
        [
            (payloads[1], "value is not a JSON object"),
            (payloads[2], "cp is missing or outside 0-3"),
        ],
    )


def test_long_running_stream_prints_messages_until_stopped(
    spark, serving, tmp_path, capsys
):
    topic = FolderTopic(f"{tmp_path}/topic", "value BINARY")
    options = StreamOptions("100 milliseconds")
    job_thread = threading.Thread(
        target=scoring.print_scores,
        args=(spark, topic, serving, f"{tmp_path}/out", options),
    )
    job_thread.start()
    topic.publish(create_small_df(spark, [(make_message(output=77),)], topic.schema))
    commit_file = tmp_path / "out/console/checkpoint/commits/0"
    deadline = time.monotonic() + 60
    while not commit_file.exists() and time.monotonic() < deadline:
        time.sleep(0.1)
    [query] = spark.streams.active
    query.stop()
    job_thread.join()

    assert "77|" in capsys.readouterr().out
    assert scoring.score_topic(spark, topic, serving, f"{tmp_path}/out").count() == 1


def test_incremental_run_scores_only_new_files(spark, serving, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), make_csv_line(age="?")])
    )
    scoring.score_csv_folder(spark, str(landing_dir), serving, f"{tmp_path}/out")
    (landing_dir / "tuesday.csv").write_text(
        "\n".join([CSV_HEADER.title(), make_csv_line()])
    )
    result = scoring.score_csv_folder(
        spark, str(landing_dir), serving, f"{tmp_path}/out"
    )

    assert sorted(result.select("file_id", "line_no", "reason", "line").collect()) == [
        ("monday.csv", 2, None, None),
        ("monday.csv", 3, "age is missing or not finite", make_csv_line(age="?")),
        ("tuesday.csv", 2, "file refused for its header", make_csv_line()),
    ]


def test_header_validation_applies_to_file_chunks_across_batches(
    spark, serving, tmp_path, settings
):
    settings(BATCH_BYTES_PER_TASK.setting, str(64 << 10))
    header_expr = f"IF(id % 2 = 0, '{CSV_HEADER}', '{CSV_HEADER.title()}')"
    lines = spark.range(2, 40_004).selectExpr(
        "id % 2 AS file_id",
        "id DIV 2 AS line_no",
        f"IF(id < 4, {header_expr}, '{make_csv_line()}') AS line",
    )
    restore_csv_files(lines, f"{tmp_path}/landing")
    result = scoring.score_csv_folder(
        spark, f"{tmp_path}/landing", serving, f"{tmp_path}/out"
    )

    assert (tmp_path / "out/checkpoint/commits/2").exists()
    assert sorted(result.groupBy("file_id", "reason").count().collect()) == [
        ("0", None, 20_000),
        ("1", "file refused for its header", 20_000),
    ]


def test_report_merge_is_idempotent_and_order_independent(spark, hostile_dir, tmp_path):
    first_batch, second_batch = split_into_ranges(
        load_table(spark, hostile_dir, "outcome_reports"), "report_id", 2
    )
    store_message_labels(
        load_table(spark, hostile_dir, "topic_messages"), str(tmp_path)
    )
    for batch_df in (second_batch, first_batch, second_batch, first_batch):
        labels = merge_reports(batch_df, str(tmp_path))

    assert_matches_sql(
        labels.drop("reported_at"), hostile_dir, streams_sql.MERGE_OUTCOME_LABELS
    )


def test_prediction_merge_is_idempotent(spark, tiny_dir, models, tmp_path):
    records = filter_valid(exams(spark, tiny_dir))
    earlier_records = records.where("loaded_at < TIMESTAMP_NTZ '2024-10-01'")
    merge_predictions(
        earlier_records, models["logistic_numeric"], "record_id", str(tmp_path)
    )
    first_result, second_result = (
        merge_predictions(records, models["logistic_full"], "record_id", str(tmp_path))
        for _ in range(2)
    )

    assert_matches_sql(second_result, tiny_dir, scoring_sql.RESCORE_AND_MERGE)
    assert sorted(second_result.inputFiles()) == sorted(first_result.inputFiles())
