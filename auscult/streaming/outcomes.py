"""Stream-stream join of predictions with subsequent diagnosis reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.metrics import is_correct, prediction
from auscult.models.store import load_model
from auscult.operators.joins import find_frequent_keys, join_salted
from auscult.operators.relational import deduplicate_within_batches
from auscult.operators.scoring import score_valid_messages
from auscult.sources.filesystem import VersionedDocument
from auscult.sources.topics import Topic
from auscult.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_to_table,
)

_VALID_MESSAGE_FILTER = "exam_id IS NOT NULL AND sent_at IS NOT NULL"
_VALID_REPORT_FILTER = (
    "exam_id IS NOT NULL AND reported_at IS NOT NULL AND label IN (0, 1)"
)


def match_outcomes(
    spark: SparkSession,
    topic: Topic,
    reports_topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    within_days: int = 30,
    max_lateness: str | None = None,
    salts: tuple[int, int] = (4, 2),
    backfill: bool = False,
) -> DataFrame:
    """Join predictions to reports made up to ``within_days`` after sending; append to ``matches``.

    By default either side may arrive first and arbitrarily late, so state retains a few values for
    every row. ``max_lateness``, such as "90 days", sets a watermark: only recent rows are retained,
    and rows arriving later than that go unmatched. Choose this before the first run.

    Any exam ID may become a hot key in either topic, so messages and reports are salted by the
    factors in ``salts``, each of which multiplies the other side's state. The first run fixes them.
    A ``backfill`` starts from fully populated topics, so it detects the skewed exam IDs and salts
    only those. Rows that arrive later still match, but no additional exam IDs are salted.
    """
    model = load_model(spark, model_folder)
    scored_df = score_valid_messages(
        topic.subscribe(spark).where(_VALID_MESSAGE_FILTER), model
    )
    predictions = scored_df.select("exam_id", "message_id", "sent_at", "probability")
    reports = deduplicate_within_batches(
        reports_topic.subscribe(spark)
        .where(_VALID_REPORT_FILTER)
        .select("exam_id", "report_id", "reported_at", "label")
    )
    in_range = _within_day_range("reported_at", "sent_at", 0, within_days)
    dedup_keys = ["report_id"]
    if max_lateness:
        predictions = _with_watermark(predictions, "sent", max_lateness)
        reports = _with_watermark(reports, "reported", max_lateness)
        # This event-time range lets Spark evict state. The extra days allow for DST changes.
        in_range &= _within_day_range("reported", "sent", -1, within_days + 1)
        dedup_keys.append("reported")

    salt_document = VersionedDocument(spark, output, "salts")
    if not salt_document.edition():
        skewed_exam_ids = (
            _find_skewed_exam_ids(spark, topic, reports_topic) if backfill else None
        )
        salt_document.write({"salts": salts, "exams": skewed_exam_ids})
    salting = salt_document.read()
    is_skewed = (
        None
        if salting.get("exams") is None
        else F.col("exam_id").isin(salting["exams"])
    )
    reports = reports.dropDuplicates(dedup_keys)
    matches = (
        join_salted(predictions, reports, ["exam_id"], salting["salts"], is_skewed)
        .where(in_range)
        .select("message_id", "report_id", "exam_id", "label", "probability")
        .withColumn("prediction", prediction())
        .withColumn("correct", is_correct())
    )
    return append_to_table(matches, output, "matches", options)


def _find_skewed_exam_ids(spark: SparkSession, *topics: Topic) -> list[int]:
    ids_per_topic = (
        find_frequent_keys(topic.read(spark), "exam_id") for topic in topics
    )
    return sorted(set().union(*ids_per_topic))


def _within_day_range(
    end_col: str, start_col: str, min_days: int, max_days: int
) -> Column:
    bounds = (
        F.col(start_col) + F.make_dt_interval(F.lit(days))
        for days in (min_days, max_days)
    )
    return F.col(end_col).between(*bounds)


def _with_watermark(df: DataFrame, time_col: str, max_lateness: str) -> DataFrame:
    """Watermark on ``time_col``, a copy of ``<time_col>_at`` cast to the required TIMESTAMP_LTZ."""
    event_time_df = df.withColumn(
        time_col, F.col(f"{time_col}_at").cast("timestamp_ltz")
    )
    return event_time_df.withWatermark(time_col, max_lateness)
