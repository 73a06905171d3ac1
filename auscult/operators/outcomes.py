"""Join exams to their follow-up diagnosis reports.

Messages and reports are each deduplicated to one row per exam before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import message_timestamp
from auscult.functions.validity import is_labelled
from auscult.operators.messages import decode_messages
from auscult.operators.records import filter_valid
from auscult.schema import FEATURES


def report_sort_key() -> Column:
    """Return a sort key that orders reports by report time (nulls first), then by report ID."""
    return F.struct("reported_at", "report_id", "label")


def get_latest_message_labels(messages: DataFrame) -> DataFrame:
    """Return each exam's latest usable ``label``, even if the message is otherwise invalid."""
    labelled = decode_messages(messages).where(is_labelled())
    return _get_latest_messages(labelled, ["label"], F.col("message_id"))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report for each exam as a ``report`` struct."""
    valid_reports = reports.where(F.isnotnull("exam_id") & is_labelled())
    return valid_reports.groupBy("exam_id").agg(
        F.max(report_sort_key()).alias("report")
    )


def get_confirmed_exams(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each exam's diagnosis to the features of its most recently sent valid message."""
    exams = _get_latest_messages(
        filter_valid(decode_messages(messages)), FEATURES, _message_sort_key()
    )
    return exams.join(_get_diagnosis_labels(reports), "exam_id")


def follow_up_rates(
    scored: DataFrame, reports: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the follow-up rate and disease rate for each group and prediction.

    If predicted-positive exams are followed up more often than the others, metrics based on
    diagnoses overstate sensitivity. Each exam uses its most recently sent scored message.
    """
    keys = [*by, "prediction"]
    return (
        _get_latest_messages(scored, keys, _message_sort_key())
        .join(_get_diagnosis_labels(reports), "exam_id", "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("exams"),
            F.count("label").alias("diagnosed"),
            (F.count("label") / F.count("*")).alias("follow_up_rate"),
            F.avg("label").alias("disease_rate"),
        )
    )


def _message_sort_key() -> Column:
    """Order messages by send time, then ID, because corrections can arrive out of order."""
    return F.struct(message_timestamp(), "message_id")


def _get_latest_messages(
    messages: DataFrame, columns: Sequence[str], sort_key: Column
) -> DataFrame:
    latest = F.max_by(F.struct(*columns), sort_key).alias("last")
    by_exam = messages.where(F.isnotnull("exam_id")).groupBy("exam_id")
    return by_exam.agg(latest).select("exam_id", "last.*")


def _get_diagnosis_labels(reports: DataFrame) -> DataFrame:
    return get_latest_reports(reports).select("exam_id", "report.label")
