"""Maintain the current label for each exam as diagnoses arrive and are revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.operators.outcomes import (
    get_latest_message_labels,
    report_sort_key,
    get_latest_reports,
)
from auscult.sources.stored import StoredTable
from auscult.sources.workspace import materialize, scratch_scope


def store_message_labels(messages: DataFrame, output: str) -> DataFrame:
    """Initialize the label table with the latest message label for each exam."""
    labels_df = get_latest_message_labels(messages).selectExpr(
        "exam_id",
        "label",
        "'message' AS source",
        "CAST(NULL AS BIGINT) AS report_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS reported_at",
        "label AS message_label",
    )
    return (
        StoredTable(messages.sparkSession, output)
        .replace(labels_df, keys=["exam_id"])
        .read()
    )


@scratch_scope()
def merge_reports(reports: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of diagnoses into the label table, rewriting only the affected buckets.

    Reports take precedence over message labels and are ranked by ``report_sort_key``. This is a
    total ordering, so the merge is idempotent and batches may arrive out of order.
    """
    table = StoredTable(reports.sparkSession, output)
    latest_df = materialize(get_latest_reports(reports))
    changes_df = (
        latest_df.join(
            table.read(matching=latest_df.select("exam_id")), "exam_id", "left"
        )
        .where(F.isnull("report_id") | (F.col("report") > report_sort_key()))
        .select("exam_id", "report.*", F.lit("report").alias("source"), "message_label")
    )
    return table.add(changes_df).read()
