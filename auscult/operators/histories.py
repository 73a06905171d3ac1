"""Compare successive scores for the same exam or patient.

Scores are aggregated map-side first, so a hot key, such as the placeholder ID for unidentified
patients, does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import message_timestamp
from auscult.functions.metrics import is_predicted_positive, prediction


def find_reversed_predictions(scored_df: DataFrame) -> DataFrame:
    """Find exams whose first and last scored messages, by send time, have different predictions.

    A clinic that acted on the first prediction needs to be notified of the change.
    """
    message = F.struct(message_timestamp().alias("sent"), "message_id", "probability")
    return (
        scored_df.where(F.isnotnull("exam_id"))
        .groupBy("exam_id")
        .agg(F.min(message).alias("first"), F.max(message).alias("last"))
        .where(
            is_predicted_positive("first.probability")
            != is_predicted_positive("last.probability")
        )
        .selectExpr(
            "exam_id",
            "first.message_id AS first_message_id",
            "first.probability AS first_probability",
            "last.message_id AS last_message_id",
            "last.probability AS last_probability",
        )
    )


def compute_visit_transitions(
    scored_df: DataFrame, unidentified: Sequence[int] = ()
) -> DataFrame:
    """Summarize prediction transitions between consecutive visits.

    Reports each transition's count, mean gap in days and mean change in probability. A visit is a
    day on which a patient was examined, represented by that day's last exam. IDs in
    ``unidentified`` are shared by different patients, so their visits are reported separately.
    """
    visits_df = (
        scored_df.where(F.isnotnull("patient_id") & F.isnotnull("examined_at"))
        .groupBy("patient_id", F.col("examined_at").cast("date").alias("day"))
        .agg(
            F.max_by("probability", F.struct("examined_at", "record_id")).alias(
                "probability"
            )
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    return (
        visits_df.select(
            (~F.col("patient_id").isin(*unidentified)).alias("identified"),
            "probability",
            F.lag("probability").over(patient_window).alias("previous"),
            F.datediff("day", F.lag("day").over(patient_window)).alias("days"),
        )
        .where(F.isnotnull("previous"))
        .groupBy(
            "identified",
            prediction("previous").alias("previous_prediction"),
            prediction().alias("prediction"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("days").alias("mean_days"),
            F.avg(F.col("probability") - F.col("previous")).alias("mean_change"),
        )
    )
