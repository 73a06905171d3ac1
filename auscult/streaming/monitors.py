"""Running metrics for monitoring feed health and model performance.

All are streaming aggregations without a watermark, so late messages are always counted. State
holds one row per result row, and each task partially aggregates its messages before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.columns import explode_rows, message_timestamp
from auscult.functions.metrics import is_correct, is_predicted_positive, prediction
from auscult.functions.validity import is_labelled, is_valid
from auscult.models.store import load_model
from auscult.operators.confusion import confusion_matrix
from auscult.operators.messages import decode_messages
from auscult.operators.records import filter_valid
from auscult.operators.relational import create_small_df
from auscult.operators.scoring import score_with_models, score_valid_messages
from auscult.sources.stored import StoredTable
from auscult.sources.topics import Topic
from auscult.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
    upsert_into_table,
)

LATENESS_THRESHOLD_SECONDS = 3600

_CONFUSION_MATRIX_SCHEMA = "label BIGINT, prediction DOUBLE, n BIGINT, share DOUBLE"


def track_confusion(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``confusion`` table: the running count and share per label and prediction."""
    scored_df = score_valid_messages(
        topic.subscribe(spark), load_model(spark, model_folder)
    )
    table = StoredTable(spark, f"{output}/confusion").declare(_CONFUSION_MATRIX_SCHEMA)

    def write_matrix(matrix_df: DataFrame, batch_id: int) -> None:
        cells = matrix_df.collect()
        total = sum(cell.n for cell in cells)
        shares = create_small_df(
            spark, [(*cell, cell.n / total) for cell in cells], _CONFUSION_MATRIX_SCHEMA
        )
        table.replace(shares, batch=batch_id)

    counts = confusion_matrix(scored_df.where(is_labelled()))
    for_each_batch(counts, write_matrix, output, options.for_few_keys(), "complete")
    return table.read()


def track_daily_risk(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``daily_risk`` table: scored and flagged exams per clinic and date sent."""
    scored_df = score_valid_messages(
        topic.subscribe(spark), load_model(spark, model_folder)
    )
    agg_df = scored_df.groupBy(
        "clinic_id", message_timestamp().cast("date").alias("day")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(is_predicted_positive()).alias("flagged"),
        F.avg("probability").alias("mean_probability"),
    )
    return upsert_into_table(
        agg_df, ["day", "clinic_id"], output, "daily_risk", options
    )


def track_feed_health(
    spark: SparkSession,
    topic: Topic,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``feed_health`` table: bad and late messages per clinic and date received."""
    # Casting the interval to a number yields its length in seconds.
    delay = (
        (F.col("received_at") - F.col("sent_at")).cast("decimal(19, 6)").cast("double")
    )
    well_formed_count = F.count_if(~F.col("malformed"))
    agg_df = (
        decode_messages(topic.subscribe(spark))
        .groupBy("clinic_id", F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if("malformed").alias("n_malformed"),
            (well_formed_count - F.count_if(is_valid())).alias("n_invalid"),
            F.count_if(delay > LATENESS_THRESHOLD_SECONDS).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return upsert_into_table(
        agg_df, ["day", "clinic_id"], output, "feed_health", options
    )


def track_shadow_models(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    shadow_folders: Sequence[str],
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``tallies`` table: per-model metrics and disagreements with the serving model.

    Each message is decoded once and scored by all models in the same task.
    """
    models = [load_model(spark, folder) for folder in (model_folder, *shadow_folders)]
    scored_df, columns = score_with_models(
        filter_valid(decode_messages(topic.subscribe(spark))), models
    )
    model_predictions = explode_rows(
        {"model_name": name, "prediction": prediction(column)}
        for name, column in columns.items()
    )
    served_pred = prediction(columns[models[0].name])
    labelled_count = F.count_if(is_labelled())
    agg_df = (
        scored_df.select("label", served_pred.alias("served"), model_predictions)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("prediction") == 1).alias("flagged"),
            F.count_if(F.col("prediction") != F.col("served")).alias("disagreements"),
            labelled_count.alias("labelled"),
            F.try_divide(F.count_if(is_correct()), labelled_count).alias("accuracy"),
        )
    )
    return upsert_into_table(
        agg_df, ["model_name"], output, "tallies", options.for_few_keys()
    )
