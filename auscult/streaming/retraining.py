"""Incrementally retrain a logistic model to handle drift: score each period, then train on it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.metrics import log_loss, prediction
from auscult.functions.validity import is_labelled
from auscult.models.store import load_model, load_model_notes, save_model
from auscult.models.updating import PRIOR_SAMPLE_SIZE, update_model
from auscult.operators.scoring import score, score_valid_messages
from auscult.sources.stored import StoredTable
from auscult.sources.topics import Topic
from auscult.sources.workspace import materialize
from auscult.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
)


def score_and_retrain(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    memory: int = PRIOR_SAMPLE_SIZE,
    period: str = "month",
) -> DataFrame:
    """Append each message's score to ``predictions``, and save the updated model in ``model``.

    The model trains on an arrival ``period`` ("week", "month" or "quarter") when the first message
    of a later period arrives, so results do not depend on micro-batch boundaries. A message that
    arrives after its period has closed is assigned to the current period.

    Training starts from the model in ``model_folder``, which is left unchanged and gives each
    message a baseline ``frozen_probability``. The saved model records its last batch ID, so a
    batch replayed after a restart is not trained on twice.
    """
    baseline = load_model(spark, model_folder)
    folder = f"{output}/model"
    stream = score_valid_messages(topic.subscribe(spark), baseline).select(
        "message_id",
        F.trunc(F.col("received_at").cast("date"), period)
        .cast("string")
        .alias("period"),
        "label",
        F.col("probability").alias("frozen_probability"),
        *baseline.layout.features.names,
    )
    schema = score(stream, baseline).withColumn("batch", F.lit(0)).schema
    table = StoredTable(spark, f"{output}/predictions").declare(
        schema, partition_by=["period"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = load_model_notes(spark, folder)
        if batch_id <= metadata.get("batch", -1):
            return
        model, current_period = (
            (load_model(spark, folder), metadata["period"])
            if metadata
            else (baseline, "")
        )
        exams = materialize(
            batch_df.withColumn("period", F.greatest("period", F.lit(current_period)))
        )
        history = table.read().where(F.col("batch") < batch_id).select(*exams.columns)
        labelled_df = exams.union(history).where(is_labelled())
        scored_dfs = []
        for period_start in sorted(exams.select(F.collect_set("period")).first()[0]):
            if current_period and period_start > current_period:
                model = update_model(
                    model, labelled_df.where(F.col("period") == current_period), memory
                )
            scored_dfs.append(
                score(exams.where(F.col("period") == period_start), model)
            )
            current_period = period_start
        if scored_dfs:
            predictions = reduce(DataFrame.union, scored_dfs)
            table.add(predictions.withColumn("batch", F.lit(batch_id)), batch=batch_id)
            save_model(spark, model, folder, batch=batch_id, period=current_period)

    for_each_batch(stream, process_batch, output, options)
    return table.read()


def evaluate_by_period(predictions: DataFrame) -> DataFrame:
    """Compute out-of-sample accuracy and log loss per period for the updated and frozen models."""
    has_label = is_labelled()
    metrics = [F.count("*").alias("n"), F.count_if(has_label).alias("labelled")]
    for prefix in ("", "frozen_"):
        column = f"{prefix}probability"
        correct = (prediction(column) == F.col("label")).cast("int")
        metrics.append(F.avg(F.when(has_label, correct)).alias(f"{prefix}accuracy"))
        metrics.append(
            F.avg(F.when(has_label, log_loss(column))).alias(f"{prefix}log_loss")
        )
    return predictions.groupBy(F.col("period").cast("date").alias("period")).agg(
        *metrics
    )
