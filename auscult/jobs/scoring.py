"""Batch jobs for scoring records, upserting predictions and evaluating saved models."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import name_at_index
from auscult.functions.metrics import CONFUSION_CELLS
from auscult.models.model import Model
from auscult.models.store import load_model
from auscult.operators.ranking import evaluation_report
from auscult.operators.relational import create_small_df
from auscult.operators.scoring import score, score_with_models, validate_and_score
from auscult.operators.splitting import split_by_key
from auscult.sources.stored import StoredTable, replace_table
from auscult.sources.workspace import scratch_scope


def score_table(
    records: DataFrame, model_folder: str, output: str, keep: Sequence[str]
) -> DataFrame:
    """Write each record's ``keep`` columns with its score or rejection reason.

    Scored and rejected records are written to separate partitions in a single pass.
    """
    scored_df = validate_and_score(
        records, load_model(records.sparkSession, model_folder)
    )
    output_cols = [*keep, "probability", "prediction", "reason", "status"]
    return replace_table(
        scored_df.select(*output_cols), output, partition_by=["status"]
    )


def merge_predictions(
    records: DataFrame, model: Model, key: str, output: str
) -> DataFrame:
    """Score valid records and upsert only those that are new or whose prediction changed.

    Returns the stored table with the ``action`` that this model has taken on each row:
    'inserted', 'updated' or 'kept'. The merge is atomic and idempotent.
    """
    fingerprint = model.fingerprint()
    scored_df = score(records, model).select(
        key,
        F.lit("inserted").alias("action"),
        F.lit(model.name).alias("model_name"),
        "probability",
        "prediction",
        F.lit(fingerprint).alias("fingerprint"),
    )
    table = StoredTable(records.sparkSession, output).declare(
        scored_df.schema, keys=[key]
    )
    existing_df = table.read().select(key, F.col("prediction").alias("stored"))
    table.add(
        scored_df.join(existing_df, key, "left")
        .where("stored IS DISTINCT FROM prediction")
        .withColumn(
            "action", F.when(F.isnull("stored"), "inserted").otherwise("updated")
        )
    )
    action = F.when(F.col("fingerprint") == fingerprint, F.col("action")).otherwise(
        "kept"
    )
    return table.read().withColumn("action", action).drop("fingerprint")


def evaluate_models(
    records: DataFrame, models: Sequence[Model], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each model on the same valid, labelled records, scoring them in a single pass."""
    scored_df, score_cols = score_with_models(records, models)
    exploded_scores = F.posexplode(F.array(*score_cols.values())).alias(
        "place", "probability"
    )
    report_df = evaluation_report(
        scored_df.select(*group_cols, "label", exploded_scores), ["place", *group_cols]
    )
    return report_df.select(
        name_at_index(score_cols, "place").alias("model_name"), "*"
    ).drop("place")


@scratch_scope()
def report_models(
    records: DataFrame, models: Sequence[Model], key: str, output: str
) -> DataFrame:
    """Write each model's evaluation metrics for the train and test splits, even if one is empty."""
    report_df = evaluate_models(split_by_key(records, key), models, ["split"])
    model_splits = product((model.name for model in models), ("train", "test"))
    spine_df = create_small_df(
        records.sparkSession, model_splits, "model_name STRING, split STRING"
    )
    full_report_df = spine_df.join(report_df, spine_df.columns, "left").na.fill(
        0, ["n", *CONFUSION_CELLS]
    )
    return replace_table(full_report_df, output)
