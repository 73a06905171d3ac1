"""Queries that score the exam records with the saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.jobs.scoring import (
    evaluate_models,
    merge_predictions,
    report_models,
    score_table,
)
from auscult.operators.explaining import (
    compute_permutation_importance,
    top_feature_contributions,
    compute_partial_dependence,
)
from auscult.operators.histories import (
    compute_visit_transitions,
    find_reversed_predictions,
)
from auscult.operators.missing import fit_imputation_values
from auscult.operators.ordering import top_n_per_group
from auscult.operators.records import accepted, preview, trainable, filter_valid
from auscult.operators.scoring import (
    raw_scores_by_model,
    score,
    score_ensemble,
    score_with_imputation,
    score_valid_messages,
)
from auscult.plans.inputs import (
    ALL_MODELS,
    load_archived_messages,
    load_diagnosed_exams,
    exams,
    model_folder,
    saved_models,
    load_serving_model,
)
from auscult.schema import UNIDENTIFIED_PATIENT_IDS
from auscult.sources.workspace import create_scratch_folder


def batch_score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records whose five numeric features are finite with the numeric logistic model."""
    return _batch_score(spark, data_dir, "logistic_numeric")


def batch_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the saved random forest."""
    return _batch_score(spark, data_dir, "forest")


def batch_score_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the saved perceptron."""
    return _batch_score(spark, data_dir, "perceptron")


def raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class raw scores, probability and prediction per saved model and valid record."""
    models = saved_models(spark, data_dir, *ALL_MODELS)
    return raw_scores_by_model(filter_valid(exams(spark, data_dir)), models).select(
        "model_name",
        "record_id",
        "label",
        "raw_0",
        "raw_1",
        "probability",
        "prediction",
    )


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first 20 valid records by id with the serving model, for spot checks."""
    preview_df = preview(filter_valid(exams(spark, data_dir)), order_by=["record_id"])
    scored_df = score(preview_df, load_serving_model(spark, data_dir))
    return scored_df.select("record_id", "label", "probability", "prediction")


def top_risk_per_clinic(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return each clinic's highest-risk exams, breaking ties by ascending record id."""
    scored_df = score(
        filter_valid(exams(spark, data_dir)), load_serving_model(spark, data_dir)
    )
    order_by = [F.desc("probability"), "record_id"]
    top_df = top_n_per_group(scored_df, ["clinic_id"], order_by, places, "risk_rank")
    return top_df.select(
        "record_id", "clinic_id", "risk_rank", "patient_id", "probability"
    )


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of the three 13-feature models' scores per valid record."""
    models = saved_models(spark, data_dir, "logistic_full", "forest", "perceptron")
    scored_df = score_ensemble(filter_valid(exams(spark, data_dir)), models)
    return scored_df.select(
        "record_id", "probability", "prediction", "votes", "lowest", "highest"
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged record's top three feature contributions relative to the mean."""
    return top_feature_contributions(
        filter_valid(exams(spark, data_dir)),
        load_serving_model(spark, data_dir),
        "record_id",
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the serving model's predicted risk on each feature."""
    return compute_partial_dependence(
        filter_valid(exams(spark, data_dir)), load_serving_model(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved perceptron's drop in accuracy when each feature is permuted."""
    [model] = saved_models(spark, data_dir, "perceptron")
    return compute_permutation_importance(
        trainable(exams(spark, data_dir)), model, "record_id"
    )


def score_incomplete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisionally score invalid messages, imputing missing values from the exam records."""
    model = load_serving_model(spark, data_dir)
    imputation_values = fit_imputation_values(exams(spark, data_dir))
    scored_df = score_with_imputation(
        load_archived_messages(spark, data_dir), model, imputation_values
    )
    return scored_df.select("message_id", "n_missing", "probability", "prediction")


def corrected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exams whose prediction was reversed by a later correction message."""
    model = load_serving_model(spark, data_dir)
    return find_reversed_predictions(
        score_valid_messages(load_archived_messages(spark, data_dir), model)
    )


def risk_transitions(
    spark: SparkSession,
    data_dir: str,
    unidentified: Sequence[int] = UNIDENTIFIED_PATIENT_IDS,
) -> DataFrame:
    """Aggregate visit-to-visit prediction changes, grouping unidentified patients separately."""
    scored_df = score(
        filter_valid(exams(spark, data_dir)), load_serving_model(spark, data_dir)
    )
    return compute_visit_transitions(scored_df, unidentified)


def rescore_and_merge(
    spark: SparkSession, data_dir: str, changed_on: str = "2024-10-01"
) -> DataFrame:
    """Rescore with the full model and upsert into the numeric model's stored predictions."""
    old_model, new_model = saved_models(
        spark, data_dir, "logistic_numeric", "logistic_full"
    )
    records_df = filter_valid(exams(spark, data_dir))
    table_dir = create_scratch_folder(spark)
    pre_cutover_df = records_df.where(
        F.col("loaded_at") < F.to_timestamp_ntz(F.lit(changed_on))
    )
    merge_predictions(pre_cutover_df, old_model, "record_id", table_dir)
    return merge_predictions(records_df, new_model, "record_id", table_dir)


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, derived metrics and ROC AUC per saved model and train/test split."""
    models = saved_models(spark, data_dir, *ALL_MODELS)
    return report_models(
        trainable(exams(spark, data_dir)),
        models,
        "record_id",
        create_scratch_folder(spark),
    )


def confirmed_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the live exams, using later diagnoses as ground truth."""
    models = saved_models(spark, data_dir, *ALL_MODELS)
    return evaluate_models(load_diagnosed_exams(spark, data_dir), models)


def _batch_score(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    model_dir = model_folder(spark, data_dir, model)
    passthrough_cols = ["record_id", "label"]
    return accepted(
        score_table(
            exams(spark, data_dir),
            model_dir,
            create_scratch_folder(spark),
            passthrough_cols,
        )
    )
