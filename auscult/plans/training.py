"""Queries that train, compare and analyze models. Results are empty if either class is missing."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from auscult.jobs.forms import train_on_forms
from auscult.jobs.loading import CSV_MESSAGE_SCHEMA
from auscult.jobs.migration import migrate_model
from auscult.jobs.portable import train_portable
from auscult.jobs.selection import (
    CHALLENGE_SCHEMA,
    COMPARISON_SCHEMA,
    FOREST_TUNING_SCHEMA,
    challenge_model,
    select_model,
    tune_forest,
    tune_logistic,
)
from auscult.jobs.training import train_and_serve, train_from_csv
from auscult.models.training import (
    IMPORTANCE_SCHEMA,
    MODEL_SPECS,
    MissingLabel,
    fit_mllib_model,
    compute_impurity_importance,
)
from auscult.models.validation import (
    backtest_by_quarter,
    learning_curve_points,
    odds_ratios,
    odds_ratios_per_group,
)
from auscult.operators.records import accepted, trainable, with_label
from auscult.operators.relational import create_small_df
from auscult.plans.inputs import (
    restore_csv_folder,
    load_diagnosed_exams,
    exams,
    model_folder,
    with_archive_ids,
)
from auscult.schema import ALL_FEATURES, NUMERIC_FEATURES
from auscult.sources.catalog import load_table
from auscult.sources.topics import FolderTopic
from auscult.sources.workspace import create_scratch_folder

_SCORED_LINE_SCHEMA = """file_id BIGINT, line_no BIGINT, label BIGINT, split STRING,
    probability DOUBLE, prediction DOUBLE"""
_SCORED_RECORD_SCHEMA = """model_name STRING, record_id BIGINT, label BIGINT,
    probability DOUBLE, prediction DOUBLE"""
_SCORED_FORM_SCHEMA = (
    "form_id BIGINT, split STRING, label BIGINT, probability DOUBLE, prediction DOUBLE"
)
_MLLIB_COMPARISON_SCHEMA = """record_id BIGINT, label BIGINT, probability DOUBLE, prediction DOUBLE,
    mllib_probability DOUBLE, mllib_prediction DOUBLE"""


def train_numeric_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on the training files' five numeric features, and score them."""
    return _train(spark, data_dir, "logistic_numeric")


def train_full_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on all 13 features of the training files, and score them."""
    return _train(spark, data_dir, "logistic_full")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on all 13 features of the training files, and score them."""
    return _train(spark, data_dir, "forest")


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multilayer perceptron on all 13 features of the training files, and score them."""
    return _train(spark, data_dir, "perceptron")


def train_portable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all four model types in Spark ML format, then score the test set with them."""
    records_df = exams(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)

    def train_and_score(model_name: str) -> DataFrame:
        dirs = f"{scratch_dir}/{model_name}/model", f"{scratch_dir}/{model_name}"
        return train_portable(
            records_df, "record_id", MODEL_SPECS[model_name], *dirs, ALL_FEATURES
        )

    try:
        return reduce(DataFrame.union, map(train_and_score, MODEL_SPECS))
    except MissingLabel:
        return create_small_df(spark, [], _SCORED_RECORD_SCHEMA)


def train_score_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on the raw, manually entered intake forms, and score every form."""
    forms_df = with_label(load_table(spark, data_dir, "intake_forms"))
    scratch_dir = create_scratch_folder(spark)
    try:
        return train_on_forms(forms_df, "form_id", f"{scratch_dir}/model", scratch_dir)
    except MissingLabel:
        return create_small_df(spark, [], _SCORED_FORM_SCHEMA)


def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training files, publish the holdout files and score them as a stream."""
    scratch_dir = create_scratch_folder(spark)
    try:
        predictions_df = train_and_serve(
            spark,
            restore_csv_folder(spark, data_dir, "training_lines"),
            restore_csv_folder(spark, data_dir, "replay_lines"),
            FolderTopic(f"{scratch_dir}/topic", CSV_MESSAGE_SCHEMA),
            f"{scratch_dir}/model",
            scratch_dir,
            MODEL_SPECS["logistic_full"],
        )
    except MissingLabel:
        return create_small_df(spark, [], _SCORED_LINE_SCHEMA).drop("split")
    scored_df = with_archive_ids(accepted(predictions_df))
    return scored_df.select("file_id", "line_no", "label", "probability", "prediction")


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all four model types on the same test split and flag the best one."""
    try:
        return _run_model_selection(spark, data_dir, select_model)
    except MissingLabel:
        return create_small_df(spark, [], COMPARISON_SCHEMA)


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation AUC for two forest sizes and two depths, and the best model's test AUC."""
    try:
        return _run_model_selection(spark, data_dir, tune_forest)
    except MissingLabel:
        return create_small_df(spark, [], FOREST_TUNING_SCHEMA)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank the 13 features by impurity-based importance."""
    try:
        return compute_impurity_importance(
            trainable(exams(spark, data_dir)), identity=["record_id"]
        )
    except MissingLabel:
        return create_small_df(spark, [], IMPORTANCE_SCHEMA)


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report four-fold cross-validation loss and AUC for three L2 strengths, flagging the best."""
    return _run_model_selection(spark, data_dir, tune_logistic)


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's disease odds ratio per standard deviation, over all records."""
    return odds_ratios(trainable(exams(spark, data_dir)))


def clinic_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric feature odds ratios for each clinic with at least ten records per class."""
    records_df = trainable(exams(spark, data_dir), NUMERIC_FEATURES)
    return odds_ratios_per_group(
        records_df, "clinic_id", NUMERIC_FEATURES, min_per_label=10
    )


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quarter's loss and AUC for a model fitted on data available before it began."""
    return backtest_by_quarter(
        trainable(exams(spark, data_dir)), "examined_at", "loaded_at"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logistic model's train and test metrics at 10, 25, 50 and 75% of the records."""
    return learning_curve_points(
        trainable(exams(spark, data_dir)), "record_id", (10, 25, 50, 75)
    )


def migrate_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the full logistic model with plain MLlib, convert it and return both scores."""
    scratch_dir = create_scratch_folder(spark)
    records_df = exams(spark, data_dir)
    mllib_dir = f"{scratch_dir}/mllib"
    try:
        fit_mllib_model(trainable(records_df), MODEL_SPECS["logistic_full"]).save(
            mllib_dir
        )
    except MissingLabel:
        return create_small_df(spark, [], _MLLIB_COMPARISON_SCHEMA)
    return migrate_model(
        records_df,
        "record_id",
        mllib_dir,
        f"{scratch_dir}/model",
        f"{scratch_dir}/scores",
    )


def challenge_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a model refitted on diagnosed live exams should replace the serving model."""
    records_df = load_diagnosed_exams(spark, data_dir)
    serving_dir = model_folder(spark, data_dir)
    try:
        return challenge_model(
            records_df, "exam_id", serving_dir, create_scratch_folder(spark)
        )
    except MissingLabel:
        return create_small_df(spark, [], CHALLENGE_SCHEMA)


def _run_model_selection(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    records_df = trainable(exams(spark, data_dir))
    return job(
        records_df, "record_id", f"{scratch_dir}/model", f"{scratch_dir}/comparison"
    )


def _train(spark: SparkSession, data_dir: str, recipe: str) -> DataFrame:
    csv_dir = restore_csv_folder(spark, data_dir, "training_lines")
    scratch_dir = create_scratch_folder(spark)
    try:
        run = train_from_csv(
            spark, csv_dir, f"{scratch_dir}/model", scratch_dir, MODEL_SPECS[recipe]
        )
    except MissingLabel:
        return create_small_df(spark, [], _SCORED_LINE_SCHEMA)
    return with_archive_ids(run.scored)
