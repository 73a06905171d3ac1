"""Queries that split, clean and encode records for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.jobs.preparation import prepare_forms, write_feature_vectors, write_splits
from auscult.models.layout import FeatureLayout
from auscult.operators.categories import build_category_dictionary
from auscult.operators.features import fit_layout, one_hot, scale_numerics
from auscult.operators.missing import (
    drop_incomplete,
    impute_missing,
    fit_imputation_values,
)
from auscult.operators.records import accepted, filter_valid, with_label
from auscult.operators.splitting import split_by_key
from auscult.plans.inputs import exams
from auscult.schema import (
    ALL_FEATURES,
    CATEGORY_MAX_CODES,
    FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_FIELDS,
    FeatureSet,
)
from auscult.sources.catalog import load_table
from auscult.sources.workspace import create_scratch_folder

_IS_TRAIN = "split = 'train'"


def split_by_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to a 75/25 train/test split that is deterministic across runs and clusters."""
    splits_df = write_splits(
        exams(spark, data_dir), "record_id", create_scratch_folder(spark)
    )
    return splits_df.select("record_id", "bucket", "split", "label")


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that are missing any of the 14 fields."""
    fields = [*FEATURES, "label"]
    return drop_incomplete(exams(spark, data_dir), fields).select("record_id", *fields)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the train split's numeric means and categorical modes."""
    records_df = split_by_key(exams(spark, data_dir), "record_id")
    imputed_df = impute_missing(
        records_df, fit_imputation_values(records_df.where(_IS_TRAIN))
    )
    return imputed_df.select("record_id", "split", *ALL_FEATURES.names, "n_missing")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric features of valid records using ranges fitted on the train split."""
    records_df = split_by_key(filter_valid(exams(spark, data_dir)), "record_id")
    layout = fit_layout(records_df.where(_IS_TRAIN), NUMERIC_FEATURES)
    if layout is None:
        records_df = records_df.where("false")
        layout = FeatureLayout.unscaled(NUMERIC_FEATURES)
    return scale_numerics(records_df, layout).select(
        "record_id", "split", *NUMERIC_FIELDS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical features of all records using widths fitted on the train split."""
    records_df = split_by_key(exams(spark, data_dir), "record_id")
    train_df = filter_valid(records_df).where(_IS_TRAIN)
    encoded_cols = [f"{name}_ohe" for name in CATEGORY_MAX_CODES]
    if layout := fit_layout(
        train_df, FeatureSet(codes=CATEGORY_MAX_CODES), observed_widths=True
    ):
        encoded_df = one_hot(records_df, layout)
    else:
        encoded_df = records_df.withColumns(
            dict.fromkeys(encoded_cols, F.lit(None).cast("array<double>"))
        )
    return encoded_df.select("record_id", "split", *encoded_cols)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the train split and return a feature vector per encodable record."""
    return accepted(
        write_feature_vectors(
            exams(spark, data_dir), "record_id", create_scratch_folder(spark)
        )
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and frequency of each category in the intake forms."""
    forms_df = (
        load_table(spark, data_dir, "intake_forms")
        .select("form_id", *CATEGORY_MAX_CODES)
        .distinct()
    )
    return build_category_dictionary(
        forms_df, list(CATEGORY_MAX_CODES)
    ).withColumnRenamed("n", "n_forms")


def prepare_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imputation, category indexing and min-max scaling to the labelled intake forms."""
    forms_df = with_label(load_table(spark, data_dir, "intake_forms"))
    return prepare_forms(forms_df, "form_id", create_scratch_folder(spark))
