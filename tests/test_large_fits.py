"""Tests that time and memory optimizations for large training sets still match MLlib's models."""

import threading

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MinMaxScaler

from auscult.jobs.selection import tune_forest
from auscult.models.mllib import (
    fit_preparation_pipeline,
    build_preparation_stages,
    prepared_vector,
)
from auscult.models.perceptron import fit_perceptron
from auscult.models.training import (
    PerceptronSettings,
    Recipe,
    fit_mllib_model,
    fit_model,
)
from auscult.operators.features import fit_layout
from auscult.schema import FeatureSet

FEATURES = FeatureSet(("pulse", "depression", "constant"), {"pain": 2})
PERCEPTRON_RECIPE = Recipe(
    "perceptron", FEATURES, PerceptronSettings(hidden=(4, 3), max_iterations=8)
)


def make_synthetic_exams(spark, num_rows):
    """Return a DataFrame of synthetic exam records."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "id",
        "id % 3 AS pain",
        "60 + id * 37 % 131 AS pulse",
        "id * 11 % 59 / 10 - 2 AS depression",
        "4D AS constant",
        "bigint(pulse + 20 * pain + 9 * depression + pmod(xxhash64(id), 90) > 200) AS label",
    )


def spy_on_fit_row_counts(estimator_cls, monkeypatch):
    """Patch ``estimator_cls._fit`` and return a list that records each call's input row count."""
    row_counts, original_fit = [], estimator_cls._fit

    def fit_spy(self, df):
        row_counts.append(df.count())
        return original_fit(self, df)

    monkeypatch.setattr(estimator_cls, "_fit", fit_spy)
    return row_counts


@pytest.mark.parametrize(("size", "iterations"), [(2, 3), (3 * 2048, 5), (7000, 25)])
def test_batched_perceptron_matches_mllib(spark, settings, size, iterations):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "777")
    exams_df = make_synthetic_exams(spark, size)
    vectors_df = fit_preparation_pipeline(
        spark, fit_layout(exams_df, FEATURES)
    ).transform(exams_df)
    estimator = PerceptronSettings(hidden=(4, 3), max_iterations=iterations).estimator(
        5
    )
    batched_model = fit_perceptron(estimator, vectors_df, size)
    mllib_model = estimator.fit(vectors_df)

    assert (
        np.abs(batched_model.weights.toArray() - mllib_model.weights.toArray()).max()
        < 1e-7
    )
    assert batched_model.extractParamMap() == mllib_model.extractParamMap()


def test_training_vectors_exactly_match_saved_pipeline_output(spark):
    exams_df = make_synthetic_exams(spark, 500)
    layout = fit_layout(exams_df, FEATURES)
    reference_pipeline = Pipeline(stages=build_preparation_stages(FEATURES)).fit(
        exams_df
    )
    expected_df = reference_pipeline.transform(exams_df).select("features")
    actual_df = (
        fit_preparation_pipeline(spark, layout).transform(exams_df).select("features")
    )

    assert actual_df.schema == expected_df.schema
    assert actual_df.collect() == expected_df.collect()
    assert exams_df.select(prepared_vector(layout)).collect() == expected_df.collect()


def test_large_portable_perceptron_is_fitted_in_batches(spark, monkeypatch, tmp_path):
    scaler_row_counts = spy_on_fit_row_counts(MinMaxScaler, monkeypatch)
    classifier_row_counts = spy_on_fit_row_counts(
        MultilayerPerceptronClassifier, monkeypatch
    )
    exams_df = make_synthetic_exams(spark, 110_000)
    fit_mllib_model(exams_df, PERCEPTRON_RECIPE, ["id"]).save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")

    assert max(scaler_row_counts + classifier_row_counts) <= 2
    assert loaded_model.stages[-1].getMaxIter() == 8
    monkeypatch.setattr("auscult.models.training._MOST_UNPACKED_ROWS", 110_000)
    mllib_model = fit_mllib_model(exams_df, PERCEPTRON_RECIPE, ["id"]).stages[-1]
    assert (
        np.abs(
            loaded_model.stages[-1].weights.toArray() - mllib_model.weights.toArray()
        ).max()
        < 1e-8
    )


def test_large_perceptron_is_batched_and_independent_of_task_count(
    spark, monkeypatch, settings
):
    classifier_row_counts = spy_on_fit_row_counts(
        MultilayerPerceptronClassifier, monkeypatch
    )
    exams_df = make_synthetic_exams(spark, 110_000)
    model = fit_model(exams_df, PERCEPTRON_RECIPE, ["id"])

    assert max(classifier_row_counts) == 1
    monkeypatch.setattr("auscult.models.perceptron._ROWS_PER_TASK", 100)
    settings(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 3)
    )
    assert fit_model(exams_df.repartition(5), PERCEPTRON_RECIPE, ["id"]) == model


def test_forests_are_fitted_sequentially_when_cores_are_saturated(
    spark, monkeypatch, tmp_path
):
    threads = set()
    original_fit = RandomForestClassifier._fit

    def fit_spy(self, df):
        if threading.current_thread() is not threading.main_thread():
            threads.add(threading.current_thread())
        return original_fit(self, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", fit_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    output_dirs = f"{tmp_path}/model", f"{tmp_path}/out"
    tune_forest(
        make_synthetic_exams(spark, 150_000), "id", *output_dirs, (2, 3), (1,), FEATURES
    )

    assert len(threads) == 1
