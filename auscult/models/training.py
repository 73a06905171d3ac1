"""Model specifications and training with MLlib."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.models.layout import FeatureLayout
from auscult.models.mllib import (
    classifier_from_mllib,
    fit_preparation_pipeline,
    prepared_vector,
)
from auscult.models.model import Model
from auscult.models.perceptron import fit_perceptron
from auscult.operators.features import layout_aggregates, layout_from_stats
from auscult.operators.relational import create_small_df, collect_aggregates
from auscult.operators.splitting import SEED
from auscult.schema import ALL_FEATURES, NUMERIC_FEATURES, FeatureSet

IMPORTANCE_SCHEMA = "feature STRING, importance DOUBLE, importance_rank INT"

# Approximate per-iteration overhead of a task, in row equivalents, and the row limit per task.
_TASK_OVERHEAD_ROWS = 2_000
_MAX_ROWS_PER_TASK = 2_000_000
# Up to this many rows, MLlib's built-in training fits a perceptron within seconds.
_MOST_UNPACKED_ROWS = 100_000


class MissingLabel(ValueError):
    """Raised when a dataset does not contain both label classes."""


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression with an L2 penalty on the standardized weights."""

    strength: float = 0.01
    max_iterations: int = 10

    def estimator(self, num_features: int | None = None) -> Estimator:
        return LogisticRegression(regParam=self.strength, maxIter=self.max_iterations)


@dataclass(frozen=True)
class ForestSettings:
    """A random forest with bootstrap sampling and Gini impurity."""

    trees: int = 20
    max_depth: int = 8
    seed: int = SEED

    def estimator(self, num_features: int) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.max_depth, seed=self.seed
        )


@dataclass(frozen=True)
class PerceptronSettings:
    """A multilayer perceptron whose input size is determined by the feature layout."""

    hidden: tuple[int, ...] = (15, 10)
    max_iterations: int = 100
    seed: int = SEED

    def estimator(self, num_features: int) -> Estimator:
        return MultilayerPerceptronClassifier(
            layers=[num_features, *self.hidden, 2],
            maxIter=self.max_iterations,
            seed=self.seed,
        )


ClassifierSettings = LogisticSettings | ForestSettings | PerceptronSettings


@dataclass(frozen=True)
class Recipe:
    """The name, input features and classifier settings of a model to train."""

    name: str
    features: FeatureSet
    settings: ClassifierSettings


MODEL_SPECS = {
    spec.name: spec
    for spec in (
        Recipe("logistic_numeric", NUMERIC_FEATURES, LogisticSettings()),
        Recipe("logistic_full", ALL_FEATURES, LogisticSettings()),
        Recipe("forest", ALL_FEATURES, ForestSettings()),
        Recipe("perceptron", ALL_FEATURES, PerceptronSettings()),
    )
}


def fit_model(train_df: DataFrame, spec: Recipe, identity: Sequence[str] = ()) -> Model:
    """Fit feature preprocessing and then the classifier on valid records with both labels.

    Forests and perceptrons are sensitive to row order. Rows are therefore partitioned and sorted
    by a hash of the ``identity`` columns (by default, the features and label), so the model does
    not depend on the storage layout or the cluster.
    """
    layout, mllib_model = _fit(train_df, spec, identity)
    return Model(
        spec.name, layout, classifier_from_mllib(train_df.sparkSession, mllib_model)
    )


def fit_mllib_model(
    train_df: DataFrame, spec: Recipe, identity: Sequence[str] = ()
) -> PipelineModel:
    """Fit ``spec`` as a pipeline of built-in MLlib stages, for scoring without this library."""
    size, layout = _count_and_fit_layout(train_df, spec.features)
    feature_pipeline = fit_preparation_pipeline(train_df.sparkSession, layout)
    feature_metadata = feature_pipeline.transform(train_df).schema["features"].metadata
    vector = prepared_vector(layout).alias("features", metadata=feature_metadata)
    features_df = _select_label_and_features(
        _repartition_for_training(train_df, spec, size, identity), vector
    )
    return PipelineModel(
        [*feature_pipeline.stages, _fit_classifier(features_df, size, layout, spec)]
    )


def validate_labels_and_count(train_df: DataFrame) -> int:
    """Return the row count, raising ``MissingLabel`` unless both labels are present."""
    return _count_and_fit_layout(train_df, FeatureSet())[0]


def training_partitions(size: int) -> int:
    """Return the partition count for ``size`` rows, e.g. 5 for 50,000 and 708 for a billion."""
    return math.ceil(
        max(math.sqrt(size / _TASK_OVERHEAD_ROWS), size / _MAX_ROWS_PER_TASK)
    )


def compute_impurity_importance(
    train_df: DataFrame,
    spec: Recipe = MODEL_SPECS["forest"],
    identity: Sequence[str] = (),
) -> DataFrame:
    """Fit a forest and rank its features by their share of the total impurity decrease."""
    layout, forest = _fit(train_df, spec, identity)
    importances = Counter()
    for name, importance in zip(
        layout.slot_fields, forest.featureImportances.toArray().tolist()
    ):
        importances[name] += importance
    ranked = [(*entry, rank) for rank, entry in enumerate(importances.most_common(), 1)]
    return create_small_df(train_df.sparkSession, ranked, IMPORTANCE_SCHEMA)


def _fit(
    train_df: DataFrame, spec: Recipe, identity: Sequence[str]
) -> tuple[FeatureLayout, Transformer]:
    size, layout = _count_and_fit_layout(train_df, spec.features)
    vector = array_to_vector(layout.vector()).alias("features")
    features_df = _select_label_and_features(
        _repartition_for_training(train_df, spec, size, identity), vector
    )
    return layout, _fit_classifier(features_df, size, layout, spec)


def _select_label_and_features(df: DataFrame, vector: Column) -> DataFrame:
    return df.select(
        F.col("label").cast("double").alias("label", metadata=_nominal_metadata(2)),
        vector,
    )


def _fit_classifier(
    features_df: DataFrame, size: int, layout: FeatureLayout, spec: Recipe
) -> Transformer:
    estimator = spec.settings.estimator(len(layout.slot_names))
    if isinstance(spec.settings, PerceptronSettings) and size > _MOST_UNPACKED_ROWS:
        return fit_perceptron(estimator, features_df, size)
    return estimator.fit(features_df)


def _count_and_fit_layout(
    train_df: DataFrame, features: FeatureSet
) -> tuple[int, FeatureLayout]:
    """Count rows, check that both labels are present and compute feature ranges in one pass."""
    counts = {"rows": F.count("*"), "positives": F.count_if(F.col("label") == 1)}
    stats = collect_aggregates(train_df, counts | layout_aggregates(features))
    if not 0 < stats["positives"] < stats["rows"]:
        raise MissingLabel(
            f"{stats['positives']} of {stats['rows']} training records have label 1"
        )
    return stats["rows"], layout_from_stats(stats, features)


def _repartition_for_training(
    df: DataFrame, spec: Recipe, size: int, identity: Sequence[str]
) -> DataFrame:
    """Hash-partition and sort the rows, except for logistic regression, which only sums them."""
    if isinstance(spec.settings, LogisticSettings):
        return df
    hashed_df = df.withColumn(
        "place", F.xxhash64(*(identity or [*spec.features.names, "label"]))
    )
    return hashed_df.repartition(
        training_partitions(size), "place"
    ).sortWithinPartitions("place")


def _nominal_metadata(num_values: int) -> dict:
    """Build metadata declaring a column's cardinality to MLlib, whichever values are present."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}
