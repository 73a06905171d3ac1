"""Score batch or streaming records with fitted models, without a shuffle.

A logistic model is a column expression and runs in generated code. Forests and perceptrons
would generate methods too large for the JVM to compile well, so they run as Arrow UDFs.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from auscult.functions.columns import explode_rows
from auscult.functions.metrics import is_predicted_positive, prediction, sigmoid
from auscult.functions.validity import rejection_reason
from auscult.models.classifiers import Logistic
from auscult.models.model import Model
from auscult.operators.messages import decode_messages
from auscult.operators.missing import impute_missing
from auscult.operators.records import (
    null_unless_rejected,
    validate_records,
    filter_valid,
    with_status,
)
from auscult.schema import FeatureSet

_RAW_SCORE_COLUMNS = ["raw_0", "raw_1", "probability"]


def log_odds(model: Model) -> Column:
    """Return the log-odds expression for a logistic model."""
    return (
        model.layout.weighted_sum(model.classifier.weights) + model.classifier.intercept
    )


def probability(model: Model) -> Column:
    """Return the predicted probability of label 1 for a valid record."""
    if isinstance(model.classifier, Logistic):
        return sigmoid(log_odds(model))
    feature_names = model.layout.features.names
    scorer = model.scorer()

    @F.arrow_udf(DoubleType())
    def model_probability(*columns: pa.Array) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.array(scorer(dict(zip(feature_names, arrays))))

    return model_probability(*feature_names)


def raw_scores(model: Model) -> Column:
    """Return a struct of ``raw_0``, ``raw_1`` and ``probability`` for a valid record.

    Raw predictions follow MLlib: log-odds, summed leaf class probabilities or output layer logits.
    """
    if isinstance(model.classifier, Logistic):
        scores = -log_odds(model), log_odds(model), probability(model)
        return F.struct(*map(Column.alias, scores, _RAW_SCORE_COLUMNS))
    feature_names = model.layout.features.names
    scorer = model.raw_scorer()

    @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in _RAW_SCORE_COLUMNS))
    def model_scores(*columns: pa.Array) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.StructArray.from_arrays(
            scorer(dict(zip(feature_names, arrays))), _RAW_SCORE_COLUMNS
        )

    return model_scores(*feature_names)


def score(records: DataFrame, model: Model, *, raw: bool = False) -> DataFrame:
    """Add ``probability`` and ``prediction`` to valid records, plus raw scores if ``raw`` is set."""
    if not raw:
        return _with_scores(records, probability(model))
    scored = records.withColumn("scores", raw_scores(model))
    scored = scored.withColumns(
        {name: F.col("scores")[name] for name in _RAW_SCORE_COLUMNS}
    )
    return scored.drop("scores").withColumn("prediction", prediction())


def raw_scores_by_model(records: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute all scores in one pass, returning one row per valid record and ``model_name``."""
    model_rows = explode_rows(
        {"model_name": model.name, "scores": raw_scores(model)} for model in models
    )
    scored = records.select("*", model_rows).select("*", "scores.*").drop("scores")
    return scored.withColumn("prediction", prediction())


def score_validated(validated: DataFrame, model: Model) -> DataFrame:
    """Score accepted records and keep rejected records with null scores."""
    return _with_scores(validated, F.when(F.isnull("reason"), probability(model)))


def validate_and_score(
    records: DataFrame, model: Model, features: FeatureSet | None = None
) -> DataFrame:
    """Add a score or rejection reason to each record. ``features`` defaults to the model's."""
    return score_validated(
        validate_records(records, features or model.layout.features), model
    )


def score_valid_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Decode and score messages, dropping those that are invalid for the model."""
    return score(filter_valid(decode_messages(messages), model.layout.features), model)


def score_messages(
    messages: DataFrame, model: Model, features: FeatureSet | None = None
) -> DataFrame:
    """Return each message's envelope with its score, or its raw value and rejection reason.

    ``features`` specifies the required features and defaults to the model's.
    """
    validation_error = rejection_reason(features or model.layout.features)
    reason = F.when(F.col("malformed"), "value is not a JSON object").otherwise(
        validation_error
    )
    return score_validated(
        with_status(decode_messages(messages), reason), model
    ).select(
        *(name for name in messages.columns if name != "value"),
        F.lit(model.name).alias("model_name"),
        "label",
        "probability",
        "prediction",
        "malformed",
        null_unless_rejected("value").alias("value"),
        "reason",
        "status",
    )


def score_with_imputation(
    messages: DataFrame, model: Model, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Score well-formed but invalid messages, imputing missing features from ``fill_values``.

    ``n_missing`` counts the imputed features and so indicates how reliable the score is.
    """
    features = model.layout.features
    needs_imputation = ~F.col("malformed") & F.isnotnull(rejection_reason(features))
    imputed = impute_missing(
        decode_messages(messages).where(needs_imputation), fill_values, features
    )
    return score(filter_valid(imputed, features), model)


def score_with_models(
    records: DataFrame, models: Sequence[Model]
) -> tuple[DataFrame, Mapping[str, str]]:
    """Add one probability column per model in a single pass.

    Return the scored DataFrame and a mapping from model name to column name.
    """
    columns = {model.name: f"probability_{index}" for index, model in enumerate(models)}
    if len(columns) < len(models):
        raise ValueError("models that are scored together need different names")
    scored = records.withColumns(
        {columns[model.name]: probability(model) for model in models}
    )
    return scored, columns


def score_ensemble(records: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score valid records with the models' mean probability, adding vote count and score range."""
    scored, columns = score_with_models(records, models)
    score_columns = list(columns.values())
    agreement_stats = {
        "votes": reduce(
            operator.add,
            (is_predicted_positive(name).cast("int") for name in score_columns),
        ),
        "lowest": F.array_min(F.array(*score_columns)),
        "highest": F.array_max(F.array(*score_columns)),
    }
    mean = reduce(operator.add, map(F.col, score_columns)) / len(score_columns)
    return _with_scores(scored, mean).withColumns(agreement_stats).drop(*score_columns)


def _with_scores(records: DataFrame, probability_expr: Column) -> DataFrame:
    return records.withColumn("probability", probability_expr).withColumn(
        "prediction", prediction()
    )
