"""Model explainability: feature contributions, partial dependence and permutation importance."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import name_at_index
from auscult.functions.metrics import DECISION_THRESHOLD, sigmoid
from auscult.models.model import Model
from auscult.operators.relational import create_small_df, collect_aggregates
from auscult.operators.scoring import log_odds, score
from auscult.operators.splitting import SEED, lot


def top_feature_contributions(
    df: DataFrame, model: Model, key: str, top_n: int = 3
) -> DataFrame:
    """Return the top risk-increasing features of each valid record predicted positive.

    Requires a logistic model. A feature's ``contribution`` is its effect on the log-odds relative
    to the mean record.
    """
    terms = dict(sorted(_terms(model).items()))
    # Clamping keeps the mean of a constant term exact, so that its contribution is exactly zero.
    clamped_means = {
        name: F.least(F.greatest(F.avg(term), F.min(term)), F.max(term))
        for name, term in terms.items()
    }
    means = collect_aggregates(df, clamped_means)
    candidates = (
        F.struct(
            (F.lit(means[name]) - term).alias("negated"), F.lit(index).alias("place")
        )
        for index, (name, term) in enumerate(terms.items())
    )
    top_features = F.slice(F.sort_array(F.array(*candidates)), 1, top_n)
    return (
        score(df, model)
        .where("prediction = 1")
        .select(key, F.posexplode(top_features).alias("position", "reason"))
        .select(
            key,
            (F.col("position") + 1).alias("reason_rank"),
            name_at_index(terms, "reason.place").alias("feature"),
            (0.0 - F.col("reason.negated")).alias("contribution"),
        )
    )


def compute_partial_dependence(
    df: DataFrame, model: Model, steps: int = 4
) -> DataFrame:
    """Compute a logistic model's mean probability on valid records with a feature set to ``value``.

    Categorical features take every category. Numeric features span their fitted range in ``steps``
    equal steps. The grid of values depends only on the model, so it is always small.
    """
    weights, grid = _get_weights_by_feature(model), []
    for index, name in enumerate(weights):
        if name in model.layout.widths:
            points = enumerate([*weights[name], 0.0])
        else:
            (lo, hi), [weight] = model.layout.ranges[name], weights[name]
            fractions = [step / steps for step in range(steps + 1)]
            points = (
                (lo + fraction * (hi - lo), fraction * weight) for fraction in fractions
            )
        grid += [(index, float(value), term) for value, term in points]
    grid_df = create_small_df(
        df.sparkSession, grid, "place INT, value DOUBLE, new_term DOUBLE"
    )
    exploded_terms = F.posexplode(F.array(*_terms(model).values())).alias(
        "place", "own_term"
    )
    return (
        df.withColumn("log_odds", log_odds(model))
        .select("log_odds", exploded_terms)
        .join(F.broadcast(grid_df), "place")
        .groupBy("place", "value")
        .agg(
            F.avg(sigmoid(F.expr("log_odds - own_term + new_term"))).alias(
                "mean_probability"
            )
        )
        .select(
            name_at_index(weights, "place").alias("feature"),
            "value",
            "mean_probability",
        )
    )


def compute_permutation_importance(
    df: DataFrame, model: Model, key: str, seed: int = SEED
) -> DataFrame:
    """Compute accuracy on valid, labelled records before and after permuting each feature.

    A single shuffle on a hash of the unique ``key`` randomizes the row order. Each feature is then
    permuted by rotating its values one row within each batch, so all features share that shuffle.
    """
    names = model.layout.features.names
    scorer = model.scorer()

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in names}
            variants = [
                columns,
                *(columns | {name: np.roll(columns[name], 1)} for name in names),
            ]
            baseline_correct, *permuted_correct = (
                np.sum(
                    (scorer(variant) > DECISION_THRESHOLD) == batch["label"].to_numpy()
                )
                for variant in variants
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature": name,
                        "n": len(batch),
                        "base": baseline_correct,
                        "shuffled": correct,
                    }
                    for name, correct in zip(names, permuted_correct)
                ]
            )

    return (
        df.select("label", *names, lot([key], seed).alias("lot"))
        .repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(
            count_correct, "feature STRING, n BIGINT, base BIGINT, shuffled BIGINT"
        )
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("base") / F.sum("n")).alias("base_accuracy"),
            (F.sum("shuffled") / F.sum("n")).alias("shuffled_accuracy"),
        )
        .withColumn("importance", F.col("base_accuracy") - F.col("shuffled_accuracy"))
    )


def _get_weights_by_feature(model: Model) -> dict[str, list[float]]:
    """Group a logistic model's weights by feature: one if numeric, else one per one-hot slot."""
    weights = defaultdict(list)
    for name, weight in zip(
        model.layout.slot_fields, model.classifier.weights, strict=True
    ):
        weights[name].append(weight)
    return weights


def _terms(model: Model) -> dict[str, Column]:
    """Return each feature's additive term in a logistic model's log-odds."""
    weights = _get_weights_by_feature(model)
    return {
        name: model.layout.only(name).weighted_sum(weights[name]) for name in weights
    }
