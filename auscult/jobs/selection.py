"""Model selection and hyperparameter tuning jobs that save the best model for serving.

Inputs are valid records with a label of 0 or 1 and a unique key that determines their split.
Each job writes the metrics used for selection to the ``output`` table.
"""

import math
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.metrics import CONFUSION_CELLS
from auscult.jobs.scoring import evaluate_models
from auscult.models.model import Model
from auscult.models.store import load_model, save_and_reload, save_model
from auscult.models.training import (
    MODEL_SPECS,
    ForestSettings,
    MissingLabel,
    Recipe,
    fit_model,
    training_partitions,
)
from auscult.models.validation import cross_validate, scaled_model
from auscult.operators.confusion import confusion_counts
from auscult.operators.features import fit_layout
from auscult.operators.relational import create_small_df
from auscult.operators.scoring import score
from auscult.operators.splitting import TRAIN_PERCENT, with_bucket
from auscult.schema import ALL_FEATURES, FeatureSet
from auscult.sources.stored import replace_table
from auscult.sources.workspace import materialize, scratch_scope

COMPARISON_SCHEMA = """model_name STRING, n_train BIGINT, n_test BIGINT, tp BIGINT, fp BIGINT,
    tn BIGINT, fn BIGINT, accuracy DOUBLE, auc DOUBLE, chosen BOOLEAN"""
FOREST_TUNING_SCHEMA = """trees INT, max_depth INT, n_train BIGINT, n_validation BIGINT,
    validation_auc DOUBLE, chosen BOOLEAN, test_auc DOUBLE"""
LOGISTIC_TUNING_SCHEMA = """strength DOUBLE, fold INT, n_test BIGINT, log_loss DOUBLE,
    auc DOUBLE, chosen BOOLEAN"""
CHALLENGE_SCHEMA = (
    "role STRING, n_test BIGINT, accuracy DOUBLE, auc DOUBLE, serving BOOLEAN"
)

# Beyond this many queued tasks per core, additional concurrent fits only consume memory.
_TASKS_PER_CORE = 6


@scratch_scope()
def select_model(
    records: DataFrame,
    key: str,
    model_folder: str,
    output: str,
    recipes: Sequence[Recipe] = tuple(MODEL_SPECS.values()),
) -> DataFrame:
    """Fit each model spec on the same split, write test metrics and save the best by ROC AUC."""
    spark = records.sparkSession
    feature_names = dict.fromkeys(
        name for spec in recipes for name in spec.features.names
    )
    splits, sizes = _materialize_splits(
        records, key, list(feature_names), train=TRAIN_PERCENT, test=100
    )
    models = {
        model.name: model
        for model in _fit_models_in_parallel(
            splits["train"], sizes["train"], recipes, key
        )
    }

    report_df = evaluate_models(splits["test"], list(models.values()))
    results = report_df.select(
        "model_name", "n", *CONFUSION_CELLS, "accuracy", "auc"
    ).collect()
    best = min(results, key=lambda result: (-result.auc, result.model_name))
    serving_model = save_and_reload(spark, models[best.model_name], model_folder)
    counts = confusion_counts(score(splits["test"], serving_model)).first()
    if any(counts[cell] != best[cell] for cell in CONFUSION_CELLS):
        raise RuntimeError(
            f"the model in {model_folder} does not reproduce its test counts"
        )
    rows = [
        (name, sizes["train"], *metrics, name == best.model_name)
        for name, *metrics in results
    ]
    return replace_table(create_small_df(spark, rows, COMPARISON_SCHEMA), output)


@scratch_scope()
def tune_forest(
    records: DataFrame,
    key: str,
    model_folder: str,
    output: str,
    trees: Sequence[int] = (20, 40),
    depths: Sequence[int] = (4, 8),
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Tune tree count and depth on a validation set, then refit, test and save the best model.

    Each combination is fitted independently. Ties are broken by fewer trees, then lower depth.
    """
    splits, sizes = _materialize_splits(
        records, key, features.names, train=50, validation=75, test=100
    )
    grid = {str(params): params for params in product(sorted(trees), sorted(depths))}
    specs = {name: Recipe(name, features, ForestSettings(*grid[name])) for name in grid}
    candidates = _fit_models_in_parallel(
        splits["train"], sizes["train"], list(specs.values()), key
    )
    report_df = evaluate_models(splits["validation"], candidates)
    aucs = dict(report_df.select("model_name", "auc").collect())
    best = max(grid, key=aucs.get)

    train_val_df = splits["train"].union(splits["validation"])
    best_model = fit_model(train_val_df, replace(specs[best], name="forest"), [key])
    save_model(records.sparkSession, best_model, model_folder)
    test_aucs = {best: evaluate_models(splits["test"], [best_model]).first().auc}
    rows = [
        (
            *params,
            sizes["train"],
            sizes["validation"],
            aucs[name],
            name == best,
            test_aucs.get(name),
        )
        for name, params in grid.items()
    ]
    return replace_table(
        create_small_df(records.sparkSession, rows, FOREST_TUNING_SCHEMA), output
    )


@scratch_scope()
def tune_logistic(
    records: DataFrame,
    key: str,
    model_folder: str,
    output: str,
    strengths: Sequence[float] = (0.001, 0.01, 0.1),
    folds: int = 4,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Tune the L2 strength by cross-validation and save the best model, refitted on all records.

    Selects the lowest mean log loss across folds. Ties are broken by the larger strength.
    """
    fold_metrics_df, refits = cross_validate(records, key, strengths, folds, features)
    results = fold_metrics_df.collect()
    losses = Counter()
    for result in sorted(results, key=lambda result: result.fold):
        losses[result.strength] += result.log_loss
    best = min(sorted(losses, reverse=True), key=losses.get, default=None)
    if best is not None:
        model = scaled_model(
            refits[best], fit_layout(records, features), "logistic_tuned"
        )
        save_model(records.sparkSession, model, model_folder, strength=best)
    rows = [(*result, result.strength == best) for result in results]
    return replace_table(
        create_small_df(records.sparkSession, rows, LOGISTIC_TUNING_SCHEMA), output
    )


@scratch_scope()
def challenge_model(
    records: DataFrame,
    key: str,
    model_folder: str,
    output: str,
    recipe: Recipe = MODEL_SPECS["logistic_full"],
    min_gain: float = 0.001,
) -> DataFrame:
    """Fit a challenger on recent records; promote it if test AUC rises by at least ``min_gain``."""
    spark = records.sparkSession
    incumbent = load_model(spark, model_folder)
    feature_names = dict.fromkeys(
        [*incumbent.layout.features.names, *recipe.features.names]
    )
    splits, _ = _materialize_splits(
        records, key, list(feature_names), train=TRAIN_PERCENT, test=100
    )
    models = {
        "incumbent": incumbent,
        "challenger": fit_model(splits["train"], recipe, [key]),
    }
    report_df = evaluate_models(
        splits["test"], [replace(models[role], name=role) for role in models]
    )
    results = report_df.select("model_name", "n", "accuracy", "auc").collect()
    aucs = {result.model_name: result.auc for result in results}
    serving_role = (
        "challenger"
        if aucs["challenger"] >= aucs["incumbent"] + min_gain
        else "incumbent"
    )
    if serving_role == "challenger":
        save_model(
            spark, models[serving_role], model_folder, test_auc=aucs[serving_role]
        )
    rows = [(*result, result.model_name == serving_role) for result in results]
    return replace_table(create_small_df(spark, rows, CHALLENGE_SCHEMA), output)


def _fit_models_in_parallel(
    train_df: DataFrame, row_count: int, recipes: Sequence[Recipe], key: str
) -> list[Model]:
    """Fit models concurrently to keep the cores busy, since each fit is a series of short jobs.

    Each fit caches its own copy of the training data, so concurrency is capped once the cores are
    saturated.
    """
    spark = train_df.sparkSession
    fit = inheritable_thread_target(spark)(
        lambda spec: fit_model(train_df, spec, [key])
    )
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    max_workers = math.ceil(target_tasks / training_partitions(row_count))
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(fit, recipes))


def _materialize_splits(
    records: DataFrame, key: str, columns: Sequence[str], **bucket_ends: int
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Split records into named bucket ranges and return the splits and their row counts.

    Raises ``MissingLabel`` unless every split contains both labels.
    """
    split_col = F.coalesce(
        *(F.when(F.col("bucket") < end, name) for name, end in bucket_ends.items())
    )
    split_df = with_bucket(records, key).select(
        split_col.alias("split"), key, "label", *columns
    )
    materialized_df = materialize(split_df)
    counts_df = materialized_df.groupBy("split").agg(
        F.count("*"), F.min("label") < F.max("label")
    )
    sizes = {
        name: size
        for name, size, has_both_labels in counts_df.collect()
        if has_both_labels
    }
    if invalid_splits := [name for name in bucket_ends if name not in sizes]:
        raise MissingLabel(
            f"one of the labels is missing from: {', '.join(invalid_splits)}"
        )
    return {
        name: materialized_df.where(F.col("split") == name) for name in bucket_ends
    }, sizes
