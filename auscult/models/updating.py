"""Incrementally update a logistic model on new labelled records without rereading old ones."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.metrics import log_loss_from_logits
from auscult.models.classifiers import Logistic
from auscult.models.logistic_fits import Design
from auscult.models.model import Model
from auscult.models.newton import unpack
from auscult.operators.relational import collect_aggregates
from auscult.operators.scoring import log_odds

# The current model has the same weight as this many new labelled records.
PRIOR_SAMPLE_SIZE = 5000
# Keeps the step finite for features with near-zero variance in a batch.
_L2_PENALTY = 1.0
_LINE_SEARCH_STEPS = (1.0, 0.5, 0.25, 0.1, 0.01, 0.0)


def update_model(
    model: Model, labelled_df: DataFrame, prior_size: int = PRIOR_SAMPLE_SIZE
) -> Model:
    """Take a Newton step on n valid, labelled records, damped by n / (n + prior_size).

    Small batches adjust the model slightly, large ones nearly refit it, and the influence of
    older batches decays geometrically. A line search in a second pass shortens the step if that
    lowers the loss, so the loss on the batch never increases.
    """
    if not isinstance(model.classifier, Logistic):
        raise ValueError("only a logistic model can be updated")
    n = labelled_df.count()
    if not n:
        return model
    params = np.array([model.classifier.intercept, *model.classifier.weights])
    [sums] = Design(labelled_df, model.layout.slots(), F.lit(0)).sums([([0], params)])
    _, gradient, hessian = unpack(sums, len(params))
    step = (
        -np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(params)), gradient)
        * n
        / (n + prior_size)
    )

    def apply_step(fraction: float) -> Model:
        intercept, *weights = (params + fraction * step).tolist()
        return replace(model, classifier=Logistic(weights, intercept))

    logits_df = labelled_df.withColumns(
        {"old": log_odds(model), "new": log_odds(apply_step(1.0))}
    )
    old_logit = F.col("old")
    delta = F.col("new") - F.col("old")
    losses = collect_aggregates(
        logits_df,
        {
            f: F.sum(log_loss_from_logits(old_logit + f * delta))
            for f in _LINE_SEARCH_STEPS
        },
    )
    return apply_step(min(losses, key=losses.get))
