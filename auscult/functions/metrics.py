"""Predictions, loss functions and confusion matrix metrics. The positive class is label 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Maps each metric to its (numerator, denominator) SQL expressions.
RATIO_METRICS = {
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "sensitivity": ("tp", "tp + fn"),
    "specificity": ("tn", "tn + fp"),
    "precision": ("tp", "tp + fp"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def sigmoid(logits: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-logits))


def is_predicted_positive(probability_col: str = "probability") -> Column:
    return F.col(probability_col) > DECISION_THRESHOLD


def prediction(probability_col: str = "probability") -> Column:
    """Return 1.0 if the probability exceeds the decision threshold, otherwise 0.0."""
    return is_predicted_positive(probability_col).cast("double")


def is_correct() -> Column:
    return F.col("prediction") == F.col("label")


def log_loss(probability_col: str) -> Column:
    """Compute per-row log loss, clipping the true-class probability to keep the loss finite."""
    positive_prob = F.col(probability_col)
    true_class_prob = F.when(F.col("label") == 1, positive_prob).otherwise(
        1.0 - positive_prob
    )
    return -F.ln(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))


def log_loss_from_logits(logits: Column) -> Column:
    """Compute per-row log loss from logits. Numerically stable, so no clipping is needed."""
    negative_class_loss = F.log1p(F.exp(-F.abs(logits))) + F.greatest(
        logits, F.lit(0.0)
    )
    return negative_class_loss - F.col("label") * logits


def confusion_cells(weight: Column | int = 1) -> list[Column]:
    """Return aggregates counting each confusion matrix cell from ``label`` and ``prediction``."""
    counts = []
    for cell, (label, predicted) in CONFUSION_CELLS.items():
        in_cell = F.expr(f"label = {label} AND prediction = {predicted}")
        counts.append(F.coalesce(F.sum(F.when(in_cell, weight)), F.lit(0)).alias(cell))
    return counts


def metric_denominator(name: str) -> Column:
    """Return the denominator (sample size) of a metric in ``RATIO_METRICS``."""
    return F.expr(RATIO_METRICS[name][1])


def ratio_metric(name: str) -> Column:
    """Compute a ``RATIO_METRICS`` metric from confusion counts; null if the denominator is 0."""
    return F.try_divide(F.expr(RATIO_METRICS[name][0]), metric_denominator(name))
