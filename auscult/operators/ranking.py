"""Ranking metrics for binary classifiers.

Inputs have a ``label`` of 0 or 1 and a finite score; ``by`` names grouping columns. All but
``approximate_auc`` are exact. Rows are pre-aggregated by distinct score, and ordered operations
run per range slice, which avoids task skew from large groups or heavily repeated scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import sum_columns, cumulative_window
from auscult.functions.metrics import (
    CONFUSION_CELLS,
    RATIO_METRICS,
    is_predicted_positive,
)
from auscult.operators.confusion import with_classification_metrics
from auscult.operators.joins import join_lookup
from auscult.operators.ordering import (
    compute_quantile_boundaries,
    with_running_totals,
    slice_at,
)
from auscult.operators.sketches import quantile_summary
from auscult.sources.workspace import materialize

Z_95 = 1.96

_LABELS = {"positives": 1, "negatives": 0}


def count_labels_by_score(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "score",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score`` and assign a range ``slice``.

    The counts are materialized so that reusing them does not recompute ``scored``.
    """
    label_counts = (
        F.count_if(F.col("label") == label).alias(name)
        for name, label in _LABELS.items()
    )
    counts = scored.groupBy(*by, F.col(score).alias("score")).agg(
        *label_counts, *sum_columns(totals)
    )
    counts = materialize(counts)
    return slice_at(counts, "score", compute_quantile_boundaries(counts, "score"))


def area_under_roc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` for each group.

    Tied pairs count as half, and the AUC is null if only one class is present.
    ``totals`` names additional columns to sum.
    """
    counts = count_labels_by_score(scored, by, score, totals)
    return _auc_from_counts(counts, by, **{name: F.sum(name) for name in totals})


def evaluation_report(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute confusion counts, the five ratio metrics and ROC AUC from per-score counts."""
    predicted_positive = is_predicted_positive("score")
    auc_df = _auc_from_counts(
        count_labels_by_score(scored, by, score),
        by,
        tp=_sum_where(predicted_positive, "positives"),
        fp=_sum_where(predicted_positive, "negatives"),
        tn=_sum_where(~predicted_positive, "negatives"),
        fn=_sum_where(~predicted_positive, "positives"),
    )
    report = with_classification_metrics(auc_df.na.fill(0, list(CONFUSION_CELLS)))
    return report.select(*by, "n", *CONFUSION_CELLS, *RATIO_METRICS, "auc")


def approximate_auc(
    scored: DataFrame, by: Sequence[str], score: str = "score", max_error: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC to within ``max_error`` in one pass, shuffling only quantile sketches.

    Each class's scores are replaced by a quantile summary. Each summary shifts that class's CDF,
    and therefore the AUC, by at most half of ``max_error``, regardless of ties.
    """
    aggregates = []
    for name, label in _LABELS.items():
        has_label = F.col("label") == label
        aggregates.append(_sum_where(has_label, "weight").alias(name))
        aggregates.append(_sum_where(has_label, "n").alias(f"exact_{name}"))
    summary = quantile_summary(scored, [*by, "label"], [score], max_error / 2)
    weights = summary.groupBy(*by, "value").agg(*aggregates)
    pair_counts = _merge_bands(
        weights, by, "value", sum_columns(f"exact_{name}" for name in _LABELS)
    )
    return pair_counts.select(
        *by,
        *(F.col(f"exact_{name}").alias(name) for name in _LABELS),
        _auc_expr().alias("auc"),
    )


def roc_points(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the ROC curve, using each distinct score as an inclusive ``threshold``."""
    return _cumulative_score_counts(scored, by, score).select(
        *by,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("tpr"),
        F.try_divide("fp", "negatives_total").alias("fpr"),
    )


def compute_average_precision(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute ``average_precision``, the mean of the precision at each positive row's score."""
    positives = F.sum("positives")
    n = positives + F.sum("negatives")
    precision_sum = F.expr("sum(positives * (tp / (tp + fp)))")
    return (
        _cumulative_score_counts(scored, by, score)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            (positives / n).alias("prevalence"),
            F.try_divide(precision_sum, positives).alias("average_precision"),
        )
    )


def find_sensitivity_thresholds(
    scored: DataFrame,
    by: Sequence[str],
    target_percents: Sequence[int],
    score: str = "score",
) -> DataFrame:
    """Return the highest threshold that meets each target sensitivity, with its metrics."""
    target_tp_x100 = F.col("target_pct") * F.col("positives_total")
    return (
        _cumulative_score_counts(scored, by, score)
        .withColumn("target_pct", F.explode(F.lit(list(target_percents))))
        .where(
            (100 * F.col("positives_before") < target_tp_x100)
            & (target_tp_x100 <= 100 * F.col("tp"))
        )
        .selectExpr(
            *by,
            "target_pct",
            "score AS threshold",
            "tp",
            "fp",
            "tp / positives_total AS sensitivity",
            "try_divide(negatives_total - fp, negatives_total) AS specificity",
            "tp / (tp + fp) AS precision",
        )
    )


def auc_with_interval(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute ROC AUC with DeLong's standard error and 95% confidence interval.

    Groups with fewer than two rows of either class are omitted. A row's placement value is the
    fraction of the other class's rows that it is ranked correctly against.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    positive_placement = F.expr(
        "(negatives_total - fp + negatives / 2) / negatives_total"
    )
    negative_placement = F.expr("(tp - positives / 2) / positives_total")
    auc = F.sum(positives * positive_placement) / F.sum(positives)

    def variance_of_mean(count: Column, placement: Column) -> Column:
        variance = F.sum(count * placement**2) / F.sum(count) - auc**2
        return F.greatest(variance, F.lit(0.0)) / (F.sum(count) - 1)

    std_error = F.sqrt(
        variance_of_mean(positives, positive_placement)
        + variance_of_mean(negatives, negative_placement)
    )
    margin = Z_95 * F.col("std_error")
    return (
        _cumulative_score_counts(scored, by, score)
        .where(F.least("positives_total", "negatives_total") > 1)
        .groupBy(*by)
        .agg(auc.alias("auc"), std_error.alias("std_error"))
        .where(F.isnotnull("auc"))
        .withColumn("ci_low", F.greatest(F.col("auc") - margin, F.lit(0.0)))
        .withColumn("ci_high", F.least(F.col("auc") + margin, F.lit(1.0)))
    )


def decile_lift(
    scored: DataFrame, by: Sequence[str], tiebreak: str, score: str = "score"
) -> DataFrame:
    """Compute each group's counts and lift by score decile, ordering ties by ascending ``tiebreak``.

    Most scores fall within one decile and stay aggregated. Rows are ranked individually only for
    scores that span a decile boundary, of which there are at most nine per group.
    """
    df = scored.select(*by, F.col(score).alias("score"), tiebreak, "label")
    tie_key = F.struct(*by, "score")
    rank_ranges = materialize(
        _cumulative_score_counts(df, by, "score")
        .withColumn("tie", tie_key)
        .selectExpr(
            "tie",
            "positives",
            "positives + negatives AS n",
            "positives_before + negatives_before AS start",
            "positives_total + negatives_total AS size",
        )
    )
    spans_deciles = F.size(_decile_range()) > 1
    boundary_scores = rank_ranges.where(spans_deciles).select("tie", "start", "size")
    tie_counts = materialize(
        join_lookup(
            df.select(tie_key.alias("tie"), tiebreak, "label"), boundary_scores, ["tie"]
        )
        .where(F.isnotnull("size"))
        .groupBy(*boundary_scores.columns, tiebreak)
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"), F.count("*").alias("n")
        )
    )
    sliced = slice_at(
        tie_counts, tiebreak, compute_quantile_boundaries(tie_counts, tiebreak)
    )
    ranked = (
        with_running_totals(sliced, ["tie"], tiebreak, ["n"])
        .withColumn("start", F.col("start") + F.col("n_before"))
        .select(rank_ranges.columns)
    )
    return _count_by_decile(rank_ranges.where(~spans_deciles).union(ranked), by)


def _decile_range() -> Column:
    """Return the 0-based deciles spanned by ``n`` rows at offset ``start`` among ``size`` rows."""
    return F.expr("sequence(10 * start DIV size, 10 * (start + n - 1) DIV size)")


def _count_by_decile(rank_ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate rank ranges by decile.

    A range that spans deciles contains only duplicates, so its counts are split proportionally.
    """
    decile_start = F.expr("(tenth * size + 9) DIV 10")
    decile_end = F.expr("((tenth + 1) * size + 9) DIV 10")
    n, positives = F.col("n"), F.col("positives")
    overlap = F.least(F.col("start") + n, decile_end) - F.greatest(
        "start", decile_start
    )
    deciles = (
        rank_ranges.select("tie.*", n, positives, "start", "size")
        .withColumn("tenth", F.explode(_decile_range()))
        .groupBy(*by, (F.col("tenth") + 1).cast("int").alias("decile"))
        .agg(
            F.sum(overlap).alias("n"),
            F.sum(F.rint(positives * (overlap / n)).cast("bigint")).alias("positives"),
            F.min("score").alias("min_score"),
        )
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum(positives).over(group_window)
    cumulative_positives = F.sum(positives).over(cumulative_window(by, "decile"))
    return deciles.select(
        "*",
        F.try_divide(
            positives / n, total_positives / F.sum(n).over(group_window)
        ).alias("lift"),
        F.try_divide(cumulative_positives, total_positives).alias("captured"),
    )


def _cumulative_score_counts(
    scored: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Return per-score label counts with running totals in descending score order."""
    counts = count_labels_by_score(scored, by, score)
    return with_running_totals(
        counts, by, "score", list(_LABELS), descending=True
    ).selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )


def _auc_from_counts(
    counts: DataFrame, by: Sequence[str], **extra_sums: Column
) -> DataFrame:
    """Compute AUC from per-score counts, counting concordant pairs within, then across, slices."""
    aliased_sums = [total.alias(name) for name, total in extra_sums.items()]
    slice_totals = _merge_bands(counts, ["slice", *by], "score", aliased_sums)
    group_totals = _merge_bands(
        slice_totals, by, "slice", sum_columns(extra_sums), F.col("ordered_pairs")
    )
    return group_totals.select(*by, *_LABELS, *extra_sums, _auc_expr().alias("auc"))


def _merge_bands(
    bands: DataFrame,
    keys: Sequence[str],
    order: str,
    extra_sums: Sequence[Column],
    within_band_pairs: Column | None = None,
) -> DataFrame:
    """Merge ordered score bands, counting ``ordered_pairs`` in which the positive ranks higher.

    If ``within_band_pairs`` is omitted, pairs within a band are treated as ties and count as half.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    if within_band_pairs is None:
        within_band_pairs = positives * negatives / 2
    lower_negatives = F.sum(negatives).over(cumulative_window(keys, order)) - negatives
    return (
        bands.withColumn(
            "ordered_pairs", within_band_pairs + positives * lower_negatives
        )
        .groupBy(*keys)
        .agg(*sum_columns([*_LABELS, "ordered_pairs"]), *extra_sums)
    )


def _auc_expr() -> Column:
    return F.expr("try_divide(ordered_pairs, double(positives) * negatives)")


def _sum_where(condition: Column, name: str) -> Column:
    return F.sum(F.when(condition, F.col(name)).otherwise(0))
