"""Bootstrap confidence intervals for confusion matrix metrics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import explode_rows
from auscult.functions.metrics import (
    CONFUSION_CELLS,
    RATIO_METRICS,
    ratio_metric,
    metric_denominator,
)
from auscult.operators.confusion import confusion_counts
from auscult.operators.splitting import SEED


def bootstrap_intervals(
    scored: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = tuple(RATIO_METRICS),
    *,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each defined metric's ``estimate``, denominator ``n`` and percentile interval.

    The metrics depend on a resample only through its four confusion counts, which are exactly
    multinomial under sampling with replacement. Sampling the counts is therefore equivalent to a
    full bootstrap and needs only one pass over the rows.
    """

    @F.arrow_udf("array<array<bigint>>")
    def bootstrap_counts(observed_counts: pa.Array) -> pa.Array:
        draws = []
        for counts in observed_counts.to_pylist():
            rng = np.random.default_rng([seed, *counts])
            sample_size = sum(counts)
            resampled = rng.multinomial(
                sample_size, np.divide(counts, sample_size), resamples
            )
            draws.append([counts, *resampled.tolist()])
        return pa.array(draws, pa.list_(pa.list_(pa.int64())))

    draws = bootstrap_counts(F.array(*CONFUSION_CELLS))
    metric_rows = explode_rows(
        {"metric": name, "base": metric_denominator(name), "value": ratio_metric(name)}
        for name in metrics
    )
    resampled_value = F.when(F.col("draw") > 0, F.col("value"))
    tail_prob = (1 - confidence_level) / 2
    return (
        confusion_counts(scored, by)
        .where("tp + fp + tn + fn > 0")
        .select(*by, F.posexplode(draws).alias("draw", "cells"))
        .withColumns(
            {cell: F.get("cells", index) for index, cell in enumerate(CONFUSION_CELLS)}
        )
        .select(*by, "draw", metric_rows)
        .groupBy(*by, "metric")
        .agg(
            F.min_by("base", "draw").alias("n"),
            F.min_by("value", "draw").alias("estimate"),
            F.percentile(resampled_value, tail_prob).alias("ci_low"),
            F.percentile(resampled_value, 1 - tail_prob).alias("ci_high"),
        )
        .where("n > 0")
    )
