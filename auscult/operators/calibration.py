"""Evaluate and calibrate predicted probabilities. Inputs have ``label`` and ``score`` columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import cumulative_window
from auscult.functions.metrics import log_loss, log_loss_from_logits
from auscult.models.logistic_fits import fit_per_group
from auscult.operators.joins import join_lookup
from auscult.operators.ranking import count_labels_by_score
from auscult.sources.workspace import materialize

# Scores are clipped to this range so that their log-odds are finite.
LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999

_MAX_RUNS_PER_MERGE = 32


def compute_reliability_bins(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute mean score, positive rate, Brier score and log loss per equal-width score bin."""
    bin_index = F.least(F.floor(bins * F.col("score")), F.lit(bins - 1)).cast("int")
    return scored_df.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_rate"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"),
        F.avg(log_loss("score")).alias("log_loss"),
    )


def fit_platt_scaling(scored_df: DataFrame, key: str) -> DataFrame:
    """Fit the slope and intercept on the log-odds that minimize log loss for each ``key``.

    Groups whose labels are separable by score have no finite optimum and are omitted.
    """
    clipped = F.least(F.greatest("score", F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE))
    logits_df = scored_df.select(
        key, "label", F.ln(clipped / (1 - clipped)).alias("log_odds")
    )
    log_odds = F.col("log_odds")
    neg_logits, pos_logits = (
        F.when(F.col("label") == label, log_odds) for label in (0, 1)
    )
    has_overlap = (F.max(pos_logits) > F.min(neg_logits)) & (
        F.max(neg_logits) > F.min(pos_logits)
    )
    groups_df = materialize(
        logits_df.groupBy(key)
        .agg(
            F.avg(log_loss_from_logits(log_odds)).alias("loss_before"),
            has_overlap.alias("overlap"),
        )
        .where("overlap")
    )
    eligible_df = join_lookup(logits_df, groups_df.select(key, "overlap"), [key]).where(
        "overlap"
    )
    return (
        fit_per_group(eligible_df, key, ["log_odds"], strength=0.0)
        .join(groups_df, key)
        .select(
            key,
            "n",
            "loss_before",
            F.least("log_loss", "loss_before").alias("loss_after"),
            F.get("weights", 0).alias("slope"),
            "intercept",
        )
    )


def fit_isotonic_regression(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the non-decreasing least-squares fit of the label at each distinct score.

    Pooling adjacent violators gives the same result in any order. Each slice is pooled
    independently first, which leaves few blocks (their rates are distinct fractions, so at most
    about n^(2/3) for n rows). These are then pooled over progressively wider runs of slices.
    """
    counts_df = materialize(
        count_labels_by_score(scored_df, by).withColumn(
            "n", F.expr("positives + negatives")
        )
    )
    blocks_df = counts_df.selectExpr(
        *by, "score", "slice", "slice AS last_slice", "positives", "n"
    )
    [last_slice], run_width = counts_df.select(F.max("slice")).first(), 1
    while run_width <= (last_slice or 0):
        runs_df = blocks_df.withColumn("run", F.expr(f"slice DIV {run_width}"))
        blocks_df = _pool_blocks(runs_df, ["run", *by]).drop("run")
        run_width = run_width * _MAX_RUNS_PER_MERGE
    steps_df = _pool_blocks(blocks_df, by).select(
        *by,
        "score",
        F.try_divide("positives", "n").alias("calibrated"),
        F.explode(F.sequence("slice", "last_slice")).alias("slice"),
    )
    # Sort each step just before the first score it covers, then forward-fill its value.
    window = cumulative_window(["slice", *by], "score", F.asc_nulls_first("n"))
    forward_filled = F.last("calibrated", ignorenulls=True).over(window)
    return (
        counts_df.unionByName(steps_df, allowMissingColumns=True)
        .select(*by, "score", "n", forward_filled.alias("calibrated"))
        .where(F.isnotnull("n"))
    )


def _pool_blocks(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_group_start = F.row_number().over(cumulative_window(keys, "score")) == 1
    sorted_df = blocks_df.withColumn("opens", is_group_start).sortWithinPartitions(
        *keys, "score"
    )
    return sorted_df.mapInArrow(_pool_batches, sorted_df.schema).drop("opens")


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool sorted blocks, buffering only the last group, which may continue in the next batch.

    The buffer is not pooled again until it has doubled in size, which keeps the runtime linear.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if len(buffer) == 1 or sum(map(len, buffer)) >= 2 * len(buffer[0]):
            pooled = _pool_adjacent_violators(pa.concat_batches(buffer))
            last_group_start = np.flatnonzero(
                pooled["opens"].to_numpy(zero_copy_only=False)
            )[-1]
            yield pooled.slice(0, last_group_start)
            buffer = [pooled.slice(last_group_start)]
    if buffer:
        yield _pool_adjacent_violators(pa.concat_batches(buffer))


def _pool_adjacent_violators(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent blocks until positive rates are strictly increasing within each group."""
    starts = []
    positives = []
    counts = []
    group_start = 0
    columns = (blocks[name].to_pylist() for name in ("opens", "positives", "n"))
    for start, (is_group_start, block_positives, size) in enumerate(zip(*columns)):
        group_start = len(starts) if is_group_start else group_start
        while (
            len(starts) > group_start
            and positives[-1] * size >= block_positives * counts[-1]
        ):
            start = starts.pop()
            block_positives = block_positives + positives.pop()
            size = size + counts.pop()
        starts.append(start)
        positives.append(block_positives)
        counts.append(size)
    ends = np.array([*starts[1:], len(blocks)]) - 1
    merged = {
        "positives": positives,
        "n": counts,
        "last_slice": blocks["last_slice"].take(ends),
    }
    first_rows = blocks.take(starts)
    return pa.record_batch(
        [merged.get(name, first_rows[name]) for name in first_rows.column_names],
        schema=first_rows.schema,
    )
