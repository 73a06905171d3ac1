"""Order-dependent computations over groups that are too large for one task.

A standard window sends an entire group to one task. Here rows are first range-partitioned on the
ordering column into *slices*: contiguous ranges of similar size, numbered in a ``slice`` column.
Windows run within each slice, and only per-slice summaries are combined across the group. The
slice boundaries affect load balancing but never the result.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import sum_columns, cumulative_window
from auscult.operators.relational import sample_for_partitioning
from auscult.sources.workspace import materialize
from auscult.tuning import MAX_SINGLE_PARTITION_ROWS, get_shuffle_partitions

SLICES_PER_TASK = 8


def compute_quantile_boundaries(
    df: DataFrame,
    column: str,
    num_slices: int | None = None,
    *,
    size: int | None = None,
) -> list[float]:
    """Return sorted approximate quantiles that split a numeric column into up to ``num_slices``.

    Defaults to several slices per task, or fewer for small inputs.
    Pass the row count as ``size``, if known, to avoid recounting.
    """
    spark = df.sparkSession
    values_df = df.select(F.col(column).cast("double"))
    if size is None:
        size = values_df.count()
    if num_slices is None:
        min_tasks = math.ceil(size / MAX_SINGLE_PARTITION_ROWS.of(spark))
        num_slices = (
            SLICES_PER_TASK * min(min_tasks, get_shuffle_partitions(spark))
            if min_tasks > 1
            else 1
        )
    if num_slices < 2:
        return []
    sample = (
        sample_for_partitioning(values_df, size, num_slices).toArrow()[0].to_numpy()
    )
    buckets = np.array_split(np.sort(sample[np.isfinite(sample)]), num_slices)
    # Adding zero normalizes -0.0 to 0.0.
    return sorted({float(bucket[-1]) + 0.0 for bucket in buckets[:-1] if len(bucket)})


def slice_at(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``slice`` by bucketizing a numeric column, which must not contain nulls or NaN."""
    if not boundaries:
        return df.withColumn("slice", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="slice"
    )
    return bucketizer.transform(df).withColumn("slice", F.col("slice").cast("int"))


def with_range_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``slice`` by range-partitioning on columns of any type.

    The boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*columns)
    return materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``<name>_before``, the sum over the group's preceding rows, and ``<name>_total``.

    ``order_col`` must be unique within a group. Aggregate ties first, which also prevents a
    heavily repeated value from skewing a slice.
    """
    sort_order = F.desc if descending else F.asc
    group_window = cumulative_window(keys, sort_order("slice"))
    slice_window = cumulative_window(["part"], sort_order(order_col))
    offsets, running_totals = [], {}
    for name in value_cols:
        total = F.sum(name)
        current = F.col(name)
        before_col = f"{name}_before"
        offsets.append((total.over(group_window) - current).alias(before_col))
        offsets.append(total.over(Window.partitionBy(*keys)).alias(f"{name}_total"))
        running_totals[before_col] = (
            F.col(before_col) + total.over(slice_window) - current
        )

    # Use one struct as both window and join key: it is null-safe, and they share a single shuffle.
    partition_key = F.struct(*keys, "slice")
    slice_totals_df = sliced_df.groupBy(*keys, "slice").agg(*sum_columns(value_cols))
    return (
        sliced_df.withColumn("part", partition_key)
        .join(slice_totals_df.select(partition_key.alias("part"), *offsets), "part")
        .withColumns(running_totals)
        .drop("part", "slice")
    )


def with_previous_row(
    sliced_df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row, or null.

    Only the first and last rows of each slice go into a group-wide window partition. Interior
    rows already have their previous row and stay partitioned by slice.
    """
    row = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(order_col)
    boundary_window = Window.partitionBy(*keys, "lane").orderBy("slice", order_col)
    preceding = F.lag(row).over(slice_window)
    following = F.lead(row).over(slice_window)
    interior_slice = F.when(
        F.isnotnull(preceding) & F.isnotnull(following), F.col("slice")
    )
    return (
        sliced_df.withColumns({"previous": preceding, "lane": interior_slice})
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row).over(boundary_window))
        )
        .drop("lane", "slice")
    )


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into up to ``num_ranges`` similarly sized, ascending ranges of an integer column.

    Rows where the column is null go into the first DataFrame.
    """
    quantiles = compute_quantile_boundaries(df, column, num_ranges)
    boundaries = sorted(
        {math.floor(quantile) for quantile in quantiles if quantile < 2**63}
    )
    if not boundaries:
        return [df]
    range_key = F.col(column)
    predicates = [
        range_key.isNull() | (range_key <= boundaries[0]),
        *(
            (range_key > start) & (range_key <= end)
            for start, end in pairwise(boundaries)
        ),
        range_key > boundaries[-1],
    ]
    return [df.where(predicate) for predicate in predicates]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
