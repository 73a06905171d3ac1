"""Bounded-size quantile sketches that approximate each group's distribution."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.operators.relational import aggregate_each
from auscult.tuning import TASKS_PER_SKETCH


def sketch_shard(spark: SparkSession) -> Column:
    """Return an extra grouping key so that no reducer has to merge sketches from every task."""
    return F.floor(F.spark_partition_id() / TASKS_PER_SKETCH.of(spark))


def quantile_summary(
    df: DataFrame, by: Sequence[str], fields: Sequence[str], relative_error: float
) -> DataFrame:
    """Summarize each group's non-null values as rows of ``field``, ``value`` and ``weight``.

    The weighted CDF is within ``relative_error`` of the true CDF: quantile spacing accounts for
    half of the error budget, and the sketch that estimates the quantiles for less than half.
    Column ``n`` sums to the exact number of values.
    """
    num_quantiles = math.ceil(1 / relative_error)
    accuracy = math.ceil(2.5 / relative_error)
    # Encode the quantile levels as one string so they are a single literal in the query plan.
    levels_csv = ",".join(
        str((index + 0.5) / num_quantiles) for index in range(num_quantiles)
    )
    levels = F.split(F.lit(levels_csv), ",").cast("array<double>")
    sketches = (
        {
            "field": name,
            "size": F.count(name),
            "found": F.percentile_approx(name, levels, accuracy),
        }
        for name in fields
    )
    sharded = df.select(*by, *fields, sketch_shard(df.sparkSession).alias("shard"))
    return (
        aggregate_each(sharded, [*by, "shard"], sketches)
        .select("*", F.posexplode("found").alias("place", "value"))
        .select(
            *by,
            "field",
            "value",
            (F.col("size") / num_quantiles).alias("weight"),
            F.when(F.col("place") == 0, F.col("size")).otherwise(0).alias("n"),
        )
    )
