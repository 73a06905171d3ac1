"""Profile records before training: class balance, distributions and label association."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import (
    name_at_index,
    explode_rows,
    sum_columns,
    cumulative_window,
)
from auscult.functions.validity import finite_or_null, is_finite
from auscult.operators.ordering import with_running_totals, with_range_slices
from auscult.operators.relational import aggregate_each, create_small_df
from auscult.operators.sketches import quantile_summary


def value_distribution(df: DataFrame, column: str = "label") -> DataFrame:
    """Return the count ``n`` and ``share`` of rows for each value of a column, including null."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.try_divide("n", F.lit(df.count())))


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per ``field`` and numeric ``value``, range-sliced for running totals.

    Large integers lose precision as doubles, so ``exact`` keeps them distinct and ordered.
    """
    dtypes = dict(df.dtypes)
    keys = ["place", "value", "whole"]
    field_values = explode_rows(
        {
            "place": index,
            "value": df[name].cast("double"),
            "whole": df[name] if dtypes[name] == "bigint" else 0,
        }
        for index, name in enumerate(fields)
    )
    counts = df.select(field_values).groupBy(*keys).agg(F.count("*").alias("n"))
    return with_range_slices(counts, keys).select(
        name_at_index(fields, "place").alias("field"),
        "value",
        F.struct("value", "whole").alias("exact"),
        "n",
        "slice",
    )


def contains_rank(rank: Column) -> Column:
    """Check whether a value's cumulative count range contains the 1-based ``rank``."""
    return rank.between(F.expr("n_before + 1"), F.expr("n_before + n"))


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute missing counts and exact summary statistics over each field's finite values.

    The input is scanned once; all statistics are derived from the value counts.
    """
    n = F.col("n")
    value = F.col("value")
    value_is_finite = is_finite("value")
    value_totals = value_counts(df, fields).withColumns(
        {
            "n_null": F.when(F.isnull(value), n),
            "n_nonfinite": F.when(~value_is_finite, n),
            "n": F.when(value_is_finite, n).otherwise(0),
            "amount": F.when(value_is_finite, n * value).otherwise(0),
            "value": F.when(value_is_finite, value),
        }
    )
    lower_median = F.max(F.when(contains_rank(F.expr("(n_total + 1) DIV 2")), value))
    upper_median = F.max(F.when(contains_rank(F.expr("(n_total + 2) DIV 2")), value))
    sum_of_squares = F.sum(n * (value - F.try_divide("amount_total", "n_total")) ** 2)
    profile = (
        with_running_totals(value_totals, ["field"], "exact", ["n", "amount"])
        .groupBy("field")
        .agg(
            *sum_columns(["n_null", "n_nonfinite"]),
            F.sum(n).alias("n_finite"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum("amount"), F.sum(n)).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_dev"),
            (lower_median / 2 + upper_median / 2).alias("median"),
        )
    )
    fields_df = create_small_df(df.sparkSession, zip(fields), "field STRING")
    count_columns = ["n_null", "n_nonfinite", "n_finite", "n_distinct"]
    return fields_df.join(profile, "field", "left").na.fill(0, count_columns)


def percentiles(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str],
    percents: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of finite values, with rank error at most ``relative_error * n``."""
    finite_df = df.withColumns({name: finite_or_null(name) for name in fields})
    keys, weight = ["field", *by], F.sum("weight")
    cdf = weight.over(cumulative_window(keys, "value")) / weight.over(
        Window.partitionBy(*keys)
    )
    candidate = F.when(100 * F.col("share") >= F.col("pct"), F.col("value"))
    return (
        quantile_summary(finite_df, by, fields, relative_error)
        .withColumn("share", cdf)
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .groupBy(*keys, "pct")
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.min(candidate), F.max("value")).alias("estimate"),
        )
    )


def correlations(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite fields in one pass.

    The correlation is null if either field is constant.
    """
    std_devs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in fields
    }
    pair_aggregates = (
        {
            "field_a": a,
            "field_b": b,
            "n": F.count("*"),
            "correlation": F.try_divide(F.covar_pop(a, b), std_devs[a] * std_devs[b]),
        }
        for a, b in combinations(sorted(fields), 2)
    )
    correlation = F.col("correlation")
    clipped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return aggregate_each(df, [], pair_aggregates).withColumn("correlation", clipped)


def label_association(df: DataFrame, categorical_fields: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V of low-cardinality fields against a 0/1 label."""
    n = F.sum("n")
    positives = F.sum("positives")
    field_window = Window.partitionBy("field")
    # With a binary label, both cells of a category deviate equally from their expected counts.
    chi_square_term = F.expr(
        "try_divide(pow(positives - n * rate, 2), n * rate * (1 - rate))"
    )
    has_both_labels = positives.between(1, n - 1)
    return (
        df.groupBy(*categorical_fields)
        .agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
        .unpivot(["n", "positives"], list(categorical_fields), "field", "code")
        .groupBy("field", "code")
        .agg(*sum_columns(["n", "positives"]))
        .withColumn("rate", positives.over(field_window) / n.over(field_window))
        .groupBy("field")
        .agg(
            n.alias("n"),
            F.coalesce(F.sum(chi_square_term), F.lit(0.0)).alias("chi_square"),
            F.when(has_both_labels, F.count("*") - 1)
            .otherwise(0)
            .cast("int")
            .alias("dof"),
        )
        .withColumn(
            "cramers_v",
            F.when(F.col("dof") > 0, F.sqrt(F.try_divide("chi_square", "n"))),
        )
    )
