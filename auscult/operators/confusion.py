"""Classification metrics. Inputs have ``label`` and ``prediction``; ``by`` lists grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.columns import coalesce_unknown, sum_columns
from auscult.functions.metrics import (
    CONFUSION_CELLS,
    RATIO_METRICS,
    confusion_cells,
    is_correct,
    ratio_metric,
    metric_denominator,
)


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed combination of label and prediction."""
    return scored_df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def crosstab(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per label with a zero-filled count for each prediction."""
    return scored_df.groupBy(*by, "label").agg(
        F.count_if(F.col("prediction") == 0).alias("predicted_0"),
        F.count_if(F.col("prediction") == 1).alias("predicted_1"),
    )


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn``, ignoring rows with a null label or prediction."""
    return scored_df.groupBy(*by).agg(*confusion_cells())


def with_classification_metrics(
    counts_df: DataFrame, metrics: Sequence[str] = tuple(RATIO_METRICS)
) -> DataFrame:
    """Add ``n`` before the four confusion counts and the requested ratio metrics after them."""
    return counts_df.select(
        *(name for name in counts_df.columns if name not in CONFUSION_CELLS),
        metric_denominator("accuracy").alias("n"),
        *CONFUSION_CELLS,
        *(ratio_metric(name).alias(name) for name in metrics),
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity, precision and F1 in one pass."""
    return with_classification_metrics(confusion_counts(scored_df, by))


def metrics_by_threshold(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute classification metrics at each threshold from 0 to 100 percent.

    Scores above ``threshold_pct`` / 100 predict 1. Rows are pre-aggregated by the number of
    thresholds they exceed, so only the aggregated counts are exploded.
    """
    nearest_pct = F.rint(F.col(score_col) * 100)
    num_exceeded = nearest_pct.cast("int") + (
        F.col(score_col) > nearest_pct / 100
    ).cast("int")
    return with_classification_metrics(
        scored_df.groupBy(*by, "label", num_exceeded.alias("exceeded"))
        .agg(F.count("*").alias("n"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn(
            "prediction", (F.col("threshold_pct") < F.col("exceeded")).cast("int")
        )
        .groupBy(*by, "threshold_pct")
        .agg(*confusion_cells(F.col("n")))
    )


def net_benefit(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute the decision curve (Vickers and Elkin, 2006) for thresholds from 1 to 99 percent.

    Net benefit is true positives minus false positives weighted by the threshold's odds, divided
    by the row count. ``treat_all`` is the net benefit of predicting positive for every row.
    """
    return (
        metrics_by_threshold(scored_df, by, score_col)
        .where("threshold_pct BETWEEN 1 AND 99")
        .withColumn("odds", F.expr("threshold_pct / (100 - threshold_pct)"))
        .selectExpr(
            *by,
            "threshold_pct",
            "(tp - fp * odds) / n AS net_benefit",
            "(tp + fn - (fp + tn) * odds) / n AS treat_all",
        )
    )


def rolling_metrics(
    scored_df: DataFrame, by: Sequence[str], time_col: str, days: int
) -> DataFrame:
    """Compute metrics over a trailing window of ``days`` calendar days for each observed ``day``."""
    daily_df = confusion_counts(
        scored_df.withColumn("day", F.col(time_col).cast("date")), [*by, "day"]
    )
    window = (
        Window.partitionBy(*by).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    rolling_counts = {cell: F.sum(cell).over(window) for cell in CONFUSION_CELLS}
    return with_classification_metrics(daily_df.withColumns(rolling_counts))


def accuracy_by_location(
    scored_df: DataFrame, clinics_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Roll up accuracy by clinic, by region and overall; ``level`` gives the aggregation level."""
    keys = [*by, "region_name", "clinic_id"]
    level = (
        F.when(F.grouping("clinic_id") == 0, "clinic")
        .when(F.grouping("region_name") == 0, "region")
        .otherwise("model")
    )
    return (
        scored_df.groupBy(*by, "clinic_id")
        .agg(F.count("*").alias("n"), F.count_if(is_correct()).alias("correct"))
        .join(clinics_df.select("clinic_id", "region_name"), "clinic_id", "left")
        .withColumn("region_name", coalesce_unknown("region_name"))
        .groupingSets([keys, keys[:-1], keys[:-2]], *keys)
        .agg(level.alias("level"), *sum_columns(["n", "correct"]))
        .select(*by, "level", "region_name", "clinic_id", "n", "correct")
        .withColumn("accuracy", F.try_divide("correct", "n"))
    )


def metrics_by_sex_and_age(
    scored_df: DataFrame, records_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute metrics by sex, age decade, both and overall, labelling rolled-up dimensions 'all'.

    Scores are aggregated per record before the join to avoid skew from heavily repeated records.
    """
    sex, age = F.col("sex"), F.col("age")
    demographics_df = records_df.select(
        "record_id",
        F.when(sex.isin(0, 1), sex).alias("sex"),
        F.when(age >= 0, age - age % 10).alias("age"),
    )
    group_labels = (
        F.when(F.grouping(name) == 1, "all")
        .otherwise(coalesce_unknown(name))
        .alias(f"{name}_group")
        for name in ("sex", "age")
    )
    group_cols = [*by, "sex", "age"]
    return with_classification_metrics(
        confusion_counts(scored_df, [*by, "record_id"])
        .join(demographics_df, "record_id", "left")
        .groupBy(*group_cols)
        .agg(*sum_columns(CONFUSION_CELLS))
        .groupingSets([group_cols, [*by, "sex"], [*by, "age"], list(by)], *group_cols)
        .agg(*group_labels, *sum_columns(CONFUSION_CELLS))
        .drop("sex", "age")
    )


def pairwise_mcnemar_test(
    scored_df: DataFrame, record_col: str = "record_id", model_col: str = "model_name"
) -> DataFrame:
    """Run McNemar's test for each pair of models on the records scored by both.

    Each record has at most one outcome per model, even if it is duplicated. Records are aggregated
    by their set of outcomes, so model pairs are generated per distinct set rather than per record.
    """

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    outcome = F.struct(F.col(model_col).alias("name"), is_correct().alias("hit"))
    remaining_outcomes = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    a_correct = F.col("a.hit")
    b_correct = F.col("b.hit")
    return (
        scored_df.groupBy(record_col)
        .agg(F.sort_array(F.collect_set(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("records"))
        .select("*", F.posexplode("verdicts").alias("place", "a"))
        .select("records", "a", F.explode(remaining_outcomes).alias("b"))
        .groupBy(F.col("a.name").alias("model_a"), F.col("b.name").alias("model_b"))
        .agg(
            F.sum("records").alias("n"),
            count_records_if(a_correct & b_correct).alias("both_right"),
            count_records_if(a_correct & ~b_correct).alias("only_a"),
            count_records_if(b_correct & ~a_correct).alias("only_b"),
            count_records_if(~a_correct & ~b_correct).alias("both_wrong"),
        )
        .withColumn(
            "statistic", F.expr("try_divide(pow(only_a - only_b, 2), only_a + only_b)")
        )
    )
