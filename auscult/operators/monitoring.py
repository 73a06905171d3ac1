"""Monitor live records for drift from a model's training data, and summarize what it flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import count_edges_below, name_at_index, coalesce_unknown
from auscult.models.layout import FeatureLayout
from auscult.operators.joins import join_lookup
from auscult.operators.ordering import with_running_totals
from auscult.operators.profiling import contains_rank, value_counts
from auscult.operators.relational import aggregate_each
from auscult.operators.sketches import sketch_shard
from auscult.schema import ALL_FEATURES, FeatureSet

DRIFT_BINS = 10
# Lower bound on bin proportions, so that the logarithm stays finite for empty bins.
MIN_BIN_SHARE = 0.0001
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_psi(
    baseline_df: DataFrame,
    live_df: DataFrame,
    period_col: str,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Compute the population stability index ``psi`` of valid live records per feature and period.

    Categorical features get one bin per category; numeric features are binned at the exact deciles
    of the valid baseline. Each input is read once.
    """
    names, field = features.names, F.col("field")
    baseline_counts_df = value_counts(baseline_df, names)
    edges = _decile_edges(baseline_counts_df.where(field.isin(*features.numerics)))
    num_bins = max(
        [DRIFT_BINS, *(max_code + 1 for max_code in features.codes.values())]
    )

    def assign_bin(name: str, column: str) -> Column:
        if name in features.codes:
            return count_edges_below(column, range(features.codes[name]))
        return count_edges_below(column, edges.get(name, ()))

    baseline_bin = F.coalesce(
        *(F.when(field == name, assign_bin(name, "value")) for name in names)
    )
    expected_df = _bin_shares(
        baseline_counts_df.withColumn("bin", baseline_bin), ["field"], num_bins
    )
    exploded_bins = F.posexplode(F.array(*(assign_bin(name, name) for name in names)))
    live_counts_df = (
        live_df.select(period_col, exploded_bins.alias("place", "bin"))
        .groupBy("place", period_col, "bin")
        .agg(F.count("*").alias("n"))
        .withColumn("field", name_at_index(names, "place"))
    )
    terms = F.zip_with("shares", "expected", lambda a, b: (a - b) * F.ln(a / b))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return (
        _bin_shares(live_counts_df, ["field", period_col], num_bins)
        .join(expected_df.select(field, F.col("shares").alias("expected")), "field")
        .select(field.alias("feature"), period_col, "n", psi.alias("psi"))
    )


def summarize_out_of_range(
    df: DataFrame, layout: FeatureLayout, by: Sequence[str]
) -> DataFrame:
    """Report how often and how far valid records fall outside each numeric feature's fitted range."""
    agg_exprs = (
        {
            "field": name,
            "n": F.count("*"),
            "n_below": F.count_if(F.col(name) < lo),
            "n_above": F.count_if(F.col(name) > hi),
            "min_scaled": F.min(layout.scaled(name)),
            "max_scaled": F.max(layout.scaled(name)),
        }
        for name, (lo, hi) in layout.ranges.items()
    )
    return aggregate_each(df, by, agg_exprs).select(
        "field", *by, "n", "n_below", "n_above", "min_scaled", "max_scaled"
    )


def count_patients_by_region(
    messages_df: DataFrame, clinics_df: DataFrame, period_col: str
) -> DataFrame:
    """Count messages and approximate distinct patients per region and period.

    Each region also gets a total row with a null period. Totals merge the per-period HyperLogLog
    sketches, so each message is aggregated only once.
    """
    enriched_df = join_lookup(
        messages_df.select("clinic_id", "patient_id", period_col),
        clinics_df.select("clinic_id", "region_name"),
        ["clinic_id"],
    )
    return (
        enriched_df.withColumn("shard", sketch_shard(messages_df.sparkSession))
        .groupBy(
            coalesce_unknown("region_name").alias("region_name"), period_col, "shard"
        )
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("sketch"),
        )
        .groupingSets(
            [["region_name", period_col], ["region_name"]], "region_name", period_col
        )
        .agg(
            F.sum("n").alias("n_messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
    )


def _decile_edges(counts_df: DataFrame) -> dict[str, list[float]]:
    """Return the nine exact decile boundaries of each field."""
    decile_rank = F.expr(f"(edge * n_total + {DRIFT_BINS - 1}) DIV {DRIFT_BINS}")
    return dict(
        with_running_totals(counts_df, ["field"], "exact", ["n"])
        .withColumn("edge", F.explode(F.lit(list(range(1, DRIFT_BINS)))))
        .where(contains_rank(decile_rank))
        .groupBy("field")
        .agg(F.collect_list("value"))
        .collect()
    )


def _bin_shares(counts_df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Return each group's total ``n`` and proportion per ``bin``, floored at ``MIN_BIN_SHARE``."""
    n = F.col("n")
    bin_index = F.col("bin")
    min_share = F.lit(MIN_BIN_SHARE)
    shares = (
        F.greatest(F.sum(F.when(bin_index == k, n)) / F.sum(n), min_share)
        for k in range(num_bins)
    )
    return counts_df.groupBy(*keys).agg(
        F.sum(n).alias("n"), F.array(*shares).alias("shares")
    )
