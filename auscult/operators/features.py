"""Fit feature preprocessing on training records and apply it to any records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.validity import in_range
from auscult.models.layout import FeatureLayout
from auscult.operators.relational import collect_aggregates
from auscult.schema import ALL_FEATURES, FeatureSet


def fit_layout(
    train_df: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    *,
    observed_widths: bool = False,
) -> FeatureLayout | None:
    """Fit a feature layout on valid training records in one pass; return None for empty input.

    A categorical feature's one-hot width is its maximum declared code, so any valid record can be
    encoded later. With ``observed_widths`` it is the largest code seen in training, as in MLlib's
    encoder.
    """
    agg_exprs = {"rows": F.count("*"), **layout_aggregates(features)}
    if observed_widths:
        agg_exprs |= {(name, "top"): F.max(name) for name in features.codes}
    stats = collect_aggregates(train_df, agg_exprs)
    return layout_from_stats(stats, features) if stats["rows"] else None


def layout_aggregates(features: FeatureSet) -> dict[tuple[str, str], Column]:
    """Return the aggregates ``layout_from_stats`` needs, so they can share a pass with others."""
    min_exprs = {(name, "lo"): F.min(name) for name in features.numerics}
    return min_exprs | {(name, "hi"): F.max(name) for name in features.numerics}


def layout_from_stats(stats: Mapping, features: FeatureSet) -> FeatureLayout:
    return FeatureLayout(
        {
            name: stats.get((name, "top"), max_code)
            for name, max_code in features.codes.items()
        },
        {
            name: (float(stats[name, "lo"]), float(stats[name, "hi"]))
            for name in features.numerics
        },
    )


def scale_numerics(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace each numeric feature with its min-max scaled value."""
    return df.withColumns({name: layout.scaled(name) for name in layout.ranges})


def one_hot(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add a one-hot ``<name>_ohe`` array per categorical feature, null for out-of-range codes."""
    encoded_cols = {
        f"{name}_ohe": F.when(in_range(name, width), layout.only(name).vector())
        for name, width in layout.widths.items()
    }
    return df.withColumns(encoded_cols)


def assemble_features(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add the assembled ``features`` vector. Records must be valid for the layout."""
    return df.withColumn("features", layout.vector())
