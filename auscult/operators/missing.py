"""Handle missing values by dropping incomplete records or imputing from training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.sql import quote
from auscult.functions.validity import finite_or_null, in_range_or_null
from auscult.operators.relational import collect_aggregates
from auscult.schema import ALL_FEATURES, FeatureSet


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop records with a null or NaN in any of ``columns``.

    Unlike the single predicate ``dropna`` uses, these filters can be pushed down to a Parquet scan.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    predicates = [f"{quote(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quote(name)})" for name in columns if name in float_cols
    ]
    return df.where(" AND ".join(predicates) or "true")


def fit_imputation_values(
    train_df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> dict[str, float | None]:
    """Compute the mean of each numeric feature and the mode of each categorical one in one pass.

    Non-finite values and out-of-range codes are ignored, and ties go to the smaller code.
    Features with no valid values map to None.
    """
    agg_exprs = {name: F.avg(finite_or_null(name)) for name in features.numerics}
    for name, max_code in features.codes.items():
        column = F.col(name)
        agg_exprs[name] = F.array(
            *(F.count_if(column == code) for code in range(max_code + 1))
        )
    fill_values = collect_aggregates(train_df, agg_exprs)
    for name in features.codes:
        counts = fill_values[name]
        fill_values[name] = counts.index(max(counts)) if any(counts) else None
    return fill_values


def impute_missing(
    df: DataFrame,
    fill_values: Mapping[str, float | None],
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Impute non-finite numeric values and out-of-range codes, and count them in ``n_missing``."""
    cleaned = {name: finite_or_null(name) for name in features.numerics}
    cleaned |= {
        name: in_range_or_null(name, max_code)
        for name, max_code in features.codes.items()
    }
    imputed = {
        name: F.coalesce(value, F.lit(fill_values[name]))
        for name, value in cleaned.items()
    }
    num_missing = sum(
        (F.isnull(value).cast("int") for value in cleaned.values()), F.lit(0)
    )
    return df.withColumns({**imputed, "n_missing": num_missing})
