"""Predicates that validate records for training and scoring.

A predicate returns null for null input, which ``where``, ``when`` and ``count_if`` all
treat as false.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.sql import double, quote, string
from auscult.schema import ALL_FEATURES, FeatureSet


def is_finite(col_name: str) -> Column:
    return F.expr(_is_finite_sql(col_name))


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(f"IF({_is_finite_sql(col_name)}, double({quote(col_name)}), NULL)")


def in_range(col_name: str, max_value: int) -> Column:
    return F.expr(_in_range_sql(col_name, max_value))


def in_range_or_null(col_name: str, max_value: int) -> Column:
    return F.expr(f"IF({_in_range_sql(col_name, max_value)}, {quote(col_name)}, NULL)")


def is_labelled(label_col: str = "label") -> Column:
    return F.expr(_is_labelled_sql(label_col))


def is_valid(features: FeatureSet = ALL_FEATURES) -> Column:
    """Check that all numeric features are finite and all categorical codes are in range."""
    return F.expr(" AND ".join(_build_validation_rules(features).values()) or "true")


def rejection_reason(
    features: FeatureSet = ALL_FEATURES, *, labelled: bool = False
) -> Column:
    """Return the message of the first failed validation rule, or null if the record is valid."""
    rules = _build_validation_rules(features)
    if labelled:
        rules["label is not 0 or 1"] = _is_labelled_sql("label")
    cases = (
        f"WHEN {rule} IS NOT TRUE THEN {string(reason)}"
        for reason, rule in rules.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _build_validation_rules(features: FeatureSet) -> dict[str, str]:
    rules = {
        f"{name} is missing or not finite": _is_finite_sql(name)
        for name in features.numerics
    }
    for name, max_value in features.codes.items():
        rules[f"{name} is missing or outside 0-{max_value}"] = _in_range_sql(
            name, max_value
        )
    return rules


def _is_finite_sql(col_name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"(abs(double({quote(col_name)})) < {double(math.inf)})"


def _in_range_sql(col_name: str, max_value: int) -> str:
    return f"({quote(col_name)} >= 0 AND {quote(col_name)} <= {max_value})"


def _is_labelled_sql(col_name: str) -> str:
    return f"({quote(col_name)} IN (0, 1))"
