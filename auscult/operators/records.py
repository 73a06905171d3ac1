"""Cast, label and validate exam records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.parsing import parse_number
from auscult.functions.validity import is_labelled, is_valid, rejection_reason
from auscult.operators.relational import with_pushdown_barrier
from auscult.schema import ALL_FEATURES, FIELD_TYPES, TARGET, FeatureSet


def cast_fields(
    raw_df: DataFrame,
    field_types: Mapping[str, str] = FIELD_TYPES,
    numeric_flag: str | None = None,
) -> DataFrame:
    """Cast string columns to numeric types. Unparseable values become null instead of raising.

    ``numeric_flag`` optionally names a column that flags rows whose values contain only digits
    and decimal points.
    """
    parsed_columns = {
        name: parse_number(name, dtype, numeric_flag)
        for name, dtype in field_types.items()
    }
    return with_pushdown_barrier(raw_df.withColumns(parsed_columns), list(field_types))


def with_label(records: DataFrame, target: str = TARGET) -> DataFrame:
    """Rename the target column to ``label``, the name that training and evaluation expect."""
    return records.withColumnRenamed(target, "label")


def filter_valid(records: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Return the records whose ``features`` are valid for scoring."""
    return records.where(is_valid(features))


def trainable(records: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Return the valid records whose label is 0 or 1."""
    return records.where(is_valid(features) & is_labelled())


def validate_records(
    records: DataFrame, features: FeatureSet = ALL_FEATURES, *, labelled: bool = False
) -> DataFrame:
    """Add a validation ``status`` and rejection ``reason`` without dropping any records."""
    return with_status(records, rejection_reason(features, labelled=labelled))


def with_status(records: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` and ``status``, which is 'rejected' if there is a reason, else 'accepted'."""
    status = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    return records.withColumn("reason", reason).withColumn("status", status)


def null_unless_rejected(column: str) -> Column:
    """Keep a raw input column on rejected records for debugging; return null otherwise."""
    return F.when(F.isnotnull("reason"), F.col(column))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where("status = 'accepted'").drop("status", "reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where("status = 'rejected'").drop("status")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
