"""Column helpers for aggregation, windowing and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from auscult.functions.sql import double, quote


def sum_columns(col_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping. Values may be columns or literals."""
    structs = (F.named_struct(*map(F.lit, chain(*row.items()))) for row in rows)
    return F.inline(F.array(*structs))


def name_at_index(names: Iterable[str], index_col: str) -> Column:
    """Look up a name by zero-based ``index_col``. Integers shuffle and sort faster than strings."""
    return F.get(F.lit(list(names)), index_col)


def cumulative_window(
    partition_cols: Sequence[str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window for running totals within each partition."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def count_edges_below(col_name: str, edges: Iterable[float]) -> Column:
    """Count the bin edges strictly below a column's value. Intended for a small set of edges."""
    return F.expr(
        " + ".join(f"int({quote(col_name)} > {double(edge)})" for edge in edges) or "0"
    )


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def message_timestamp() -> Column:
    """Return a message's ``sent_at`` timestamp, falling back to ``received_at``."""
    return F.coalesce("sent_at", "received_at")


def coalesce_unknown(col_name: str) -> Column:
    """Cast a column to a string grouping key, replacing nulls with 'unknown'."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("unknown"))
