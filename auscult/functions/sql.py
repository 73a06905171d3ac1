"""Helpers for quoting identifiers and formatting literals in Spark SQL expressions."""

import math


def quote(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def string(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    # Escape dollar signs to prevent the parser's ``${name}`` variable substitution.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
