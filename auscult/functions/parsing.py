"""Parse raw text into CSV fields, JSON values and numbers.

Nearly all lines and messages are *plain*: their values contain only digits and decimal points.
These rows take a fast path: one regex checks the whole row, which is then split and cast without
per-field validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.sql import quote, string

# Valid number formats. Stricter than Spark's casts, which also accept tabs, "1d" and "inf".
_NUMBER_PATTERNS = {
    "BIGINT": r"[+-]?[0-9]++",
    "DOUBLE": r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)",
}
# Matches a comma and the next field. Possessive quantifiers avoid stack overflow on long fields.
_CELL_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?![^,])|([^,]*+))'


def parse_number(
    col_name: str, sql_type: str, is_plain_col: str | None = None
) -> Column:
    """Parse a string column as BIGINT or DOUBLE, ignoring surrounding spaces; null if invalid.

    ``is_plain_col`` optionally names a boolean column that flags plain rows for the fast path.
    """
    quoted_col = quote(col_name)
    pattern = string(rf"\A *+{_NUMBER_PATTERNS[sql_type]} *+\z")
    cast_condition = f"{quoted_col} RLIKE {pattern}"
    if is_plain_col:
        cast_condition = (
            f"IF({quote(is_plain_col)}, {quoted_col} != '', {cast_condition})"
        )
    return F.expr(
        f"CASE WHEN {cast_condition} THEN try_cast({quoted_col} AS {sql_type}) END"
    )


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def is_plain_csv(line_col: str) -> Column:
    return F.col(line_col).rlike(r"\A[0-9.,]*\z")


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted fields.

    Unlike ``from_csv``, this needs no schema, so lines with too few or too many fields keep their
    field count. If a line contains quotes, its delimiters are first replaced with newlines.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line_col), _CELL_PATTERN, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(F.col(line_col).contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line_col, ",")
    )


def is_plain_message(payload: Column, fields: Sequence[str]) -> Column:
    """Check whether a JSON payload is plain with exactly ``fields``, comma-separated in order."""
    if any(char in name for name in fields for char in ',"\\'):
        return F.lit(False)
    patterns = (
        f",{space}".join(rf'"\Q{name}\E":{space}"[0-9.]*"' for name in fields)
        for space in (" ", "")
    )
    return F.coalesce(
        payload.rlike(rf"\A\{{(?:{'|'.join(patterns)})\}}\z"), F.lit(False)
    )


def extract_plain_json_value(parts_col: str, index: int) -> Column:
    """Extract the value at ``index`` from ``parts_col``, a plain JSON message split on commas."""
    suffix_sql = f"""substring_index(get({quote(parts_col)}, {index}), '"', -2)"""
    return F.expr(f"""substring_index({suffix_sql}, '"', 1)""")
