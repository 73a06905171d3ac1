"""Encode and decode the wire format: one UTF-8 JSON object per exam, with all values as strings."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.parsing import (
    is_blank,
    is_plain_message,
    extract_plain_json_value,
    parse_number,
)
from auscult.functions.sql import quote
from auscult.functions.validity import in_range, is_finite
from auscult.operators.records import cast_fields, with_label
from auscult.operators.relational import aggregate_each, with_pushdown_barrier
from auscult.schema import CATEGORY_MAX_CODES, FIELD_TYPES, FIELDS, TARGET

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Match a numeric JSON member value and the text leading up to it, skipping over string literals.
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}])"
)
_NUMBER_PREFIX_PATTERN = (
    rf'\G(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+'
)
_POSSIBLE_OVERFLOW_PATTERN = r":\s*+-?(?:[0-9.]++[eE]|[0-9]{300})"
# Randomized so that producers cannot predict this JSON key.
_SENTINEL = f"mark_{secrets.token_hex(6)}"


def encode_messages(
    df: DataFrame, envelope_cols: Sequence[str] = (), fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Encode each record as ``envelope_cols`` plus a JSON ``value`` that omits null fields."""
    payload = F.struct(*map(quote, fields)).cast(_string_struct_ddl(fields))
    value = F.to_json(payload, {"ignoreNullFields": "true"}).cast("binary")
    return df.select(*envelope_cols, value.alias("value"))


def parse_messages(messages_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``malformed`` and a string column per field. Fields are null in malformed messages."""
    return _parse(messages_df, fields).drop("plain")


def decode_messages(
    messages_df: DataFrame, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Add ``malformed`` and the typed fields, with the target as ``label``. Supports streaming."""
    typed_df = cast_fields(_parse(messages_df, list(field_types)), field_types, "plain")
    return with_label(typed_df.drop("plain"))


def count_field_errors(messages_df: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per field in well-formed messages."""
    max_codes = {**CATEGORY_MAX_CODES, TARGET: 1}
    numeric_cols = {
        f"{f}_number": parse_number(f, dtype, "plain")
        for f, dtype in FIELD_TYPES.items()
    }
    parsed_df = (
        _parse(messages_df.select("value"), FIELDS)
        .where("NOT malformed")
        .withColumns(numeric_cols)
    )
    agg_exprs = (
        {
            "field": name,
            "n": F.count("*"),
            "blank": F.count_if(is_blank(name)),
            "readable": F.count(number),
            "good": F.count_if(
                in_range(number, max_codes[name])
                if name in max_codes
                else is_finite(number)
            ),
        }
        for name, number in zip(FIELDS, numeric_cols)
    )
    return aggregate_each(parsed_df, [], agg_exprs).selectExpr(
        "field",
        "blank AS n_missing",
        "n - blank - readable AS n_unreadable",
        "readable - good AS n_out_of_range",
        "good AS n_good",
    )


def _parse(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``plain``, ``malformed`` and a string column per field.

    Plain messages take a fast path that splits on commas, which is much cheaper than JSON parsing.
    """
    text = F.col("value").cast("string")
    is_plain = F.col("plain")
    raw_fields = {
        name: F.coalesce(
            extract_plain_json_value("pieces", index), f"members.{quote(name)}"
        )
        for index, name in enumerate(fields)
    }
    flagged_df = messages_df.withColumn("plain", is_plain_message(text, fields))
    return (
        _with_json_members(flagged_df, fields, F.when(~is_plain, text))
        .withColumn("pieces", F.when(is_plain, F.split(text, ",")))
        .withColumns({"malformed": ~is_plain & F.isnull("members"), **raw_fields})
        .drop("pieces", "members")
    )


def _with_json_members(
    messages_df: DataFrame, fields: Sequence[str], text: Column
) -> DataFrame:
    """Add the ``members`` struct, which is null unless ``text`` is a single UTF-8 JSON object.

    ``from_json`` ignores trailing content after the first JSON value. To detect it, the text is
    wrapped in an array and followed by a sentinel: it is exactly one object only if the sentinel
    is parsed as the second element. The parser also loses the original text of numbers that
    overflow a double, so numbers are quoted first in messages where overflow is possible.
    """
    quoted = F.regexp_replace(
        text, f"({_NUMBER_PREFIX_PATTERN})({_NUMBER_PATTERN})", '$1"$2"'
    )
    body = F.when(text.rlike(_POSSIBLE_OVERFLOW_PATTERN), quoted).otherwise(text)
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    schema = f"{_SENTINEL} ARRAY<{_string_struct_ddl([*fields, _SENTINEL])}>, unparsed STRING"
    items = F.col(f"frame.{_SENTINEL}")
    is_single_object = (
        F.isnotnull(F.get(items, 1)[_SENTINEL])
        & (F.size(items) == 2)
        & F.isnull("frame.unparsed")
        & F.is_valid_utf8(text)
    )
    parsed_df = (
        messages_df.withColumn(
            "frame", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("members", F.when(is_single_object, F.get(items, 0)))
        .drop("frame")
    )
    return with_pushdown_barrier(parsed_df, ["members"])


def _string_struct_ddl(names: Sequence[str]) -> str:
    fields_ddl = ", ".join(f"{quote(name)}: STRING" for name in names)
    return f"STRUCT<{fields_ddl}>"
