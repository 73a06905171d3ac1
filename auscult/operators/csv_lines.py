"""Parse numbered CSV lines (``file_id``, ``line_no``, ``line``) by position or by header."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.parsing import split_csv_line, is_blank, is_plain_csv
from auscult.functions.validity import is_labelled, is_valid
from auscult.operators.joins import join_lookup
from auscult.operators.records import cast_fields, with_label
from auscult.schema import FIELD_TYPES, FIELDS, TARGET
from auscult.sources.workspace import materialize


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header."""
    return lines_df.where(_is_data_line())


def headers(lines_df: DataFrame) -> DataFrame:
    """Parse the first line of each file into an array of column ``names``."""
    return lines_df.where("line_no = 1").select(
        "file_id", split_csv_line("line").alias("names")
    )


def parse_records_by_position(
    lines_df: DataFrame, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Parse data lines into typed fields by position, ignoring the header.

    The target becomes ``label``. A missing or unparseable cell yields null without affecting
    the other cells.
    """
    return with_label(
        _bind_by_position(data_lines(lines_df), field_types).drop("cells")
    )


def parse_cells_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into ``members``, a map from its file's column names to cell values.

    Cells without a name and names without a cell are dropped. For duplicate column names, the
    last occurrence that has a cell is used.
    """
    all_distinct = F.size(F.array_except("names", F.lit([""]))) == F.size("names")
    headers_df = materialize(headers(lines_df).withColumn("all_distinct", all_distinct))
    cells_df = data_lines(lines_df).select(
        "file_id", "line_no", split_csv_line("line").alias("cells")
    )
    names = F.coalesce("names", F.array())
    aligned_df = join_lookup(cells_df, headers_df, ["file_id"]).withColumns(
        {
            "names": F.slice(names, 1, F.size("cells")),
            "cells": F.slice("cells", 1, F.size(names)),
        }
    )

    def should_keep_entry(entry: Column, index: Column) -> Column:
        later_names = F.slice("names", index + 2, F.size("names"))
        return (entry["names"] != "") & ~F.array_contains(later_names, entry["names"])

    members = F.when(
        F.col("all_distinct"), F.map_from_arrays("names", "cells")
    ).otherwise(
        F.map_from_entries(F.filter(F.arrays_zip("names", "cells"), should_keep_entry))
    )
    return aligned_df.select("file_id", "line_no", members.alias("members"))


def csv_lines_to_messages(lines_df: DataFrame) -> DataFrame:
    """Serialize each data line as a JSON message keyed by its file's header, without validation."""
    value = F.to_json("members").cast("binary")
    return parse_cells_by_header(lines_df).select(
        "file_id", "line_no", value.alias("value")
    )


def with_header_check(lines_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Add ``header_ok``: whether the file's header starts with the expected column names."""
    header_matches = F.slice("names", 1, len(expected_cols)) == F.lit(
        list(expected_cols)
    )
    checks_df = materialize(
        headers(lines_df).select("file_id", header_matches.alias("header_ok"))
    )
    return join_lookup(lines_df, checks_df, ["file_id"]).na.fill({"header_ok": False})


def audit_files(lines_df: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Validate each file's header and count its malformed and usable lines."""
    is_data = F.col("is_data")
    num_cells = F.size("cells")
    is_expected_header = (F.col("line_no") == 1) & (
        F.col("cells") == F.lit(list(FIELDS))
    )
    parse_failures = (
        F.isnull(name) & (F.trim(F.get("cells", index)) != "")
        for index, name in enumerate(FIELDS)
    )
    return (
        _bind_by_position(lines_df.withColumn("is_data", _is_data_line()), FIELD_TYPES)
        .groupBy(*keys)
        .agg(
            F.bool_or(is_expected_header).alias("header_ok"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (num_cells < len(FIELDS))).alias("short_lines"),
            F.count_if(is_data & (num_cells > len(FIELDS))).alias("long_lines"),
            F.count_if(is_data & reduce(operator.or_, parse_failures)).alias(
                "unreadable_lines"
            ),
            F.count_if(is_data & is_valid() & is_labelled(TARGET)).alias(
                "usable_lines"
            ),
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & ~is_blank("line")


def _bind_by_position(lines_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    cells_df = lines_df.withColumns(
        {"cells": split_csv_line("line"), "plain": is_plain_csv("line")}
    )
    raw_fields = {name: F.get("cells", index) for index, name in enumerate(field_types)}
    return cast_fields(cells_df.withColumns(raw_fields), field_types, "plain").drop(
        "plain"
    )
