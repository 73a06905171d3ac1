"""Readers and writers for folders of CSV files with header rows.

Jobs that must report which line they reject use a *lines* DataFrame: ``file_id``, ``line_no``
(1-based) and ``line``. Line 1 of each file is its header.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.functions.columns import cumulative_window
from auscult.functions.sql import quote
from auscult.operators.joins import join_lookup
from auscult.operators.records import cast_fields
from auscult.schema import FIELD_TYPES, FIELDS
from auscult.sources.filesystem import StoragePath
from auscult.sources.workspace import materialize
from auscult.tuning import (
    get_batch_bytes,
    overridden,
    get_shuffle_partitions,
    get_task_count,
)

_SHORTEST_PIECE, _LONGEST_PIECE = 5_000, 3_000_000
_BOM = "\N{BYTE ORDER MARK}"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_CHUNK_PATH_PATTERN = r"/file_id=([^/]+)/first_line=([0-9]+)/[^/]+$"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Parsing a file costs far more than opening it, so balance tasks by bytes rather than file count.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": str(64 << 10)}


def read_csv(
    spark: SparkSession, path: str, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Read CSV files with headers into typed records in one pass, without line numbers.

    Columns map to fields by position, and non-numeric values become null.
    """
    schema = ", ".join(f"{quote(name)} STRING" for name in field_types)
    return cast_fields(
        spark.read.csv(path, schema, header=True, escape='"'), field_types
    )


def write_csv(df: DataFrame, folder: str, fields: Iterable[str] = FIELDS) -> None:
    """Write the given fields to a new folder as CSV files with headers."""
    df.select(*map(quote, fields)).write.csv(folder, header=True)


@contextmanager
def read_csv_lines(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield the numbered lines of all files under ``folder``; ``file_id`` is the relative path.

    Use the DataFrame inside the ``with`` block, where every scan splits the files into the same
    blocks even if executors are added or removed.
    """
    # By default, Spark launches one listing task per subfolder.
    pinned_conf = dict.fromkeys(
        [_LISTING_PARALLELISM_KEY, _MIN_PARTITIONS_KEY],
        str(get_shuffle_partitions(spark)),
    )
    with overridden(spark, pinned_conf | _SMALL_FILE_CONF):
        yield number_lines(
            _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(folder)),
            folder,
        )


def watch_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream newly landed files as text. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxBytesPerTrigger=get_batch_bytes(spark)
    )
    # Files keep their old modification times when they are moved in, and must still be read.
    return _with_file_metadata(reader.option("maxFileAge", "36500d").text(folder))


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Number the lines of each file without moving the file into a single partition.

    Spark splits a large file into blocks and assigns consecutive ids to the lines of a block.
    A line number is therefore the line's id plus a per-block offset, derived from the line
    counts of the preceding blocks. An initial scan only counts the lines, without shuffling or
    copying them. A later scan with different splits fails rather than misnumbering the lines.
    """
    join_keys = {
        "task": F.spark_partition_id(),
        "origin": F.xxhash64("path", "block", "block_bytes"),
    }
    lines_df = text_df.withColumns(
        {**join_keys, "serial": F.monotonically_increasing_id()}
    )
    chunk_first_line = F.regexp_extract("path", _CHUNK_PATH_PATTERN, 2).try_cast(
        "bigint"
    )
    preceding_line_count = F.sum("size").over(
        cumulative_window(["path"], "block")
    ) - F.col("size")
    blocks_df = materialize(
        lines_df.groupBy(*join_keys, "path", "block")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .withColumn(
            "first_line", F.coalesce(chunk_first_line, F.lit(1)) + preceding_line_count
        )
        .withColumn("file_id", _file_id(text_df.sparkSession, folder))
        .drop("path", "block")
    )
    line_no_expr = """IF(serial - first_serial BETWEEN 0 AND size - 1,
        first_line + (serial - first_serial),
        raise_error('the CSV files were cut differently after their lines were counted'))"""
    return join_lookup(lines_df, blocks_df, list(join_keys)).selectExpr(
        "file_id",
        f"{line_no_expr} AS line_no",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def add_missing_headers(lines_df: DataFrame, folder: str) -> DataFrame:
    """Add header lines for restored files whose first chunk is not in this batch."""
    spark = lines_df.sparkSession
    if not StoragePath(spark, folder).last_name("file_id=*"):
        return lines_df
    headerless_files_df = (
        lines_df.groupBy("file_id")
        .agg(F.min("line_no").alias("first"))
        .where("first > 1")
    )
    # Safe to collect: at most one row per file in the batch, which Spark has just listed.
    chunk_paths = (
        f"{folder}/file_id={row.file_id}/first_line=1"
        for row in headerless_files_df.collect()
    )
    if existing_paths := [
        path for path in chunk_paths if StoragePath(spark, path).exists()
    ]:
        text_df = _with_file_metadata(
            spark.read.options(**_TEXT_OPTIONS).text(existing_paths)
        )
        with overridden(
            spark, {_MIN_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
        ):
            return lines_df.union(
                materialize(number_lines(text_df, folder).where("line_no = 1"))
            )
    return lines_df


def restore_csv_files(
    lines_df: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Write archived lines as CSV text that round-trips through ``read_csv_lines``.

    Each file is stored as chunks in ``file_id=<id>/first_line=<n>``. The default chunk size is
    well below the number of lines per task. Lines missing from the archive become blank lines.
    """
    spark = lines_df.sparkSession
    line_count = lines_df.count()
    StoragePath(spark, folder).make_folder()
    num_partitions = get_task_count(spark, line_count / _LONGEST_PIECE)
    if lines_per_piece is None:
        lines_per_piece = min(
            max(line_count // (4 * num_partitions), _SHORTEST_PIECE), _LONGEST_PIECE
        )
    line_no = F.col("line_no")
    chunk_window = Window.partitionBy("file_id", "piece").orderBy("line_no")
    gap = F.coalesce(line_no - F.lag(line_no).over(chunk_window) - 1, F.lit(0)).cast(
        "int"
    )
    # Readers strip one byte order mark from the start of a file, so add another to preserve it.
    needs_extra_bom = (line_no == F.col("first_line")) & F.col("line").startswith(_BOM)
    text = F.concat(
        F.when(needs_extra_bom, _BOM).otherwise(""),
        F.repeat(F.lit("\r\n"), "gap"),
        "line",
    )
    (
        lines_df.withColumn("piece", F.expr(f"(line_no - 1) DIV {lines_per_piece}"))
        .repartition(num_partitions, "file_id", "piece")
        .withColumns({"first_line": F.min(line_no).over(chunk_window), "gap": gap})
        .sortWithinPartitions("file_id", "first_line", "line_no")
        .select("file_id", "first_line", text.alias("text"))
        .write.partitionBy("file_id", "first_line")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder, lineSep="\r\n")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_bytes",
        "value",
    )


def _file_id(spark: SparkSession, folder: str) -> Column:
    """Return a restored file's archive id, falling back to the relative path, then file name."""
    glob_root = re.sub(r"[^/]*[*?\[{].*", "", folder)
    folder_depth = StoragePath(spark, glob_root or ".").depth()
    relative_path_pattern = rf"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{folder_depth}}}/(.+)$"
    candidates = (
        F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))
        for pattern in (_CHUNK_PATH_PATTERN, relative_path_pattern, "([^/]+)$")
    )
    return F.url_decode(F.replace(F.coalesce(*candidates), F.lit("+"), F.lit("%2B")))
