"""Split binary files into byte ranges so that even a single large file is read in parallel.

Tasks read their range through PyArrow, which supports shared mounts, HDFS and object stores.
"""

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.sources.filesystem import StoragePath
from auscult.tuning import get_shuffle_partitions


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list non-empty files with relative ``name``, URI ``path`` and ``length``."""
    reader = spark.read.format("binaryFile")
    files = reader.load(directory, recursiveFileLookup=True, pathGlobFilter=pattern)
    path = F.col("_metadata.file_path")
    name_regex = rf"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{StoragePath(spark, directory).depth()}}}/(.+)$"
    name = F.url_decode(
        F.replace(F.regexp_extract(path, name_regex, 1), F.lit("+"), F.lit("%2B"))
    )
    return files.select(name.alias("name"), path.alias("path"), "length")


def split_into_byte_ranges(files: DataFrame, split_size: int) -> DataFrame:
    """Return a ``start``/``end`` row per ``split_size`` bytes of each file, spread across tasks."""
    last_offset = F.greatest(F.col("length").cast("bigint") - 1, F.lit(0))
    return (
        files.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_offset, F.lit(split_size)))
        )
        .withColumn("end", F.least(F.col("start") + split_size, "length"))
        .repartition(2 * get_shuffle_partitions(files.sparkSession), "path", "start")
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = FileSystem.from_uri(path)
    return filesystem.open_input_file(fs_path)
