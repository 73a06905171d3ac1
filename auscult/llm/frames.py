"""Shared helpers for corpus operators: document keys, materialization and text functions."""

from collections.abc import Callable, Iterable
from functools import cached_property, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.words import pieces
from auscult.operators.ordering import top_n_per_group
from auscult.sources.workspace import materialize
from auscult.tuning import overridden

_COMPACT_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class PortableBroadcast:
    """A broadcast value serialized with its class, so executors don't need this package."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._broadcast.value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _COMPACT_STORAGE_CONF):
        return materialize(df)


def sanitize_text(column_name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a key that identifies documents across scans, even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def keep_first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the first row per key. Each task deduplicates locally before the shuffle."""
    return top_n_per_group(df, [key], order_by, 1).drop("rank")


def row_tiebreak() -> Column:
    """Return a content hash that deterministically orders rows from ``wrap_in_struct``."""
    return F.xxhash64(F.col("row").cast("string"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts in chunks of a few megabytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    # Nondeterministic, so Catalyst won't copy the call into each filter and projection using it.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
