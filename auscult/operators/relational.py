"""Generic DataFrame utilities shared by the other operators."""

from collections.abc import Hashable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auscult.functions.columns import explode_rows
from auscult.functions.sql import quote

SAMPLES_PER_PARTITION = 100


def aggregate_each(
    df: DataFrame, keys: Sequence[str], aggregate_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Group by ``keys`` and return one row per group and aggregate spec, in a single pass."""
    return df.groupBy(*keys).agg(explode_rows(aggregate_specs))


def collect_aggregates(df: DataFrame, aggregates: Mapping[Hashable, Column]) -> dict:
    """Compute aggregates over all rows in one pass and return their values."""
    [[values]] = df.select(F.struct(*aggregates.values()).alias("values")).collect()
    return dict(zip(aggregates, values))


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive ``columns``.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference, so validating 13 parsed fields would parse each row 13 more times.
    It never pushes a filter below the generator that produces its input.
    """
    other_columns = [quote(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quote, columns))})))"
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or state.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to the same task. Calling
    this first limits skew, because that task receives at most one copy per batch.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def sample_for_partitioning(
    df: DataFrame, row_count: int, num_partitions: int
) -> DataFrame:
    """Draw a random sample large enough to plan ``num_partitions`` balanced partitions.

    The target sample size depends only on ``num_partitions``. The sample is used only for
    partitioning and never appears in a result.
    """
    sample_size = SAMPLES_PER_PARTITION * max(num_partitions, 20)
    return df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)


def as_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, whose size is known to the planner."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
