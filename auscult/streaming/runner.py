"""Write a stream to a table, either continuously or until all available data is processed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from auscult.sources.stored import StoredTable
from auscult.sources.workspace import scratch_scope
from auscult.tuning import CONCURRENT_WRITERS_CONFIG, overridden

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates 4 MiB of disk, and a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# A streaming query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    By default the query processes all available data and terminates. With a trigger interval in
    ``every``, such as "10 seconds", it runs until stopped. Unless ``state_on_disk`` is false, state
    is stored in RocksDB and can exceed memory. A checkpoint's first run fixes both state options.
    """

    every: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def for_few_keys(self) -> "StreamOptions":
        """Use one in-memory state partition so small aggregations don't commit empty stores."""
        return replace(self, state_partitions=1, state_on_disk=False)

    def session_settings(self) -> dict[str, str]:
        settings = CONCURRENT_WRITERS_CONFIG | (
            _ROCKSDB_STATE_CONFIG if self.state_on_disk else {}
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


DEFAULT_STREAM_OPTIONS = StreamOptions()


def append_to_table(
    stream: DataFrame,
    output: str,
    table_name: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to a Parquet table using Spark's exactly-once file sink."""
    spark = stream.sparkSession
    path = f"{output}/{table_name}"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_stream(spark, writer, output, options)
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def upsert_into_table(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: str,
    table_name: str,
    options: StreamOptions,
) -> DataFrame:
    """Upsert a streaming aggregation into a table bucketed by the first key."""
    table = StoredTable(agg_df.sparkSession, f"{output}/{table_name}").declare(
        agg_df.schema, keys
    )
    return write_aggregate_updates(agg_df, table, output, options)


def write_aggregate_updates(
    agg_df: DataFrame, table: StoredTable, output: str, options: StreamOptions
) -> DataFrame:
    """Idempotently write each micro-batch's updated aggregate rows to ``table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Spark commits a batch's state only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch=batch_id)

    for_each_batch(agg_df, process_batch, output, options, "update")
    return table.read()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. Restarts may replay the last one."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(process_batch)
    )
    _run_stream(stream.sparkSession, writer, output, options)


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, options: StreamOptions
) -> None:
    """Start the query with its checkpoint under ``output`` and wait for it to terminate."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _QUERY_START_LOCK, overridden(spark, options.session_settings()):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
