"""Partitioning and parallelism settings. They never affect the results of exact computations."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit whose default can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = ConfigurableLimit("spark.auscult.broadcastBytes", 128 << 20)
# Maximum rows per group to sort or fit in a single task. Larger groups are split.
MAX_SINGLE_PARTITION_ROWS = ConfigurableLimit("spark.auscult.unsplitRows", 100_000)
# Bytes that a micro-batch reads from a folder for each task the session can run.
BATCH_BYTES_PER_TASK = ConfigurableLimit("spark.auscult.batchBytesPerTask", 256 << 20)
# If set, raw text is repartitioned across this many tasks before parsing. Parsing costs far more
# than the compressed size suggests, so this helps when a table has too few files to use every core.
PARSE_TASKS = ConfigurableLimit("spark.auscult.parseTasks", 0)
# Maximum number of per-task sketches that a single reducer merges for one group.
TASKS_PER_SKETCH = ConfigurableLimit("spark.auscult.tasksPerSketch", 1000)

# A task that writes only a few partitions can keep one file open per partition and skip the sort.
CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a SparkSession builder tuned for jobs that run many small, similar query plans."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Together these let micro-batches and repeated passes reuse cached generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(spark: SparkSession, requested: float) -> int:
    """Round ``requested`` up and clamp it between default parallelism and shuffle partitions."""
    return min(
        max(math.ceil(requested), spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes, scaled so that each batch uses the whole cluster."""
    return BATCH_BYTES_PER_TASK.of(spark) * get_shuffle_partitions(spark)
