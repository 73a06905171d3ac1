"""Scratch space on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from auscult.sources.filesystem import StoragePath

_scoped_scratch_folders: ContextVar[list[StoragePath]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="auscult-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its ``scratch_scope`` or the application exits."""
    folder = f"{get_checkpoint_dir(spark).rstrip('/')}/auscult-{uuid.uuid4().hex}"
    location = StoragePath(spark, folder)
    location.make_temporary_folder()
    _scoped_scratch_folders.get([]).append(location)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this scope. Also works as a decorator."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in created_folders:
            location.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
