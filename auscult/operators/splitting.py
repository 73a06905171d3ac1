"""Divide records into train and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_PERCENT = 75


def with_bucket(records: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``bucket``, 0 to 99, from an MD5 hash of the key that any other tool can recompute."""
    digest = F.md5(F.concat(F.lit(f"split{seed}:"), F.col(key).cast("string")))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return records.withColumn("bucket", (number % 100).cast("int"))


def split_by_key(
    records: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` and ``split``. A record keeps its side however the table grows."""
    return _with_split(with_bucket(records, key, seed), F.col("bucket") < train_percent)


def split_at_random(
    records: DataFrame,
    identity: Sequence[str] = (),
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, drawn independently for each record.

    Given columns that identify a record, the draw is a seeded hash of them and does not depend
    on partitioning or retries. Without them it does, so store the result before using it twice.
    """
    draw = (
        F.shiftrightunsigned(lot(identity, seed), 11) / 2.0**53
        if identity
        else F.rand(seed)
    )
    return _with_split(records, draw < train_percent / 100)


def lot(identity: Sequence[str], seed: int = SEED) -> Column:
    """A random 64-bit number that is the same for a record in every run and retry."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *identity)


def _with_split(records: DataFrame, trains: Column) -> DataFrame:
    return records.withColumn("split", F.when(trains, "train").otherwise("test"))
