"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.sql import quote
from auscult.operators.relational import (
    SAMPLES_PER_PARTITION,
    sample_for_partitioning,
    create_small_df,
)
from auscult.operators.sketches import sketch_shard
from auscult.tuning import BROADCAST_BYTES, get_shuffle_partitions


def fits_in_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``lookup_df`` is within the broadcast threshold."""
    [size_bytes] = lookup_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES.of(lookup_df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    small: bool | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` with a broadcast join if it fits, else a salted sort-merge join.

    Pass ``small`` to reuse an earlier result of ``fits_in_broadcast``.
    """
    if small is None:
        small = fits_in_broadcast(lookup_df)
    if small:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    skewed_keys_df = find_skewed_keys(df, keys)
    replicated_df = replicate_for_salts(lookup_df, skewed_keys_df).hint("merge")
    return (
        with_salt(df, skewed_keys_df)
        .join(replicated_df, [*keys, "salt"], "left")
        .drop("salt")
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with more rows than an average partition, and the number of ``salts`` each needs.

    Such keys cannot outnumber the partitions, so the result is always small enough to broadcast.
    """
    spark, keys_df = df.sparkSession, df.select(*keys)
    skewed_keys_df = (
        sample_for_partitioning(keys_df, keys_df.count(), get_shuffle_partitions(spark))
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / SAMPLES_PER_PARTITION).cast("int").alias("salts"))
        .where("salts > 1")
    )
    return create_small_df(spark, skewed_keys_df.collect(), skewed_keys_df.schema)


def with_salt(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Add a ``salt`` column that distributes skewed keys across partitions.

    The salt hashes the row and its partition ID, so exact duplicates are distributed too and task
    retries produce the same salts.
    """
    row_hash = F.hash(F.spark_partition_id(), *map(quote, df.columns))
    return (
        _with_salt_counts(df, skewed_keys_df)
        .withColumn("salt", F.pmod(row_hash, "salts"))
        .drop("salts")
    )


def replicate_for_salts(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Prepare the other side of a salted join, replicating only the rows with skewed keys."""
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return (
        _with_salt_counts(df, skewed_keys_df)
        .withColumn("salt", exploded_salts)
        .drop("salts")
    )


def find_frequent_keys(df: DataFrame, key: str, one_in: int = 1000) -> set:
    """Return all values of ``key`` that occur in more than ``1 / one_in`` of the rows.

    The result may also include rarer values. The column is scanned once, and each sketch shard
    contributes at most ``one_in`` values.
    """
    top_k = F.expr(f"approx_top_k({quote(key)}, {one_in}, {10 * one_in})")
    frequent_df = (
        df.where(F.isnotnull(quote(key)))
        .groupBy(sketch_shard(df.sparkSession))
        .agg(F.count("*").alias("size"), top_k.alias("top"))
        .select("size", F.inline("top"))
        .where(F.col("count") > F.col("size") / one_in)
    )
    return {row.item for row in frequent_df.collect()}


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salts: Sequence[int],
    salt_condition: Column | None = None,
) -> DataFrame:
    """Inner-join with two-sided salting, without scanning the data for skewed keys.

    ``salts`` gives the number of salt buckets for each side. Each row is hashed to one of its own
    side's buckets and replicated across the other side's. Streaming state therefore stays valid
    when the skewed keys change.

    ``salt_condition`` is a predicate on the keys. Keys that fail it are not salted or replicated.
    """
    should_salt = F.lit(True) if salt_condition is None else salt_condition

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        bucket = F.pmod(F.hash(*map(quote, df.columns)), F.lit(salts[side]))
        other_buckets = F.lit(list(range(salts[1 - side])))
        salt = F.when(should_salt, bucket).otherwise(0)
        other_salts = F.explode(
            F.when(should_salt, other_buckets).otherwise(F.lit([0]))
        )
        return df.withColumn(f"salt_{side}", salt).withColumn(
            f"salt_{1 - side}", other_salts
        )

    salt_cols = ["salt_0", "salt_1"]
    return (
        add_salts(left_df, 0)
        .join(add_salts(right_df, 1), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def _with_salt_counts(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    # Compare keys as structs for a null-safe join, since a null key can be skewed too.
    join_key = F.struct(*skewed_keys_df.columns[:-1])
    salt_counts_df = skewed_keys_df.select(join_key.alias("crowded_key"), "salts")
    return (
        df.join(F.broadcast(salt_counts_df), join_key == F.col("crowded_key"), "left")
        .withColumn("salts", F.coalesce("salts", F.lit(1)))
        .drop("crowded_key")
    )
