"""Distributed Bloom filters that let most rows skip a shuffle.

A key's 64-bit hash selects one 64-bit word of the filter and one bit in each quarter of that word.
Before it is broadcast, a filter is folded to fit within ``spark.auscult.broadcastBytes``. Folding
can only add false positives, which increase shuffle volume but never change a result.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.arrays import pack_by_bucket, find_run_starts
from auscult.llm.frames import wrap_in_struct, store
from auscult.tuning import BROADCAST_BYTES, get_shuffle_partitions

KEYS_PER_WORD = 4
WORDS_PER_SHARD = 1 << 18

_HASH_INDICES = range(4)
# Memory used per word in the hash table of a broadcast join.
_BROADCAST_BYTES_PER_WORD = 64
_BATCHES_PER_PARTIAL_FILTER = 100


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` words (a power of two), stored as non-zero (``word``, ``bits``) rows."""

    words: DataFrame
    size: int

    def split(
        self, df: DataFrame, key: Column | str, exempt: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and rows that are definite misses or ``exempt``."""
        hashed_df = wrap_in_struct(df, hash=F.xxhash64(key), exempt=F.lit(exempt))
        indexed_df = hashed_df.withColumn("word", _word_index(self.size))
        probed_df = indexed_df.join(F.broadcast(self.words), "word", "left")
        is_candidate = F.col("bits").bitwiseAND(_bit_mask()).eqNullSafe(
            _bit_mask()
        ) & ~F.col("exempt")
        return probed_df.where(is_candidate).select("row.*"), probed_df.where(
            ~is_candidate
        ).select("row.*")


def build_bloom_filter(df: DataFrame, key: Column | str) -> BloomFilter:
    """Build a filter of all keys in ``df``, with a false positive rate of about 1%."""
    size = min(_required_filter_size(df), _max_filter_size(df.sparkSession))
    hashes_df = df.select(F.xxhash64(key).alias("hash"))
    return _fold_filter(
        hashes_df.select(_word_index(size).alias("word"), _bit_mask().alias("bits")),
        size,
    )


def build_duplicate_key_filter(df: DataFrame, key: Column | str) -> BloomFilter:
    """Build a filter of the duplicate keys in ``df``, with a false positive rate of about 1%.

    Each task tracks which bits are set and which are set more than once. These partial filters
    grow with the data, so they are merged per shard, and each shard emits only its duplicate bits.
    """
    spark = df.sparkSession
    size = _required_filter_size(df)
    num_shards = max(size // WORDS_PER_SHARD, get_shuffle_partitions(spark))

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_PARTIAL_FILTER):
            hashes = np.concatenate([batch["hash"].to_numpy() for batch in chunk])
            bits = sum(1 << (16 * i + ((hashes >> 4 * i) & 15)) for i in _HASH_INDICES)
            words = _merge_words(
                np.stack([(hashes >> 16) & (size - 1), bits, 0 * bits], axis=1)
            )
            shard_ids, packed = pack_by_bucket(words[:, 0] % num_shards, words)
            yield pa.record_batch({"shard": shard_ids, "words": packed})

    def extract_duplicate_bits(shard: pa.Table) -> pa.Table:
        partial_words = np.frombuffer(
            b"".join(shard["words"].to_pylist()), np.int64
        ).reshape(-1, 3)
        word_ids, _, duplicate_bits = _merge_words(partial_words).T
        can_match = np.all(
            [(duplicate_bits >> 16 * i) & 0xFFFF for i in _HASH_INDICES], axis=0
        )
        return pa.table(
            {"word": word_ids[can_match], "bits": duplicate_bits[can_match]}
        )

    words_df = (
        df.select(F.xxhash64(key).alias("hash"))
        .mapInArrow(build_partial_filters, "shard BIGINT, words BINARY")
        .groupBy("shard")
        .applyInArrow(extract_duplicate_bits, "word BIGINT, bits BIGINT")
    )
    return _fold_filter(words_df, min(size, _max_filter_size(spark)))


def _merge_words(words: np.ndarray) -> np.ndarray:
    """Merge rows of (word index, seen bits, duplicate bits) into one row per word."""
    word_ids, seen_bits, duplicate_bits = words[np.argsort(words[:, 0])].T
    # After each pass, every row aggregates up to 2 * step rows with the same word index.
    step = 1
    while len(matches := np.flatnonzero(word_ids[:-step] == word_ids[step:])):
        duplicate_bits[matches] |= duplicate_bits[matches + step] | (
            seen_bits[matches] & seen_bits[matches + step]
        )
        seen_bits[matches] |= seen_bits[matches + step]
        step *= 2
    return np.stack([word_ids, seen_bits, duplicate_bits], axis=1)[
        find_run_starts(word_ids)
    ]


def _fold_filter(words_df: DataFrame, size: int) -> BloomFilter:
    folded_index = F.col("word").bitwiseAND(size - 1).alias("word")
    return BloomFilter(
        store(words_df.groupBy(folded_index).agg(F.bit_or("bits").alias("bits"))), size
    )


def _required_filter_size(df: DataFrame) -> int:
    return 1 << (df.count() // KEYS_PER_WORD).bit_length()


def _max_filter_size(spark: SparkSession) -> int:
    return (
        1 << (BROADCAST_BYTES.of(spark) // _BROADCAST_BYTES_PER_WORD // 2).bit_length()
    )


def _word_index(size: int) -> Column:
    return F.shiftright("hash", 16).bitwiseAND(size - 1)


def _bit_mask() -> Column:
    bit_exprs = (
        f"shiftleft(1L, int({16 * i} + (shiftright(hash, {4 * i}) & 15)))"
        for i in _HASH_INDICES
    )
    return reduce(operator.add, map(F.expr, bit_exprs))
