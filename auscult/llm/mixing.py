"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import cumulative_window
from auscult.llm.frames import (
    wrap_in_struct,
    row_tiebreak,
    store,
    union_all,
    sanitize_text,
)
from auscult.operators.joins import join_lookup
from auscult.operators.ordering import with_running_totals
from auscult.tuning import get_shuffle_partitions

CHARACTERS_PER_PARTITION = 128 << 20
REPEATS_PER_SLICE = 1 << 14


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return total ``characters``, target ``share`` and sampling ``rate`` for each ``source``.

    The rate is the expected number of copies per document, for a mix ``epochs`` times the length
    of the corpus. Shares are proportional to ``weights``, with zero for unlisted sources. The
    default weight is the source's length raised to ``exponent``, which upsamples small sources.
    Null is treated as a separate source. A source with no text gets a zero share, and its weight
    is redistributed to the others.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    length = F.col("characters")
    weight = F.pow(length, exponent) if weights is None else _source_weight(weights)
    sources = store(
        docs.groupBy("source")
        .agg(F.sum(F.length(sanitize_text())).alias("characters"))
        .withColumn("weight", F.when(length > 0, weight))
    )
    total_chars, total_weight = sources.select(F.sum(length), F.sum("weight")).first()
    share = F.coalesce(F.col("weight") / (total_weight or 1.0), F.lit(0.0))
    rate = share * (epochs * (total_chars or 0)) / F.greatest(length, F.lit(1))
    return sources.select("source", length, share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample each document at its source's rate and globally shuffle the result.

    A hash of the seed, id and text is mapped to a copy count through the inverse Poisson CDF, with
    the rate from ``compute_sampling_rates``. The result has the input columns plus a zero-based
    ``copy`` and a ``shuffle_key``, and is globally sorted by that key. It is independent of input
    partitioning. Rows that share an id, even identical rows, draw independent counts and keys from
    all their columns, so they meet their target weight and are spread throughout the output. Null
    ids and texts are sampled like any other value, and empty input returns no rows.
    """
    spark = docs.sparkSession
    rates = compute_sampling_rates(docs, weights, exponent, epochs)
    [expected_chars] = rates.select(F.sum(F.col("rate") * F.col("characters"))).first()
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil((expected_chars or 0) / CHARACTERS_PER_PARTITION),
    )

    hashed = wrap_in_struct(
        docs, origin=F.struct("source"), hash=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    num_copies = F.col("fewest") + F.size(
        F.filter("cdf", lambda prob: prob <= F.col("draw"))
    )
    return (
        join_lookup(
            _disambiguate_duplicate_ids(hashed),
            store(_build_poisson_cdfs(rates)),
            ["origin"],
        )
        .withColumn("draw", _hash_to_uniform(F.col("hash")))
        .select("row", "hash", num_copies.alias("count"))
        .where("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select(
            "row", "copy", _hash_to_uniform(F.xxhash64("hash", "copy")).alias("key")
        )
        # Keys are uniform, so equal-width range partitions need no sampling pass.
        .repartitionById(
            num_partitions, F.floor(F.col("key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("key")
        .withColumn("row", F.col("row").withField("copy", F.col("copy")))
        .withColumn("row", F.col("row").withField("shuffle_key", F.col("key")))
        .select("row.*")
    )


def _disambiguate_duplicate_ids(df: DataFrame) -> DataFrame:
    """Assign a distinct ``hash`` to each row with a duplicate id.

    Only ids are scanned to find duplicates. Identical rows are numbered in bounded slices.
    """
    keyed = df.withColumn("id", F.struct("row.doc_id"))
    duplicate_ids = store(
        keyed.groupBy("id").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    if duplicate_ids.isEmpty():
        return df
    flagged = join_lookup(keyed, duplicate_ids, ["id"])
    duplicates = store(
        flagged.where("holders > 1").withColumns(
            {
                "content": row_tiebreak(),
                "place": F.monotonically_increasing_id(),
                "rows": F.lit(1),
            }
        )
    )
    sliced = duplicates.withColumn("slice", F.expr(f"place DIV {REPEATS_PER_SLICE}"))
    numbered = with_running_totals(sliced, ["content"], "place", ["rows"])
    rehashed = numbered.withColumn("hash", F.xxhash64("hash", "content", "rows_before"))
    unique = flagged.where("holders IS NULL")
    return union_all(subset.select(*df.columns) for subset in (unique, rehashed))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_name)).cast("array<string>"),
        F.lit(list(by_name.values())).cast("array<double>"),
    )
    source_weight = F.try_element_at(weight_map, F.col("source").cast("string"))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson ``cdf``, starting at count ``fewest``.

    The truncated tails hold less than 1e-15 of the probability mass.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 12
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    pmf = F.exp(count * F.log(rate) - rate - _log_factorial(count))
    return (
        rates.where(rate > 0)
        .select(
            F.struct("source").alias("origin"), rate, F.explode(counts).alias("count")
        )
        .withColumn("below", F.sum(pmf).over(cumulative_window(["origin"], "count")))
        .groupBy("origin")
        .agg(
            F.min(count).alias("fewest"),
            F.sort_array(F.collect_list("below")).alias("cdf"),
        )
    )


def _log_factorial(n: Column) -> Column:
    stirling = (
        (n + 0.5) * F.log(n)
        - n
        + math.log(math.tau) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
    )
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(stirling)


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 12) / float(1 << 52)
