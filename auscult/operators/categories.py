"""Encode free-text categories as integer indexes.

Free text has unbounded cardinality, so the dictionary stays a DataFrame throughout and is never
collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.operators.joins import fits_in_broadcast, join_lookup
from auscult.operators.ordering import with_running_totals, with_range_slices
from auscult.sources.workspace import materialize


def normalize_category(name: str) -> Column:
    """Trim and lowercase a category column, converting empty strings to null."""
    return F.lower(F.nullif(F.trim(name), F.lit("")))


def build_category_dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``field`` and ``category`` with its count ``n`` and index in code point order.

    Raw values are counted first, so each distinct value is normalized only once.
    """
    counts_df = (
        df.unpivot([], list(fields), "field", "text")
        .where(F.trim("text") != "")
        .groupBy("field", "text")
        .count()
        .groupBy("field", normalize_category("text").alias("category"))
        .agg(F.sum("count").alias("n"), F.lit(1).alias("entries"))
    )
    sliced_df = with_range_slices(counts_df, ["field", "category"])
    return with_running_totals(sliced_df, ["field"], "category", ["entries"]).select(
        "field", "category", F.col("entries_before").alias("category_index"), "n"
    )


def get_most_frequent_indexes(dictionary_df: DataFrame) -> dict[str, int]:
    """Return the index of each field's most frequent category, breaking ties by lowest index."""
    mode = F.min_by("category_index", F.struct(-F.col("n"), "category_index"))
    return dict(dictionary_df.groupBy("field").agg(mode).collect())


def encode_categories(
    df: DataFrame, dictionary_df: DataFrame, fallbacks: Mapping[str, int | None]
) -> DataFrame:
    """Replace each category with its index, or with the field's fallback if missing or unknown.

    Every field joins against the full dictionary so that a single broadcast can be reused.
    """
    entries_df = dictionary_df.select("field", "category", "category_index")
    indexed_df = df
    can_broadcast = fits_in_broadcast(entries_df)
    lookup_df = entries_df.select(
        F.struct("field", "category").alias("entry"), "category_index"
    )
    for name, fallback in fallbacks.items():
        join_key = F.struct(
            F.lit(name).alias("field"), normalize_category(name).alias("category")
        )
        keyed_df = indexed_df.withColumn("entry", join_key)
        if not can_broadcast:
            # A salted join scans its input repeatedly; materialize to avoid redoing earlier joins.
            keyed_df = materialize(keyed_df)
        indexed_df = (
            join_lookup(keyed_df, lookup_df, ["entry"], small=can_broadcast)
            .withColumn(name, F.coalesce("category_index", F.lit(fallback)))
            .drop("entry", "category_index")
        )
    return indexed_df
