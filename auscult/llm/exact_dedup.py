"""Two-pass exact deduplication with a Bloom filter.

Texts are duplicates if they are identical after removing ASCII whitespace. The first pass builds
a filter of potentially duplicated hashes. In the second, rows not in the filter are known to be
unique and pass through; only the remaining candidates are shuffled and compared by SHA-256.

Each duplicate group keeps the longest original text, with ties broken by the smallest ``doc_id``
(nulls last). Null, empty and blank texts are duplicates of each other. Exactly one row is kept
even if all sort keys tie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.bloom import build_duplicate_key_filter
from auscult.llm.frames import (
    wrap_in_struct,
    keep_first_per_key,
    row_tiebreak,
    store,
    sanitize_text,
)
from auscult.llm.words import WHITE_SPACE
from auscult.operators.joins import join_lookup


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are scanned once, and groups of any size are partially aggregated before the shuffle.
    Empty input returns no rows, and extra columns are ignored.
    """
    hashed = store(
        docs.select(
            "doc_id",
            _text_digest().alias("text_sha256"),
            F.struct(
                _dedup_sort_key(), "doc_id", F.monotonically_increasing_id()
            ).alias("place"),
        )
    )
    candidates, unique = build_duplicate_key_filter(hashed, "text_sha256").split(
        hashed, "text_sha256"
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min("place").alias("best"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"best": F.col("place"), "group_size": F.lit(1).cast("bigint")}
    )
    grouped = join_lookup(candidates, store(groups), ["text_sha256"], small=False)
    return grouped.unionByName(singletons).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "place = best AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns. Only Bloom filter matches are shuffled."""
    candidates, unique = build_duplicate_key_filter(docs, _normalised_text()).split(
        docs, _normalised_text()
    )
    ranked = wrap_in_struct(
        candidates, digest=_text_digest(), preference=_dedup_sort_key()
    )
    deduplicated = keep_first_per_key(ranked, "digest", "preference", row_tiebreak())
    return unique.union(deduplicated.select("row.*"))


def _normalised_text() -> Column:
    text = sanitize_text()
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def _text_digest() -> Column:
    return F.sha2(_normalised_text(), 256)


def _dedup_sort_key() -> Column:
    return F.struct(-F.length(sanitize_text()), F.isnull("doc_id"), "doc_id")
