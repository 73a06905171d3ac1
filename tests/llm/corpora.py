"""Synthetic text and small DataFrames for the corpus tests."""

import random
import re

from auscult.operators.relational import create_small_df

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    *"row key hash word bits rank salt count origin features probability prediction".split(),
    *["raw", "digest", "place", "node", "chunk", "a.b", "odd name"],
]


def prose(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bdfgklmnprst", k=4)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions: int = 3):
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    schema = ", ".join(
        [
            "doc_id BIGINT",
            "text STRING",
            *(f"`{name}` STRING" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_small_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(num_partitions)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_retained_rows(actual_df, expected_rows) -> None:
    """Assert that exactly the expected (doc_id, text) rows remain, with other columns unchanged."""
    assert actual_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )
