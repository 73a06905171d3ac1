import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auscult.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpora import CONFLICTING_COLUMNS, documents


@pytest.fixture
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9990 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'ten chars.' AS text", source_expr
    )


def test_copy_counts_match_inverse_poisson_cdf_per_source(corpus):
    rates = {"web": 5000 / 9000, "books": 3000 / 990, None: 2000 / 10}
    hashed_df = corpus.select(
        "doc_id", "source", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    expected = []
    for doc_id, source, row_hash in hashed_df.collect():
        residual = row_hash % 2**64 / 2**64
        rate = rates[source]
        copy = 0
        while (
            residual := residual
            - math.exp(copy * math.log(rate) - rate - math.lgamma(copy + 1))
        ) >= 0:
            expected.append((doc_id, copy))
            copy += 1

    mixed_rows = mix_sources(
        corpus, {"web": 5, "books": 3, None: 2, "absent": 9}
    ).collect()

    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == expected
    expected_counts = {"web": 5000, "books": 3000, None: 2000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected_counts, rel=0.08
    )


def test_order_is_global_and_independent_of_partitioning(corpus, settings):
    mixed_rows = mix_sources(corpus).collect()
    settings("spark.sql.shuffle.partitions", "13")

    assert mix_sources(corpus.repartition(3)).collect() == mixed_rows
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    assert len({row.source for row in mixed_rows[:300]}) == 3


def test_heavily_duplicated_row_does_not_skew_partitions(spark, corpus):
    duplicates_df = spark.range(5000).selectExpr(
        "bigint(NULL)", "'ten chars.'", "'mirror'"
    )
    skewed_df = corpus.union(duplicates_df)
    weights = {"web": 1, "mirror": 9}

    mixed_df = mix_sources(skewed_df, weights, epochs=2)
    mixed_rows = mixed_df.select(
        "*", F.spark_partition_id().alias("partition")
    ).collect()
    partition_sizes = Counter(
        row.partition for row in mixed_rows if row.source == "mirror"
    ).values()

    assert len(partition_sizes) >= 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)
    repartitioned_df = mix_sources(skewed_df.repartition(3), weights, epochs=2)
    assert list(map(tuple, repartitioned_df.collect())) == [
        row[:-1] for row in mixed_rows
    ]


def test_source_of_identical_rows_is_sampled_at_its_weight(spark, corpus):
    duplicates_df = spark.range(5000).selectExpr("-1L", "'ten chars.'", "'mirror'")

    mixed_df = mix_sources(corpus.union(duplicates_df), {"web": 5, "mirror": 1})

    expected = {"web": 12_500, "mirror": 2500}
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        expected, rel=0.08
    )


def test_default_shares_are_proportional_to_sqrt_of_length(spark):
    rows = [("x" * 900, "web"), ("x" * 100, None), (None, "blank"), ("", "blank")]
    rates_df = compute_sampling_rates(
        spark.createDataFrame(rows, "text STRING, source STRING"), epochs=2
    )

    assert {
        row.source: (row.share, round(row.rate, 3)) for row in rates_df.collect()
    } == {
        "web": (0.75, 1.667),
        None: (0.25, 5.0),
        "blank": (0.0, 0.0),
    }


def test_preserves_columns_of_edge_case_rows_and_drops_unlisted_sources(spark):
    rows = [
        (1, "x" * 200_000),
        (None, "a"),
        (2, None),
        (3, "b"),
        (3, "b"),
        (4, "other"),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "IF(doc_id = 4, 'b', 'a') source", "'' copy"
    )

    mixed_df = mix_sources(docs_df, {"a": 1}, epochs=20)
    mixed_rows = mixed_df.collect()

    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    assert {row[:-3] for row in mixed_rows} == {
        (*row, *CONFLICTING_COLUMNS) for row in rows[:5]
    }
    first_copies = Counter(row.doc_id for row in mixed_rows if row.copy == 0)
    assert first_copies == {1: 1, None: 1, 2: 1, 3: 2}
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)


def test_empty_corpus_or_weights_return_empty_mix(corpus):
    assert mix_sources(corpus.limit(0)).isEmpty()
    assert mix_sources(corpus, {}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(corpus, {"web": -1})
