import hashlib

from auscult.llm.bloom import build_duplicate_key_filter
from auscult.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from auscult.tuning import BROADCAST_BYTES
from tests.llm.corpora import assert_retained_rows, documents, prose, sorted_rows

LONG_TEXT = prose(0, 100_000)
ROWS = [
    (1, "a b"),
    (2, " a\t\x0b\x0cb\r\n"),
    (3, "a\xa0b"),
    (4, "A b"),
    (6, "tie "),
    (5, "ti e"),
    (None, " tie"),
    (7, None),
    (8, ""),
    (9, " "),
    (10, "twice"),
    (10, "twice"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    result = find_exact_duplicates(documents(spark, ROWS)).collect()

    assert sorted_rows(row[:4] for row in result) == sorted_rows(
        [
            *[(1, 2, 2, False), (2, 2, 2, True)],
            *[(5, 5, 3, True), (6, 5, 3, False), (None, 5, 3, False)],
            *[(7, 9, 3, False), (8, 9, 3, False), (9, 9, 3, True)],
            *[(10, 10, 2, True), (10, 10, 2, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 11, 12)],
        ]
    )
    assert {r.text_sha256 for r in result if r.keep_id == 2} == {
        hashlib.sha256(b"ab").hexdigest()
    }


def test_deduplication_is_unaffected_by_bloom_filter_saturation(spark, settings):
    expected_rows = {row for row in ROWS if row[0] in (2, 3, 4, 5, 9, 10, 11, 12)}

    assert_retained_rows(drop_exact_duplicates(documents(spark, ROWS)), expected_rows)
    settings(BROADCAST_BYTES.setting, "0")
    assert_retained_rows(drop_exact_duplicates(documents(spark, ROWS)), expected_rows)


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    duplicates_df = spark.range(0, 60_000, 100).union(
        spark.range(20_000).selectExpr("0L AS id")
    )
    df = spark.range(60_000, numPartitions=3).union(duplicates_df)

    candidates_df, _ = build_duplicate_key_filter(df, "id").split(df, "id")
    candidate_ids = {row.id for row in candidates_df.distinct().collect()}

    assert candidate_ids >= set(range(0, 60_000, 100))
    assert len(candidate_ids) < 600 + 0.01 * 60_000


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
