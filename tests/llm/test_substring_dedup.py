import random
from collections import Counter
from itertools import groupby

from auscult.llm.substring_dedup import remove_repeated_passages
from auscult.llm.suffixes import iter_internal_nodes
from tests.llm.corpora import documents, prose, sorted_rows, split_words


def brute_force_substring_dedup(rows, width):
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        spans = (
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        yield doc_id, deduped_text, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ]


def assert_matches_brute_force(spark, rows, width, **size_options):
    result = remove_repeated_passages(
        documents(spark, rows), width, **size_options
    ).collect()
    actual = ((*row[:4], list(map(tuple, row.removed))) for row in result)
    assert sorted_rows(actual) == sorted_rows(brute_force_substring_dedup(rows, width))


def test_edge_case_rows_and_minimum_length_repeats(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (3, f"a {prose(1, 35)} b {prose(2, 34)} c"),
        (4, f"{prose(2, 34)} é " + prose(1, 35).replace(" ", "\t\n")),
        (5, prose(1, 35).upper()),
        (6, "la " * 36),
        (7, "do " * 35),
        (8, prose(3, 40)),
        (8, prose(3, 40)),
        (None, prose(4, 50)),
        (9, f"{prose(5, 60_000)} {prose(4, 40)} {prose(5, 36)}"),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_dense_overlapping_repeats_across_many_chunks(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "ab", "b"], k=rng.randrange(60))) for _ in range(60)
    ]

    assert_matches_brute_force(spark, list(enumerate(texts)), 8, chunk_bytes=300)


def test_extending_skewed_prefixes_does_not_change_result(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(n, n % 3)} {prose(-1, rng.choice([6, 9, 12, 12, 12]))} {prose(n % 7, n % 5)}"
        for n in range(10, 90)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 6, chunk_bytes=500, group_bytes=1200
    )


def test_empty_input_has_no_repeats(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_internal_nodes_branch_at_word_boundaries():
    leaves = [b"a b c ", b"a b cd ", b"a b ", b"a bb "]

    assert list(iter_internal_nodes(leaves)) == [(1, leaves[3:]), (2, leaves[:3])]
