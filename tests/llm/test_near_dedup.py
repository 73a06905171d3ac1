import math
import random
from itertools import combinations

import numpy as np
import pytest

from auscult.llm.components import connected_components
from auscult.llm.minhash import MinHash
from auscult.llm.near_dedup import BlockSize, drop_near_duplicates, find_near_duplicates
from auscult.tuning import BROADCAST_BYTES, MAX_SINGLE_PARTITION_ROWS
from tests.llm.corpora import (
    assert_retained_rows,
    documents,
    prose,
    sorted_rows,
    split_words,
)

LONG_TEXT = prose(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two Words"),
    (5, "two\twords "),
    (6, "É"),
    (7, "é"),
    (8, prose(1, 30)),
    (8, prose(1, 30)),
    (8, prose(2, 30)),
    (None, prose(1, 30)),
    (None, prose(3, 30)),
    (10, prose(4, 500) + " " + LONG_TEXT),
    (9, LONG_TEXT),
    (11, prose(0, 30_000)),
]


def brute_force_near_dedup(rows):
    shingles, component = {}, {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        component[doc_id] = doc_id
    for a, b in combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = {node: low if c == high else c for node, c in component.items()}
    return [(node, len(shingles[node]), c, node == c) for node, c in component.items()]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("fanout", [2, BlockSize.fanout])
def test_components_match_brute_force_when_groups_span_many_blocks(spark, fanout):
    rng, chain = random.Random(0), [prose(1, 300)]
    while len(chain) < 25:
        chain.append(apply_random_edits(chain[-1], 8, rng))
    variants = [
        apply_random_edits(prose(2, 150), rng.randrange(1, 6), rng) for _ in range(120)
    ]
    boilerplate = [prose(3, 60) + " " + prose(100 + n, n // 2) for n in range(60)]
    at_threshold = [prose(n, 4 + size) for n in (4, 40, 400) for size in (4 * n, 3 * n)]
    below_threshold = [
        prose(n, 4 + size) for n in (5, 50, 500) for size in (4 * n, 3 * n - 1)
    ]
    texts = (
        chain
        + variants
        + boilerplate
        + at_threshold
        + below_threshold
        + [prose(6, 40)] * 100
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    result_df = find_near_duplicates(
        documents(spark, rows), block_size=BlockSize(8, fanout=fanout)
    )

    assert sorted_rows(result_df.collect()) == sorted_rows(brute_force_near_dedup(rows))


def test_every_edge_case_row_is_labeled(spark):
    assert sorted_rows(
        find_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    ) == sorted_rows(
        [
            *[(blank_id, 0, blank_id, True) for blank_id in (1, 2, 3)],
            *[(4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True), (7, 1, 7, True)],
            *[(8, 26, 8, True), (8, 26, 8, False), (None, 26, 8, False)],
            *[(8, 26, 8, True), (None, 26, None, True)],
            *[(9, 59_996, 9, True), (10, 60_496, 9, False), (11, 29_996, 11, True)],
        ]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    dropped = {EDGE_CASE_ROWS[index] for index in (4, 10, 12)}

    assert_retained_rows(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)),
        set(EDGE_CASE_ROWS) - dropped,
    )


def test_duplicate_blank_rows_are_retained_when_filter_is_saturated(spark, settings):
    settings(BROADCAST_BYTES.setting, "0")
    blanks = [(1, None), (2, " ")] * 2
    duplicates = [(n, "copy") for n in range(10, 400)]

    assert_retained_rows(
        drop_near_duplicates(documents(spark, blanks + duplicates)),
        [*blanks, duplicates[0]],
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("union", [4, 96, 100, 200, 4000])
def test_sketch_false_negative_rate_is_bounded_at_threshold(union):
    minhash, intersection = MinHash(), union * 3 // 4
    k = min(minhash.sketch_size, union)
    min_overlap = minhash.least_overlap(np.array([intersection, union])).max()
    num_misses = sum(
        math.comb(intersection, n) * math.comb(union - intersection, k - n)
        for n in range(min_overlap)
    )

    assert num_misses / math.comb(union, k) < minhash.miss_chance


def test_graph_exceeding_single_partition_limit_is_contracted_first(spark, settings):
    settings(MAX_SINGLE_PARTITION_ROWS.setting, "100")
    chain_df = spark.range(150).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1000, 1040).selectExpr("id AS a", "1020L AS b")

    labels = dict(connected_components(chain_df.union(star_df)).collect())

    assert set(labels) == {*range(151), *range(1000, 1040)}
    assert {(node < 1000, label) for node, label in labels.items()} == {
        (True, labels[0]),
        (False, labels[1000]),
    }
    assert labels[0] != labels[1000]
