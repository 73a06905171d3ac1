import unicodedata
from collections import Counter

import numpy as np
import pytest

from auscult.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from auscult.llm.wand import K1, B, BlockMaxIndex
from auscult.operators.relational import create_small_df
from tests.llm.corpora import assert_retained_rows, documents, prose

QUESTION = prose(1, 30)
ANSWER = prose(2, 10)
ESSAY = prose(3, 400)
BENCHMARK_ITEMS = [
    (1, QUESTION + "?", ANSWER),
    (1, QUESTION + "?", ANSWER),
    (2, ESSAY, None),
    (3, "Yes", "no"),
    (4, None, None),
    (None, prose(4, 6), ""),
    *[(n, prose(n, 25), prose(-n - 1000, 5)) for n in range(10, 30)],
]
CONTAMINATED_DOCS = [
    (1, f"{prose(5, 120)} {QUESTION}? {ANSWER}"),
    (2, QUESTION.upper().replace(" ", ",\n")),
    (3, f"{prose(6, 60_000)} {ESSAY} {QUESTION} {ANSWER}"),
    (None, prose(4, 6)),
    (None, prose(4, 6)),
]
CLEAN_DOCS = [
    (4, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
    (5, f"{prose(1, 9)} {prose(7, 100)} Yes no"),
    (6, None),
    (7, ""),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_small_df(
        spark, rows, "item_id BIGINT, question STRING, answer STRING"
    )


@pytest.mark.parametrize("index_words", [10_000, 400])
def test_detects_quoted_items_and_ignores_vocabulary_overlap(spark, index_words):
    leaks_df = find_leaks(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        items(spark),
        index_words=index_words,
    )

    assert {
        row.doc_id: [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in leaks_df.collect()
    } == {
        1: [(1, 1.0, 1.0)],
        2: [(1, 1.0, 0.0)],
        3: [(1, 1.0, 1.0), (2, 1.0, None)],
        None: [(None, 1.0, None)],
        **{doc_id: [] for doc_id, _ in CLEAN_DOCS},
    }


def test_detects_excerpt_of_long_item_at_any_offset(spark):
    words = ESSAY.split()
    excerpts = [words[105:295], *(words[start : start + 32] for start in range(369))]
    contaminated_rows = [
        (1, f"{prose(5, 50)} {' '.join(excerpt)} {prose(6, 50)}")
        for excerpt in excerpts
    ]
    clean_rows = [(2, " ".join(words[100:120])), (3, " ".join(sorted(words[105:295])))]

    assert_retained_rows(
        drop_contaminated(
            documents(spark, contaminated_rows + clean_rows), items(spark)
        ),
        clean_rows,
    )


def test_detects_item_with_one_word_substituted_inserted_or_deleted(spark):
    words = prose(8, 15).split()
    edits = [["other"], [], ["other", words[7]]]
    rows = [(n, " ".join(words[:7] + edit + words[8:])) for n, edit in enumerate(edits)]
    rows += [
        (3, " ".join(words[:8])),
        (4, " ".join(words[:7])),
        (5, " other ".join(words)),
    ]
    benchmark_df = items(spark, [*BENCHMARK_ITEMS, (5, " ".join(words), None)])
    leaks_df = find_leaks(documents(spark, rows), benchmark_df).select(
        "doc_id", "leaks.question_overlap"
    )

    assert dict(leaks_df.collect()) == {
        0: [14 / 15],
        1: [14 / 15],
        2: [1],
        3: [8 / 15],
        4: [],
        5: [],
    }


def test_drop_contaminated_retains_clean_rows(spark):
    assert_retained_rows(
        drop_contaminated(
            documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS), items(spark)
        ),
        CLEAN_DOCS,
    )


def test_detects_items_across_unicode_forms_and_unsegmented_scripts(spark):
    accented_text = prose(8, 20).replace("b", "é").replace("d", "ñ")
    # Synthetic text: Chinese characters with consecutive code points.
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E64)))
    rows = [
        (1, QUESTION.replace(" ", "\N{NO-BREAK SPACE}")),
        (2, QUESTION.replace(" ", "\N{ZERO WIDTH SPACE}\N{LINE SEPARATOR}")),
        (3, "".join(chr(ord(c) + 0xFEE0) if c != " " else c for c in QUESTION.upper())),
        (4, unicodedata.normalize("NFD", accented_text)),
        (5, f"{cjk_text[:45]}，{cjk_text[45:]}"),
        (6, cjk_text[::-1]),
    ]
    benchmark_df = items(
        spark, [*BENCHMARK_ITEMS, (5, accented_text, None), (6, cjk_text[30:60], None)]
    )
    leaks_df = find_leaks(documents(spark, rows), benchmark_df).select(
        "doc_id", "leaks.item_id"
    )

    assert dict(leaks_df.collect()) == {1: [1], 2: [1], 3: [1], 4: [5], 5: [6], 6: []}


def test_detects_every_item_in_full_benchmark_dump(spark):
    rows = [(n, prose(n, 5 + n % 20), prose(n + 10_000, n % 4)) for n in range(1000)]
    dump = " ".join(f"{question} {answer}" for _, question, answer in rows)

    [result_row] = find_leaks(
        documents(spark, [(1, dump)]), items(spark, rows)
    ).collect()

    assert [leak.item_id for leak in result_row.leaks] == list(range(1000))


def test_empty_inputs_produce_no_leaks(spark):
    assert_retained_rows(
        drop_contaminated(documents(spark, CONTAMINATED_DOCS), items(spark, [])),
        CONTAMINATED_DOCS,
    )
    assert find_leaks(documents(spark, []), items(spark)).collect() == []


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Why?\nBecause."), (2, "Just 1.5"), (3, None)]
    split_df = split_questions_and_answers(
        create_small_df(spark, rows, "item_id BIGINT, text STRING")
    )

    assert split_df.collect() == [
        (1, "One. Why?\n", "Because."),
        (2, "Just 1.5", ""),
        (3, "", ""),
    ]


@pytest.mark.parametrize("least_share", [0.05, 0.4, 0.9])
def test_wand_matches_exhaustive_bm25_scoring(least_share):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(3, 40)) % 200 for _ in range(1001)]
    terms, doc_freqs = np.unique(
        np.concatenate(list(map(np.unique, entries))), return_counts=True
    )
    idf = np.log(1 + (len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = np.zeros((len(entries), len(terms)))
    for row, entry in zip(weights, entries):
        for term_idx, tf in Counter(np.searchsorted(terms, entry)).items():
            row[term_idx] = (
                idf[term_idx]
                * tf
                * (K1 + 1)
                / (tf + K1 * (1 - B + B * len(entry) / 20))
            )
    query_term_mask = rng.random((300, len(terms))) < rng.random((300, 1)) ** 2
    expected_scores = query_term_mask @ (weights / weights.sum(axis=1, keepdims=True)).T

    index = BlockMaxIndex(entries, terms, idf, mean_length=20)
    query_ids, term_ids = np.nonzero(
        query_term_mask[:, np.argsort(index.term_numbers(terms))]
    )
    actual_scores = np.zeros_like(expected_scores)
    for query_id, entry, score in index.search(query_ids, term_ids, least_share):
        actual_scores[query_id, entry] += score

    not_borderline = abs(expected_scores - least_share) > 1e-4
    assert actual_scores.any()
    assert np.allclose(
        actual_scores[not_borderline],
        np.where(expected_scores > least_share, expected_scores, 0)[not_borderline],
        atol=1e-4,
    )
