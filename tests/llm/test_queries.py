import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from auscult.llm import queries, queries_sql
from tests.llm.corpora import sorted_rows


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["exact", "near", "passages"],
)
def test_deduplication_matches_sql(spark, regular_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{regular_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        result_df = query(spark, regular_dir)

        assert result_df.columns == expected.columns
        assert sorted_rows(result_df.collect()) == sorted_rows(expected.fetchall())


def test_benchmark_leaks_counts_items_contained_in_each_document(spark, regular_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, table(regular_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in table(regular_dir, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }

    leaks_df = queries.benchmark_leaks(spark, regular_dir)

    assert any(expected.values())
    assert dict(leaks_df.select("doc_id", "n_items").collect()) == expected


def test_toxicity_model_has_high_f1_on_held_out_labels(spark, regular_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(regular_dir, "labels")}

    scores = queries.toxicity_scores(spark, regular_dir).collect()
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]

    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores
    )
    true_positives = held_out.count((1, 1))
    errors = held_out.count((0, 1)) + held_out.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.8


def test_every_word_of_every_document_is_scored(spark, tiny_dir):
    scores = queries.pseudo_likelihoods(spark, tiny_dir).collect()

    assert {row.doc_id: row.n_tokens for row in scores} == {
        row["doc_id"]: len(row["text"].split()) for row in table(tiny_dir, "documents")
    }
    assert all(row.pseudo_perplexity > 1 for row in scores if row.n_tokens)


def test_page_texts_extracts_blocks_from_article_element(spark, regular_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    texts = queries.page_texts(spark, regular_dir).collect()

    assert {row.page_id: row.text for row in texts} == {
        row["page_id"]: extract_article_text(row["html"])
        for row in table(regular_dir, "pages")
    }
    assert all(row.n_chars == len(row.text) for row in texts)
