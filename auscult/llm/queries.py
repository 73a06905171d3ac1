"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.decontamination import find_leaks, split_questions_and_answers
from auscult.llm.exact_dedup import find_exact_duplicates
from auscult.llm.html_extraction import extract_main_text
from auscult.llm.language_model import score_documents, train_language_model
from auscult.llm.mixing import mix_sources
from auscult.llm.near_dedup import find_near_duplicates
from auscult.llm.substring_dedup import remove_repeated_passages
from auscult.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from auscult.sources.catalog import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its length."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.75 on 5-word shingles."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "kept", F.expr("coalesce(doc_id = component_id, kept)")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and top-scoring item."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    top_match = F.expr(
        "get(leaks, int(array_position(leaks.score, array_max(leaks.score))) - 1)"
    )
    return (
        find_leaks(docs, load_benchmark_items(spark, data_dir))
        .withColumn("best", top_match)
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "size(leaks) AS n_items",
            "best.*",
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, train_language_model(docs)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, build_toxicity_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
