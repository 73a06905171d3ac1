"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and reweight.

Each stage consumes the output of the previous one. Filter stages preserve all input columns,
regardless of their names; the mixing stage adds ``copy`` and ``shuffle_key``. Null text is treated
as empty, identical rows are treated as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from auscult.llm.decontamination import drop_contaminated
from auscult.llm.exact_dedup import drop_exact_duplicates
from auscult.llm.mixing import mix_sources
from auscult.llm.near_dedup import drop_near_duplicates
from auscult.llm.queries import (
    load_benchmark_items,
    read_corpus_table,
    build_toxicity_model,
)
from auscult.llm.toxicity import drop_toxic
from auscult.sources.filesystem import StoragePath
from auscult.sources.workspace import create_scratch_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring above 0.5."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at a 75% shingle similarity threshold and keep the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its length."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared scratch space and deleted once the next stage finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    last_output_path = None
    for stage_name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{stage_name}")
        if last_output_path:
            StoragePath(spark, last_output_path).remove()
        last_output_path = f"{scratch_dir}/{stage_name}"
        docs = spark.read.parquet(last_output_path)
    return docs
