import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import prose

BENCHMARK_ITEM = f"{prose(1, 30)}? {prose(2, 8)}."
CLEAN_DOCS = [(n, prose(n, 80)) for n in range(100, 300)]
# The insults are made up for this test.
TOXIC_DOCS = [(n, f"{prose(n, 80)} zorvax quibwit zorvax") for n in range(300, 340)]
EDGE_CASE_DOCS = [(1, None), (None, prose(3, 80)), (2, prose(4, 60_000))]
EXACT_DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (3, ""),
    (400, CLEAN_DOCS[1][1].replace(" ", "\n")),
]
NEAR_DUPLICATE_DOCS = [
    (401, CLEAN_DOCS[2][1] + " and more"),
    (402, CLEAN_DOCS[3][1].upper()),
]
CONTAMINATED_DOCS = [(403, f"{prose(5, 200)} {BENCHMARK_ITEM}")]


def write_tables(data_dir, rows, labels, benchmark_items):
    extra_cols = dict.fromkeys(["row", "key", "score", "leaks", "copy"], "mine")
    schemas = {
        "documents": {
            "doc_id": "int64",
            **dict.fromkeys(["text", "source", *extra_cols], "string"),
        },
        "labels": {"doc_id": "int64", "toxic": "int32"},
        "benchmark": {"item_id": "int64", "text": "string"},
    }
    docs = [
        (*row, ["web", "web", None][len(row[1] or "") % 3], *extra_cols.values())
        for row in rows
    ]
    for (name, schema), table_rows in zip(
        schemas.items(), (docs, labels, benchmark_items)
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in table_rows], pa.schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")


def test_each_filter_drops_expected_rows_and_mix_samples_the_remainder(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + EDGE_CASE_DOCS
        + EXACT_DUPLICATE_DOCS
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS
    )
    write_tables(
        tmp_path,
        rows,
        [(n, int(n >= 300)) for n in range(100, 335)],
        [(0, BENCHMARK_ITEM)],
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *filters, (_, mix_stage) = corpus_pipeline.STAGES

    for (name, stage), dropped in zip(
        filters,
        (TOXIC_DOCS, EXACT_DUPLICATE_DOCS, NEAR_DUPLICATE_DOCS, CONTAMINATED_DOCS),
        strict=True,
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert (
            filtered_df.schema == docs_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert sorted(
            row[:2] for row in docs_df.exceptAll(filtered_df).collect()
        ) == sorted(dropped)
        docs_df = filtered_df

    mixed_rows = [row[:2] for row in mix_stage(spark, docs_df, str(tmp_path)).collect()]
    assert len(set(mixed_rows)) < len(mixed_rows) and set(mixed_rows) < set(
        CLEAN_DOCS + EDGE_CASE_DOCS
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(tmp_path, [], [], [])

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
