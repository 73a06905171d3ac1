import numpy as np
import pytest

from auscult.llm import token_counts
from auscult.llm.files import list_files
from auscult.llm.token_counts import count_tokens
from auscult.operators.relational import create_small_df
from tests.llm.corpora import sorted_rows

SEPARATOR_TOKEN_ID = 0x0102
FILES_SCHEMA = "path STRING, length BIGINT, start STRING, block STRING"


def make_token_bytes(doc_lengths, dtype):
    # Two consecutive 0x0201 tokens contain the separator's bytes at an unaligned offset.
    return np.array(
        [t for n in doc_lengths for t in [*[0x0201] * n, SEPARATOR_TOKEN_ID]], dtype
    ).tobytes()


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), (">u4", 1000)])
def test_counts_match_document_lengths_regardless_of_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_SLICE", 5)
    doc_lengths = [
        0,
        5,
        6,
        7,
        0,
        0,
        3000,
        *np.random.default_rng(0).integers(0, 20, 100).tolist(),
    ]
    (tmp_path / "a b+%.bin").write_bytes(make_token_bytes(doc_lengths, dtype))
    files_df = list_files(spark, str(tmp_path))

    counts_df = count_tokens(files_df, SEPARATOR_TOKEN_ID, dtype, block_tokens).drop(
        "path"
    )

    assert files_df.first().name == "a b+%.bin"
    assert sorted(counts_df.collect()) == [
        (index, sum(doc_lengths[:index]) + index, n, True)
        for index, n in enumerate(doc_lengths)
    ]


def test_handles_truncated_empty_duplicate_and_null_files(spark, tmp_path):
    contents = {
        "cut": make_token_bytes([2, 9], "<u2")[:-3],
        "open": b"\0\0" * 8,
        "empty": b"",
        "byte": b"x",
    }
    rows = [(None, 4, "", ""), (str(tmp_path / "unknown"), None, "", "")]
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        rows += [(str(tmp_path / name), len(content), "", "")] * 2

    counts_df = count_tokens(
        create_small_df(spark, rows, FILES_SCHEMA), SEPARATOR_TOKEN_ID, block_tokens=4
    )

    assert sorted_rows(counts_df.collect()) == [
        (str(tmp_path / "cut"), 0, 0, 2, True),
        (str(tmp_path / "cut"), 1, 3, 8, False),
        (str(tmp_path / "open"), 0, 0, 8, False),
    ]


def test_empty_file_list_returns_no_documents(spark):
    assert (
        count_tokens(
            create_small_df(spark, [], FILES_SCHEMA), SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        count_tokens(create_small_df(spark, [], FILES_SCHEMA), 70_000)
