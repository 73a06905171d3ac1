"""Count tokens per document in flat, unindexed token files.

Each file is a raw array of token ids in which a separator id terminates each document. Blocks are
scanned for separators independently. A prefix scan over one summary row per block then computes
the number of documents before each block and the start offset of its first document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.files import split_into_byte_ranges, open_file
from auscult.llm.frames import store
from auscult.operators.joins import join_lookup
from auscult.operators.ordering import with_running_totals, with_previous_row

BLOCKS_PER_SLICE = 1024

_DOCUMENT_ENDS_SCHEMA = "path STRING, block BIGINT, place BIGINT, start BIGINT, end BIGINT, terminated BOOLEAN"


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 4 << 20
) -> DataFrame:
    """Return one row per document in ``files`` (``path``, ``length``), read as NumPy ``dtype``.

    Output columns are ``path``, ``doc_index`` (zero-based within the file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``terminated``. A document may span any
    number of blocks, and two consecutive separators produce an empty document. Tokens after the
    last separator form an unterminated document; a trailing partial token is ignored.

    An empty file or table returns no rows. Rows with a null path or length are skipped, duplicate
    paths are read once, and extra columns are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} does not fit in {dtype}")

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            with open_file(block["path"]) as file:
                data = file.read_at(block["end"] - block["start"], block["start"])
            if len(data) < block["end"] - block["start"]:
                raise EOFError(f"{block['path']} is shorter than it was listed")
            tokens = np.frombuffer(data, dtype)
            block_offset = block["start"] // token_bytes
            ends = np.flatnonzero(tokens == separator)
            if block["end"] == block["length"] and tokens[-1] != separator:
                ends = np.append(ends, len(tokens))
            local_indices = np.arange(len(ends))
            yield pa.record_batch(
                {
                    "path": pa.repeat(block["path"], len(ends)),
                    "block": np.full(len(ends), block_offset // block_tokens),
                    "place": local_indices,
                    "start": pa.array(
                        block_offset + np.roll(ends, 1) + 1, mask=local_indices == 0
                    ),
                    "end": block_offset + ends,
                    "terminated": ends < len(tokens),
                }
            )

    aligned_length = F.max(F.col("length") - F.col("length") % token_bytes).alias(
        "length"
    )
    valid_files = (
        files.where("path IS NOT NULL")
        .groupBy("path")
        .agg(aligned_length)
        .where("length > 0")
    )
    doc_ends = store(
        split_into_byte_ranges(valid_files, block_tokens * token_bytes).mapInArrow(
            scan_blocks, _DOCUMENT_ENDS_SCHEMA
        )
    )
    start = F.coalesce("start", "carried_start")
    return join_lookup(
        doc_ends, store(_compute_block_carryover(doc_ends)), ["path", "block"]
    ).select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("doc_index"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _compute_block_carryover(doc_ends: DataFrame) -> DataFrame:
    """Compute each block's preceding document count and the start offset of its first document.

    The prefix scan runs within each slice first, then across slices.
    """
    slice_id = F.expr(f"block DIV {BLOCKS_PER_SLICE}")
    summaries = store(
        doc_ends.groupBy("path", "block").agg(
            F.count("*").alias("documents"), F.max("end").alias("last_end")
        )
    )
    with_previous = with_previous_row(
        summaries.withColumn("slice", slice_id), ["path"], "block", ["last_end"]
    )
    with_totals = with_running_totals(
        with_previous.withColumn("slice", slice_id), ["path"], "block", ["documents"]
    )
    return with_totals.selectExpr(
        "path",
        "block",
        "documents_before",
        "coalesce(previous.last_end + 1, 0) AS carried_start",
    )
