"""Remove repeated passages using a word-level suffix tree partitioned by prefix.

A word counts as repeated if it is part of a maximal repeat of at least ``min_words`` words. These
repeats are the suffix tree's internal nodes that are deep enough and left-diverse, meaning their
leaves are preceded by different words.

1. Prefilter the suffixes, using 8 bytes each, to those whose leading words are left-diverse. Only
   these can start a maximal repeat, so only these are materialized as leaves with their text.
2. Group the leaves by prefix, lengthening the prefix wherever a group would not fit in memory.
3. Build each group's subtree in a single task. The depth of a leaf's parent is the length of the
   longest repeat starting at that leaf's position.
4. Cogroup the repeats with the source texts, stored in compressed chunks, and remove them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.arrays import covered, find_run_starts
from auscult.llm.frames import store, union_all, sanitize_text
from auscult.llm.suffixes import Suffixes, iter_internal_nodes, find_left_diverse_heads
from auscult.llm.words import Words, pieces
from auscult.operators.joins import join_lookup
from auscult.tuning import get_shuffle_partitions

_RESULT_SCHEMA = """doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
    removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    chunk_bytes: int = 4 << 20,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove all occurrences of any sequence of ``min_words`` words that appears more than once.

    For each input row, returns ``doc_id``, the remaining ``text`` (words joined by single spaces),
    ``n_words``, ``n_removed`` and the ``removed`` word ranges (end-exclusive). Words are split on
    ASCII whitespace and compared without normalization. A null or blank text has no words.
    Duplicate rows count as repeats of each other, empty input returns no rows, and extra columns
    are ignored.

    Each task holds ``chunk_bytes`` of text, a single larger text, or about ``group_bytes`` of
    leaves in memory. Neither setting affects the result. The prefilter shuffles one row per
    (chunk, group) pair, so increase both for terabyte-scale corpora.
    """
    chunks = store(_pack_chunks(docs, chunk_bytes))
    leaves = store(
        _build_suffix_leaves(chunks, min_words, _group_count(chunks, group_bytes))
    )
    num_groups = _group_count(leaves, group_bytes)
    bounded_leaves, spine_repeats = _lengthen_prefixes(leaves, group_bytes)
    subtree_repeats = (
        bounded_leaves.select("prefix", "chunk", "starts", "words")
        .withColumn("group", F.pmod("prefix", F.lit(num_groups)))
        .transform(_repartition_evenly, "group")
        .groupBy("group")
        .applyInArrow(
            _find_subtree_repeats, "chunk BIGINT, starts ARRAY<INT>, depth INT"
        )
    )
    repeats = store(
        union_all([subtree_repeats, *spine_repeats])
        .where(F.col("depth") >= min_words)
        .select("chunk", F.explode("starts").alias("start"), "depth")
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(repeats.groupBy("chunk"))
        .applyInArrow(_remove_repeats, _RESULT_SCHEMA)
    )


def _pack_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for row_slice in pieces(batch["text"], chunk_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write(batch[row_slice])
                payload = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"documents": [payload], "bytes": [batch[row_slice].nbytes]}
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    chunks = texts.mapInArrow(serialize_chunks, "documents BINARY, bytes BIGINT")
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _unpack_chunk(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _group_count(rows: DataFrame, group_bytes: int) -> int:
    [total_bytes] = rows.select(F.sum("bytes")).first()
    return max(
        math.ceil((total_bytes or 0) / group_bytes),
        2 * get_shuffle_partitions(rows.sparkSession),
    )


def _repartition_evenly(rows: DataFrame, number: str) -> DataFrame:
    """Spread groups evenly across partitions by id, avoiding the skew of hash partitioning."""
    with_int_id = rows.withColumn(number, F.col(number).cast("int"))
    return with_int_id.repartitionById(
        get_shuffle_partitions(rows.sparkSession), number
    )


def _build_suffix_leaves(
    chunks: DataFrame, min_words: int, num_buckets: int
) -> DataFrame:
    """Return the suffixes that can start a maximal repeat, merging identical ones in each chunk."""

    def emit_left_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, payload in zip(
                batch["chunk"].to_pylist(), batch["documents"]
            ):
                suffixes = Suffixes(
                    _unpack_chunk(payload)["text"], min_words, num_buckets
                )
                bucket_ids, records = suffixes.left_contexts(seed=chunk_id)
                chunk_ids = np.full(len(bucket_ids), chunk_id)
                yield pa.record_batch(
                    {"bucket": bucket_ids, "chunk": chunk_ids, "records": records}
                )

    def filter_left_diverse(rows: pa.Table) -> pa.Table:
        heads, row_indices = find_left_diverse_heads(
            rows["bucket"][0].as_py(), rows["records"].to_pylist()
        )
        return pa.table({"chunk": rows["chunk"].take(row_indices), "head": heads})

    def materialize_leaves(chunk: pa.Table, selected_heads: pa.Table) -> pa.Table:
        suffixes = Suffixes(
            _unpack_chunk(chunk["documents"][0])["text"], min_words, num_buckets
        )
        leaves = suffixes.leaves(selected_heads["head"].to_numpy())
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(leaves)),
                "starts": pa.array(leaves.values(), pa.list_(pa.int32())),
                "words": pa.array(list(leaves), pa.string()),
            }
        )

    heads = store(
        chunks.mapInArrow(
            emit_left_contexts, "bucket BIGINT, chunk BIGINT, records BINARY"
        )
        .transform(_repartition_evenly, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_left_diverse, "chunk BIGINT, head BIGINT")
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(heads.groupBy("chunk"))
        .applyInArrow(
            materialize_leaves, "chunk BIGINT, starts ARRAY<INT>, words STRING"
        )
        .withColumns(
            {
                "leaf": F.monotonically_increasing_id(),
                "bytes": F.octet_length("words") + 4 * F.size("starts"),
                "prefix": _prefix_hash(F.lit(min_words)),
            }
        )
    )


def _lengthen_prefixes(
    leaves: DataFrame, group_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return leaves in prefix groups that fit in memory, and the repeats found while splitting.

    In each oversized group, one random leaf is chosen as the reference (the *spine*). Every other
    leaf's prefix is extended through the first word where it diverges from the spine. This skips a
    passage of any length in one iteration, even one shared by a third of all texts, and nodes on
    the spine need no subtree task.
    """
    bounded_leaves, repeats = [], []
    while True:
        oversized = store(
            leaves.groupBy("prefix")
            .agg(
                F.sum("bytes").alias("bytes"),
                F.min_by("leaf", F.xxhash64("leaf")).alias("leaf"),
            )
            .where(F.col("bytes") > group_bytes)
        )
        if oversized.isEmpty():
            return union_all([*bounded_leaves, leaves]), repeats
        spines = store(leaves.join(oversized, "leaf", "left_semi"))
        spine_lookup = spines.selectExpr(
            "prefix", "leaf AS spine", "words AS spine_words"
        )
        with_spine = join_lookup(leaves, spine_lookup, ["prefix"])
        bounded_leaves.append(with_spine.where("spine IS NULL").select(*leaves.columns))
        depth = _common_prefix_length("words", "spine_words").alias("depth")
        branches = store(
            with_spine.where("leaf != spine").select(*leaves.columns, depth)
        )

        max_depths = branches.groupBy("prefix").agg(F.max("depth").alias("depth"))
        duplicate_spines = spines.where("size(starts) > 1").withColumn(
            "depth", _word_count("words")
        )
        for matches in (branches, spines.join(max_depths, "prefix"), duplicate_spines):
            repeats.append(matches.select("chunk", "starts", "depth"))
        leaves = (
            branches.where(F.col("depth") < _word_count("words"))
            .withColumn("prefix", _prefix_hash(F.col("depth") + 1))
            .drop("depth")
        )


def _prefix_hash(num_words: Column) -> Column:
    return F.xxhash64(
        F.call_function("substring_index", F.col("words"), F.lit(" "), num_words)
    )


def _word_count(words_col: str) -> Column:
    return F.size(F.split(words_col, " ")) - 1


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    matches = F.zip_with(
        F.split(left_col, " "),
        F.split(right_col, " "),
        lambda x, y: x.eqNullSafe(y) & (x != ""),
    )
    return (F.array_position(matches, False) - 1).cast("int")


def _find_subtree_repeats(group: pa.Table) -> pa.Table:
    """Return, for each leaf, the depth of the deepest node it shares with another suffix."""
    leaves = group["words"].cast(pa.binary()).to_pylist()
    counts = group["starts"].combine_chunks().value_lengths().to_pylist()
    subtrees = defaultdict(lambda: defaultdict(int))
    for prefix, leaf, count in zip(group["prefix"].to_pylist(), leaves, counts):
        subtrees[prefix][leaf] += count
    depths = defaultdict(int)
    for occurrences in subtrees.values():
        for depth, children in iter_internal_nodes(list(occurrences)):
            depths.update(dict.fromkeys(children, depth))
        depths.update(
            {leaf: leaf.count(b" ") for leaf, n in occurrences.items() if n > 1}
        )
    depth_array = pa.array([depths[leaf] for leaf in leaves], pa.int32())
    return group.select(["chunk", "starts"]).append_column("depth", depth_array)


def _remove_repeats(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
    documents = _unpack_chunk(chunk["documents"][0])
    words = Words.of(documents["text"])
    starts = repeats["start"].to_numpy()
    is_repeated = covered(
        len(words.codes), starts, starts + repeats["depth"].to_numpy()
    )
    retained_words = words.where(~is_repeated)
    doc_indices = words.owners()

    run_starts = find_run_starts(2 * doc_indices + is_repeated)
    run_ends = run_starts + np.diff(run_starts, append=len(is_repeated))
    run_starts, run_ends = (
        run_starts[is_repeated[run_starts]],
        run_ends[is_repeated[run_starts]],
    )
    doc_offsets = words.bounds[doc_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [run_starts - doc_offsets, run_ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": retained_words.joined(),
            "n_words": words.counts(),
            "n_removed": words.counts() - retained_words.counts(),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(run_starts, words.bounds), spans
            ),
        }
    )
