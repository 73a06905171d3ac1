"""Audit the replicas of a WARC archive with Merkle trees.

Each leaf covers a fixed byte range of a file. It hashes the range's bytes and, in order, the
records that start in it, so the trees of two replicas stay aligned even where one cannot be parsed.
Replicas are compared from the roots down, descending only into mismatched nodes. Every byte is
read once, and only hashes are shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from auscult.llm.files import split_into_byte_ranges, list_files, open_file
from auscult.llm.frames import store, union_all
from auscult.llm.warc_records import FileSplit
from auscult.operators.relational import as_schema

_LEAF_SCHEMA = """name STRING, replica STRING, node BIGINT, hash STRING, records ARRAY<STRUCT<
    offset: BIGINT, length: BIGINT, record_id: STRING, target_uri: STRING, digest: STRING>>"""
_REPORT_COLUMNS = (
    "scope name replica status start end hash record_id target_uri intact_in".split()
)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree settings. Roots are comparable if ``leaf_bytes`` and ``fanout`` match."""

    leaf_bytes: int = 64 << 10
    fanout: int = 16
    leaves_per_task: int = 256


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file and replica, with ``levels`` ordered from leaves to roots."""

    files: DataFrame
    levels: list[DataFrame]
    shape: TreeShape


def list_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """List the WARC files in each replica's directory, in the schema ``build_trees`` expects."""
    return union_all(
        list_files(spark, directory, "*.{warc,warc.gz}").withColumn(
            "replica", F.lit(replica)
        )
        for replica, directory in replica_dirs.items()
    )


def build_trees(files: DataFrame, shape: TreeShape = TreeShape()) -> MerkleForest:
    """Build Merkle trees for ``files`` (``replica``, ``name``, ``path``, ``length``).

    Files with the same name are copies of each other. Rows with a null in those columns are
    dropped, rows are deduplicated on (replica, name) keeping the smallest path, and other columns
    are ignored. Large files are split across tasks. An empty file has one empty leaf, and a record
    may be of any length.
    """
    if shape.fanout < 2:
        raise ValueError("a tree needs a fanout of at least 2")
    files = store(
        files.select("name", "replica", "path", F.col("length").cast("bigint"))
        .dropna()
        .groupBy("name", "replica")
        .agg(F.min(F.struct("path", "length")).alias("file"))
        .select("name", "replica", "file.*")
    )
    [max_length] = files.select(F.max("length")).first()
    levels = [store(_build_leaves(files, shape))]
    while shape.leaf_bytes * shape.fanout ** (len(levels) - 1) < (max_length or 0):
        levels.append(store(_build_parent_level(levels[-1], shape.fanout)))
    return MerkleForest(files, levels, shape)


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Report each file's status and locate any corruption. ``scope`` identifies the row type.

    - ``file``: each file in each replica with its root ``hash``. It is ``intact`` if more than
      half of the file's copies have that root, else it ``differs`` or is ``missing``.
    - ``range``: the offsets ``start`` to ``end`` of each leaf on which a replica ``differs`` from
      that majority. In a tie, such as between two replicas, all replicas are flagged.
    - ``record``: a record that is valid in the replicas ``intact_in``, and in this one is
      ``corrupt``, ``truncated``, ``moved`` to another offset, or replaced by another valid record:
      ``altered`` if the replacement has fewer votes, else ``disputed``. Checksums therefore break
      most ties.

    An empty archive produces no rows. Corruption shared by all replicas is not detected.
    """
    roots = forest.levels[-1].join(forest.files, ["name", "replica"])
    copies = F.map_from_entries(F.collect_list(F.struct("replica", "length")))
    mismatches = _find_mismatched_nodes(roots, copies)
    for level in reversed(forest.levels[:-1]):
        parents = mismatches.withColumnRenamed("node", "parent")
        children = level.withColumn("parent", F.expr(f"node DIV {forest.shape.fanout}"))
        mismatches = _find_mismatched_nodes(
            children.join(parents, ["name", "parent"]), F.first("copies")
        )
    leaves = store(forest.levels[0].join(mismatches, ["name", "node"]))
    findings = {
        "file": _compute_file_statuses(roots),
        "range": _find_mismatched_ranges(leaves, forest.shape.leaf_bytes),
        "record": _find_damaged_records(leaves),
    }
    reports = (df.withColumn("scope", F.lit(scope)) for scope, df in findings.items())
    return union_all(reports).select(*_REPORT_COLUMNS)


def _build_leaves(files: DataFrame, shape: TreeShape) -> DataFrame:
    leaf_bytes = shape.leaf_bytes
    schema = to_arrow_schema(as_schema(_LEAF_SCHEMA))

    def iter_leaves(task: dict) -> Iterator[dict]:
        records_by_leaf = defaultdict(list)
        with open_file(task["path"]) as file:
            split = FileSplit(file, task["start"], task["end"])
            for record in split.records():
                records_by_leaf[record["offset"] // leaf_bytes].append(record)
        for pos in range(0, max(len(split.data), 1), leaf_bytes):
            node = (task["start"] + pos) // leaf_bytes
            parts = [hashlib.sha256(split.data[pos : pos + leaf_bytes]).hexdigest()]
            parts += [
                f"{record['offset']}={record['digest']}"
                for record in records_by_leaf[node]
            ]
            digest = hashlib.sha256(" ".join(["leaf", *parts]).encode()).hexdigest()
            yield {
                **task,
                "node": node,
                "hash": digest,
                "records": records_by_leaf[node],
            }

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(list(iter_leaves(task)), schema)

    return split_into_byte_ranges(files, leaf_bytes * shape.leaves_per_task).mapInArrow(
        hash_partition, _LEAF_SCHEMA
    )


def _build_parent_level(level: DataFrame, fanout: int) -> DataFrame:
    """Combine child hashes into the next level of the tree.

    A single child's hash is propagated unchanged, so a root does not depend on the height of
    other trees.
    """
    hashes = F.sort_array(F.collect_list(F.struct("child", "hash")))["hash"]
    parent_hash = F.sha2(F.concat_ws(" ", F.lit("node"), hashes), 256)
    return (
        level.selectExpr(
            "name", "replica", f"node DIV {fanout} AS node", "node AS child", "hash"
        )
        .groupBy("name", "replica", "node")
        .agg(F.when(F.count("*") > 1, parent_hash).otherwise(hashes[0]).alias("hash"))
    )


def _find_mismatched_nodes(nodes: DataFrame, copies: Column) -> DataFrame:
    """Return nodes that differ or are missing across a file's ``copies`` (replica -> length)."""
    return store(
        nodes.groupBy("name", "node")
        .agg(copies.alias("copies"), F.collect_list("hash").alias("hashes"))
        .where("size(array_distinct(hashes)) > 1 OR size(hashes) < size(copies)")
        .drop("hashes")
    )


def _with_majority_vote(nodes: DataFrame, *keys: str) -> DataFrame:
    votes = F.count("*").over(Window.partitionBy(*keys, "hash"))
    return nodes.withColumn(
        "agrees", 2 * votes > F.count("*").over(Window.partitionBy(*keys))
    )


def _compute_file_statuses(roots: DataFrame) -> DataFrame:
    [replicas] = roots.select(F.collect_set("replica")).first()
    replica_col = F.explode(F.lit(replicas).cast("array<string>")).alias("replica")
    expected = roots.select("name").distinct().select("name", replica_col)
    return expected.join(
        _with_majority_vote(roots, "name"), ["name", "replica"], "left"
    ).selectExpr(
        "name",
        "replica",
        "CASE WHEN agrees THEN 'intact' WHEN NOT agrees THEN 'differs' ELSE 'missing' END status",
        "0 * length AS start",
        "length AS end",
        "hash",
    )


def _find_mismatched_ranges(leaves: DataFrame, leaf_bytes: int) -> DataFrame:
    hashes = F.map_from_entries(F.collect_list(F.struct("replica", "hash")))
    replica_hashes = (
        leaves.groupBy("name", "node")
        .agg(F.first("copies").alias("copies"), hashes.alias("hashes"))
        .selectExpr("*", "explode(map_keys(copies)) AS replica")
        .withColumn("hash", F.try_element_at("hashes", "replica"))
    )
    return (
        _with_majority_vote(replica_hashes, "name", "node")
        .where("NOT agrees")
        .selectExpr(
            "name",
            "replica",
            "'differs' AS status",
            f"node * {leaf_bytes} AS start",
            f"least((node + 1) * {leaf_bytes}, array_max(map_values(copies))) AS end",
            "hash",
        )
    )


def _find_damaged_records(leaves: DataFrame) -> DataFrame:
    records = leaves.select("name", "replica", "copies", F.inline("records"))
    versions = records.groupBy(
        "name", "offset", "length", "digest", "record_id", "target_uri"
    ).agg(
        F.sort_array(F.collect_set("replica")).alias("intact_in"),
        F.first("copies").alias("copies"),
    )
    versions = store(versions)

    def compute_max_votes(key: str, alias: str) -> DataFrame:
        """For each file and key, map every replica with such a record to its highest vote count."""
        votes = versions.selectExpr(
            "name", key, "size(intact_in) n", "explode(intact_in) replica"
        )
        max_votes = votes.groupBy("name", key, "replica").agg(F.max("n").alias("n"))
        entries = F.collect_list(F.struct("replica", "n"))
        return max_votes.groupBy("name", key).agg(
            F.map_from_entries(entries).alias(alias)
        )

    status = """CASE WHEN map_contains_key(anywhere, replica) THEN 'moved'
        WHEN try_element_at(here, replica) = size(intact_in) THEN 'disputed'
        WHEN map_contains_key(here, replica) THEN 'altered'
        WHEN `offset` + length > file_length THEN 'truncated' ELSE 'corrupt' END"""
    return (
        versions.join(compute_max_votes("offset", "here"), ["name", "offset"])
        .join(compute_max_votes("digest", "anywhere"), ["name", "digest"])
        .where(
            "size(intact_in) = array_max(concat(map_values(here), map_values(anywhere)))"
        )
        .selectExpr("*", "explode(copies) AS (replica, file_length)")
        .where("NOT array_contains(intact_in, replica)")
        .selectExpr(
            "name",
            "replica",
            f"{status} AS status",
            "`offset` AS start",
            "`offset` + length AS end",
            "digest AS hash",
            "record_id",
            "target_uri",
            "intact_in",
        )
    )
