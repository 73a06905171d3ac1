"""Connected components for graphs of any size, using iterative graph contraction."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.frames import store
from auscult.operators.joins import join_lookup
from auscult.tuning import MAX_SINGLE_PARTITION_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each edge endpoint (``a``, ``b``), ignoring self-loops.

    A component's ID is one of its nodes. Each iteration merges every node into its lowest-ranked
    neighbour under a new random ordering, which shrinks even a long chain by a constant factor.
    Once at most ``spark.auscult.unsplitRows`` edges remain, a single task runs union-find on them.
    """
    edges = _normalize_edges(edges)
    leader_history = []
    while edges.count() > MAX_SINGLE_PARTITION_ROWS.of(edges.sparkSession):
        leaders = store(_select_leaders(edges, seed=len(leader_history)))
        edges = _normalize_edges(
            relabel(store(relabel(edges, "a", leaders)), "b", leaders)
        )
        leader_history.append(leaders)
    labels = store(
        edges.coalesce(1).mapInArrow(_union_find, "node BIGINT, component BIGINT")
    )
    for leaders in reversed(leader_history):
        labels = store(relabel(leaders, "component", labels))
    return labels.select("node", "component")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    labelled_df = join_lookup(df, lookup_df, [column], small=False)
    return labelled_df.withColumn(column, F.coalesce("label", column)).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return store(canonical_edges.where("a != b").distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    edge_leader = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("earlier")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("earlier", hash_node("earlier")).alias("component")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": list(map(find_root, parent))}
        )
