"""Near-duplicate detection with bottom-k MinHash sketches.

1. Compute a sketch for each document, and collapse identical shingle sets into one *node*.
2. Build an inverted index on each node's rarest sketch values (prefix filtering). Matching nodes
   overlap enough to still share a posting list, while boilerplate that makes up a minority of a
   text does not add it to any list.
3. Group posting lists with the same minimum node into a *neighbourhood*, so a document's full
   shingle set is shuffled a few times rather than once per list or pair. Split each neighbourhood
   into blocks of bounded size.
4. Compare tiles (pairs of blocks) with ``MinHash.link_tile``. The first pass compares each block
   only with its parent in a tree, which connects a large duplicate cluster in linear time. The
   second pass compares documents still outside their neighbourhood's largest component with all
   other members, so no edge is missed.

A text shorter than the shingle size produces one shingle. A null, empty or blank text produces
none and matches nothing. Duplicate rows are matched like any other duplicates, and exactly one row
per component is kept: the one with the smallest ``doc_id``, nulls last.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.llm.bloom import build_bloom_filter
from auscult.llm.components import connected_components, relabel
from auscult.llm.frames import (
    wrap_in_struct,
    document_key,
    keep_first_per_key,
    make_text_udf,
    row_tiebreak,
    store,
    sanitize_text,
)
from auscult.llm.minhash import SKETCH_SCHEMA, MinHash
from auscult.llm.words import WHITE_SPACE
from auscult.operators.joins import join_lookup
from auscult.tuning import get_shuffle_partitions


@dataclass(frozen=True)
class BlockSize:
    """Target block size and number of children per block. Neither affects the results."""

    documents: int = 192
    shingles: int = 500_000
    fanout: int = 32

    def blocks(self, doc_count: Column, shingle_count: Column) -> Column:
        required_blocks = F.ceil(
            F.greatest(doc_count / self.documents, shingle_count / self.shingles)
        )
        return F.least(required_blocks, doc_count)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Empty input
    returns no rows, and extra columns are ignored.
    """
    decisions = _compute_dedup_decisions(docs, minhash, block_size)
    return decisions.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Keep one row per component, with all its columns. Most retained texts are never shuffled."""
    decisions = _compute_dedup_decisions(docs, minhash, block_size)
    duplicates = store(
        decisions.where("NOT kept").select("key", "repeats_kept_row").distinct()
    )
    is_blank = F.btrim(sanitize_text(), F.lit(WHITE_SPACE)) == ""
    candidates, passthrough = build_bloom_filter(duplicates, "key").split(
        docs, document_key(), exempt=is_blank
    )
    deduplicated = keep_first_per_key(
        wrap_in_struct(candidates, key=document_key()), "key", row_tiebreak()
    )
    retained = deduplicated.join(
        duplicates.where("NOT repeats_kept_row"), "key", "left_anti"
    )
    return passthrough.union(retained.select("row.*"))


def _compute_dedup_decisions(
    docs: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    sketch_udf = make_text_udf(minhash.sketches, SKETCH_SCHEMA)
    sketches = store(
        docs.select(
            document_key().alias("key"), sketch_udf(sanitize_text()).alias("of")
        )
        .select("key", "of.*", F.monotonically_increasing_id().alias("node"))
        .withColumn(
            "place", F.struct(F.isnull("key.doc_id").alias("no_id"), "key", "node")
        )
    )
    nodes = store(
        keep_first_per_key(sketches.where("n_shingles > 0"), "fingerprint", "place")
    )
    members = _with_shingle_sets(
        _assign_neighbourhoods(nodes, block_size), docs, minhash
    )
    labels = _find_components(members, minhash, block_size)

    labelled_nodes = store(
        _with_component(nodes.select("node", "fingerprint", "place"), labels)
    )
    representatives = store(
        labelled_nodes.groupBy("component").agg(F.min("place").alias("best"))
    )
    with_representative = join_lookup(
        labelled_nodes, representatives, ["component"], small=False
    )
    doc_fingerprints = sketches.select("fingerprint", "key", "n_shingles", "place")
    return (
        join_lookup(
            doc_fingerprints,
            with_representative.select("fingerprint", "best"),
            ["fingerprint"],
            small=False,
        )
        .withColumn("best", F.coalesce("best", "place"))
        .selectExpr(
            "key",
            "n_shingles",
            "best.key.doc_id AS component_id",
            "place = best AS kept",
            "key = best.key AS repeats_kept_row",
        )
    )


def _assign_neighbourhoods(nodes: DataFrame, block_size: BlockSize) -> DataFrame:
    """Return one row per node and neighbourhood (``pivot``), with indexed values in ``listed``."""
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    posting_stats = store(
        postings.groupBy("value")
        .agg(F.count("*").alias("length"), F.min("node").alias("pivot"))
        .where("length > 1")
    )
    candidate_postings, _ = build_bloom_filter(posting_stats, "value").split(
        postings, "value"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("length"), "value")
    members = store(
        join_lookup(store(candidate_postings), posting_stats, ["value"], small=False)
        .where("pivot IS NOT NULL")
        .withColumn("rarity", F.row_number().over(frequency_window))
        .join(nodes.select("node", "key", "n_shingles", "least_overlap"), "node")
        .where("rarity >= least_overlap")
        .groupBy("node", "key", "n_shingles", "pivot")
        .agg(F.collect_list("value").alias("listed"))
    )
    num_blocks = block_size.blocks(F.count("*"), F.sum("n_shingles"))
    sizes = members.groupBy("pivot").agg(
        F.count("*").alias("size"), num_blocks.alias("blocks")
    )
    sizes = store(sizes.where("size > 1").drop("size"))
    return store(
        join_lookup(members, sizes, ["pivot"], small=False).where("blocks IS NOT NULL")
    )


def _with_shingle_sets(
    members: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each member's full shingle set, using a second scan that shuffles only member texts."""
    member_docs, _ = build_bloom_filter(members, "key").split(
        docs.select("doc_id", "text"), document_key()
    )
    texts = member_docs.select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    shingles = make_text_udf(minhash.packed_sets, "BINARY")(F.col("text"))
    shingle_sets = store(
        texts.dropDuplicates(["key"]).select("key", shingles.alias("shingles"))
    )
    return members.join(shingle_sets, "key").drop("key")


def _find_components(
    members: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        def compare_tile(tile: pa.Table) -> pa.Table:
            return minhash.link_tile(tile)

        tile_keys = ["pivot", "low", "high"]
        projected = tiles.select(
            *tile_keys, "block", "whole", "component", "listed", "shingles"
        )
        return projected.groupBy(*tile_keys).applyInArrow(
            compare_tile, "a BIGINT, b BIGINT"
        )

    labels = connected_components(
        find_edges(_build_parent_child_tiles(members, block_size.fanout))
    )
    unresolved = store(_with_component(members.where("blocks > 2"), labels))
    if unresolved.isEmpty():
        return labels
    merged = connected_components(
        find_edges(_build_all_pairs_tiles(unresolved, block_size))
    )
    return relabel(labels, "component", merged).unionByName(
        merged.join(labels, "node", "anti")
    )


def _build_parent_child_tiles(members: DataFrame, fanout: int) -> DataFrame:
    """Pair each block with its parent, so that no member is in more than ``fanout`` + 1 tiles."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    first_child = block * fanout + 1
    last_child = F.least((block + 1) * fanout, num_blocks - 1)
    as_parent = F.when(
        first_child <= last_child, F.sequence(first_child, last_child)
    ).otherwise(F.array())
    as_child = F.when((block > 0) | (num_blocks == 1), F.array(block)).otherwise(
        F.array()
    )
    return (
        members.withColumn("block", _assign_block(num_blocks))
        .withColumn("high", F.explode(F.concat(as_child, as_parent)))
        .selectExpr(
            "*", "node AS component", "true AS whole", f"(high - 1) DIV {fanout} AS low"
        )
    )


def _build_all_pairs_tiles(members: DataFrame, block_size: BlockSize) -> DataFrame:
    """Pair all blocks in each neighbourhood, skipping pairs within its largest component."""
    largest = F.max(F.struct("documents", "shingles", "component"))
    core_counts = largest["documents"], largest["shingles"]
    outer_counts = (
        F.sum("documents") - core_counts[0],
        F.sum("shingles") - core_counts[1],
    )
    layouts = store(
        members.groupBy("pivot", "component")
        .agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
        .groupBy("pivot")
        .agg(
            largest["component"].alias("core"),
            block_size.blocks(*core_counts).alias("core_blocks"),
            block_size.blocks(*outer_counts).alias("outer_blocks"),
        )
    )
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    block = F.when(in_core, outer_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block(outer_blocks)
    )
    num_partners = outer_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    return (
        join_lookup(members, layouts, ["pivot"])
        .where(outer_blocks > 0)
        .withColumn("block", block)
        .transform(_explode_partners, num_partners, block_size.fanout)
        .selectExpr(
            "*",
            "block = partner AS whole",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _explode_partners(members: DataFrame, partners: Column, fanout: int) -> DataFrame:
    """Explode each row into one row per ``partner`` index in ``[0, partners)``.

    Rows with more than ``fanout`` partners are first split into index ranges and repartitioned,
    so no single task has to write a shingle set once for every block of a very large group.
    """
    range_size = F.greatest(F.ceil(F.sqrt(partners)), F.lit(fanout))
    range_start = F.col("first")
    ranges = members.withColumn(
        "first", F.explode(F.sequence(F.lit(0), partners - 1, range_size))
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    repartitioned = ranges.where(partners > fanout).repartition(
        num_partitions, "pivot", "node", "first"
    )
    partner = F.explode(
        F.sequence(range_start, F.least(range_start + range_size, partners) - 1)
    )
    return (
        ranges.where(partners <= fanout)
        .union(repartitioned)
        .withColumn("partner", partner)
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), num_blocks)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
