"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page once into its text blocks and its *shape*, the union-free regular expression
   of its token stream.
2. Aggregate per-slot statistics over the distinct pages of each host and shape. Partitioning by
   text hash and partial aggregation avoid skew, even if one host has a third of all pages.
3. Align each host's shapes incrementally into a wrapper, then select the article slots for each
   of the host's layouts.
4. Filter each page to the blocks in its shape's article slots.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from auscult.llm.article_slots import find_article_slots
from auscult.llm.frames import make_text_udf, store, sanitize_text
from auscult.llm.html_pages import read_page
from auscult.llm.wrappers import Term, unify
from auscult.operators.joins import join_lookup
from auscult.operators.relational import as_schema

SHAPES_PER_WRAPPER = 200

_PAGE_SCHEMA = (
    "shape STRING, blocks ARRAY<STRUCT<slot: INT, text: STRING, linked: INT>>"
)
_WRAPPER_SCHEMA = "host STRING, wrapper STRING, shapes ARRAY<STRUCT<shape_id: STRING, slots: ARRAY<INT>>>"
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, shapes_per_wrapper: int = SHAPES_PER_WRAPPER
) -> DataFrame:
    """Map each page (``page_id``, ``url``, ``html``) to its ``page_id``, ``url`` and main ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null or empty HTML, or a page without an article, yields empty text.
    Pages without a host share one wrapper, duplicate rows are preserved, empty input returns no
    rows, and extra columns are ignored.
    """
    parsed = parse_pages(pages)
    article_slots = store(
        infer_wrappers(parsed, shapes_per_wrapper).select(F.inline("shapes"))
    )
    article_blocks = F.filter(
        "blocks", lambda block: F.array_contains("slots", block["slot"])
    )
    text = F.coalesce(F.array_join(article_blocks["text"], "\n\n"), F.lit(""))
    blocks = parsed.select("page_id", "url", "shape_id", "blocks")
    return join_lookup(blocks, article_slots, ["shape_id"]).select(
        "page_id", "url", text.alias("text")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``host``, ``shape`` and ``blocks``; ``shape_id`` hashes host and shape."""
    page_type = to_arrow_type(as_schema(_PAGE_SCHEMA))

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        parsed = map(read_page, html_batch.to_pylist())
        return pa.array(
            [(shape.to_json(), blocks) for shape, blocks in parsed], page_type
        )

    host = F.lower(F.regexp_extract(F.trim(sanitize_text("url")), _HOST_PATTERN, 1))
    page = make_text_udf(parse_batch, _PAGE_SCHEMA)(sanitize_text("html"))
    return store(
        pages.select(
            "page_id", "url", host.alias("host"), page.alias("page")
        ).selectExpr(
            "page_id",
            "url",
            "host",
            "md5(concat(host, page.shape)) AS shape_id",
            "page.*",
        )
    )


def infer_wrappers(
    parsed: DataFrame, shapes_per_wrapper: int = SHAPES_PER_WRAPPER
) -> DataFrame:
    """Return each wrapper's ``host``, its expression, and the article slots of its ``shapes``.

    A host with more than ``shapes_per_wrapper`` shapes is split across several wrappers, so every
    shape is aligned while task size stays independent of host size.
    """
    shapes = store(
        parsed.select("shape_id", "host", "shape")
        .distinct()
        .join(_summarize_slots(parsed), "shape_id")
    )
    wrapper_counts = shapes.groupBy("host").agg(
        F.ceil(F.count("*") / shapes_per_wrapper).alias("wrappers")
    )
    return (
        join_lookup(shapes, store(wrapper_counts), ["host"])
        .withColumn("number", F.pmod(F.xxhash64("shape_id"), "wrappers"))
        .groupBy("host", "number")
        .applyInArrow(_align_shapes, _WRAPPER_SCHEMA)
    )


def _summarize_slots(parsed: DataFrame) -> DataFrame:
    """Aggregate text statistics for each slot of each shape, counting duplicate pages once.

    ``versions`` counts a slot's distinct texts; ``lowest`` and ``highest`` are their minimum and
    maximum hashes.
    """
    page_slot_stats = F.expr("""
        transform(
            transform(array_distinct(blocks.slot), slot -> filter(blocks, b -> b.slot = slot)),
            own -> named_struct(
                'slot', own[0].slot,
                'length', length(concat_ws('', own.text)),
                'linked', aggregate(own.linked, 0L, (total, n) -> total + n),
                'hash', xxhash64(own.text)))""")
    summary = F.struct(
        "slot",
        F.count("*").alias("pages"),
        F.sum("length").alias("length"),
        F.sum("linked").alias("linked"),
        F.count_distinct("hash").alias("versions"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    return (
        parsed.select("shape_id", page_slot_stats.alias("slots"))
        .distinct()
        .select("shape_id", F.inline("slots"))
        .groupBy("shape_id", "slot")
        .agg(summary.alias("summary"))
        .groupBy("shape_id")
        .agg(
            F.collect_list("summary").alias("summaries"),
            F.max("summary.pages").alias("pages"),
        )
    )


def _align_shapes(shapes: pa.Table) -> pa.Table:
    wrapper = None
    for shape in shapes.sort_by(
        [("pages", "descending"), ("shape_id", "ascending")]
    ).to_pylist():
        sample = Term.from_json(shape["shape"])
        slots = sample.slots()
        for summary in shape["summaries"]:
            slots[summary["slot"]].fillers.append(
                {**summary, "shape_id": shape["shape_id"]}
            )
        wrapper = unify(wrapper, sample) if wrapper else sample
    slots_by_shape = defaultdict(list)
    for filler in (
        filler for slot in find_article_slots(wrapper) for filler in slot.fillers
    ):
        slots_by_shape[filler["shape_id"]].append(filler["slot"])
    entry_type = pa.struct({"shape_id": pa.string(), "slots": pa.list_(pa.int32())})
    entries = pa.array([list(slots_by_shape.items())], pa.list_(entry_type))
    return pa.table(
        {"host": shapes["host"][:1], "wrapper": [str(wrapper)], "shapes": entries}
    )
