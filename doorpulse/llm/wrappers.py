"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed once. Each distinct layout is aligned with its host's most common layout by simple tree matching,
which assigns each node a *slot* shared with the corresponding nodes on other pages. A slot whose text is constant
across pages is template; one whose text varies is content. All pages are used, with duplicates counted once.
Marked-up articles with the same body are duplicates regardless of title or date; otherwise reposts would cause the
body to be classified as template. Containers that share a slot (many similar siblings, or deeply nested nodes) are
also classified individually by their own text, as *parts*.

Variation alone cannot distinguish an article from rotating adverts or reader comments, and a single page has nothing
to align with. Elements marked up as boilerplate, and link-heavy slots outside an article, are therefore always dropped.

Only layouts and hashes are shuffled by host, after aggregation. Every input row produces one output row, even if its
ID is null or duplicated. Null or empty HTML produces empty text, and a page whose URL has no host is not compared
with other pages.
"""

import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from doorpulse.cluster import store
from doorpulse.llm.dom import Block, parse_page, compute_slot_paths
from doorpulse.llm.text import map_texts
from doorpulse.llm.urls import url_host
from doorpulse.operators.spread.joins import skew_aware_join

# The body of a marked-up article is the longest text in its paragraphs or directly in the article element.
_BODY_TAGS = ("p", "article", "main")
# Sentinel that matches all parts of a slot. Text hashes are never negative, so it cannot collide.
_WHOLE_NODE = -1
_SLOT_VALUE_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "text_hash": pa.int64(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "in_article": pa.bool_(),
        "is_title": pa.bool_(),
    }
)
_PAGE_TYPE = pa.struct(
    {
        "layout": pa.string(),
        "page_hash": pa.int64(),
        "fillings": pa.list_(_SLOT_VALUE_TYPE),
        "blocks": pa.list_(
            pa.struct({"node": pa.int32(), "text": pa.string(), "part": pa.int64()})
        ),
    }
)


def extract_main_text(
    pages: DataFrame,
    min_repeats: float = 2.0,
    min_article_repeats: float = 4.0,
    max_link_density: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text``, with one content block per line in document order.

    A slot is template if its texts appear on at least ``min_repeats`` distinct pages on average. Inside a marked-up
    article the threshold is ``min_article_repeats``, and the title is always kept. A part is template if its text
    meets the same threshold and appears on more than half of the pages that populate its slot.
    """
    parsed = _parse_pages(pages)
    aligned, n_layouts, layout_bytes = _align_layouts(parsed)
    repeat_threshold = F.when(F.col("in_article"), min_article_repeats).otherwise(
        min_repeats
    )
    is_menu = ~F.col("in_article") & (F.col("link_share") > max_link_density)
    slots = store(
        _slot_statistics(parsed, aligned, n_layouts, layout_bytes)
        .where(~(F.col("in_article") & F.col("is_title")))
        .select(
            "slot",
            "pages",
            "in_article",
            ((F.col("pages") >= F.col("texts") * repeat_threshold) | is_menu).alias(
                "whole"
            ),
        )
    )
    part_stats = _part_statistics(parsed, aligned, n_layouts, layout_bytes)
    template_parts = (
        skew_aware_join(
            part_stats, slots.where(~F.col("whole")), ["slot"], "pages", row_bytes=48
        )
        .where(
            (F.col("part_pages") >= repeat_threshold)
            & (2 * F.col("part_pages") > F.col("pages"))
        )
        .groupBy("slot", "pages")
        .agg(F.collect_list("part").alias("parts"))
    )
    template_slots = slots.where("whole").select(
        "slot", "pages", F.array(F.lit(_WHOLE_NODE).cast("long")).alias("parts")
    )
    template, n_slots, slot_bytes = _materialise_with_stats(
        template_slots.union(template_parts), "parts"
    )
    nodes = aligned.select(
        "layout_id", "n_pages", F.posexplode("slots").alias("node", "slot")
    )
    wrappers, n_wrappers, wrapper_bytes = _materialise_with_stats(
        skew_aware_join(
            nodes, template, ["slot"], "pages", n_keys=n_slots, row_bytes=slot_bytes
        )
        .withColumn("part", F.explode("parts"))
        .groupBy("layout_id", "n_pages")
        .agg(F.collect_list(F.xxhash64("node", "part")).alias("template")),
        "template",
    )

    def is_content(block: Column) -> Column:
        keys = (
            F.xxhash64(block["node"], part)
            for part in (F.lit(_WHOLE_NODE).cast("long"), block["part"])
        )
        return ~F.coalesce(F.arrays_overlap("template", F.array(*keys)), F.lit(False))

    content = F.filter("blocks", is_content)
    return skew_aware_join(
        parsed, wrappers, ["layout_id"], "n_pages", "left", n_wrappers, wrapper_bytes
    ).select("page_id", "url", F.array_join(content["text"], "\n").alias("text"))


def _materialise_with_stats(
    df: DataFrame, hashes_col: str
) -> tuple[DataFrame, int, int]:
    """Materialise ``df`` and return it with its row count and an upper bound on row bytes, based on ``hashes_col``."""
    materialised = store(df)
    n_rows, max_hashes = materialised.agg(
        F.count("*"), F.max(F.size(hashes_col))
    ).first()
    return materialised, n_rows, 64 + 8 * (max_hashes or 0)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``site``, ``layout``, ``blocks``, per-node values and a ``page_hash`` shared by duplicates."""

    def parse_batch(htmls: list[str]) -> pa.Array:
        return pa.array([_build_page_row(html) for html in htmls], _PAGE_TYPE)

    page = map_texts(F.col("html"), parse_batch, from_arrow_type(_PAGE_TYPE))
    host = url_host(F.col("url"))
    return store(
        pages.select("page_id", F.col("url").cast("string"), page.alias("page"))
        .select("page_id", "url", "page.*")
        .withColumn(
            "site", F.when(host != "", F.xxhash64(host)).otherwise(F.col("page_hash"))
        )
        .withColumn("layout_id", F.xxhash64("site", "layout")),
        compression="zstd",
    )


def _build_page_row(html: str) -> tuple:
    layout, blocks = parse_page(html)
    blocks_by_node: dict[int, list[Block]] = defaultdict(list)
    texts_by_part: dict[tuple, list[str]] = defaultdict(list)
    for block in blocks:
        blocks_by_node[block.node].append(block)
        if block.part:
            texts_by_part[block.node, block.part].append(block.text)
    slot_values, body_candidates = [], []
    for node, node_blocks in blocks_by_node.items():
        text = "\n".join(block.text for block in node_blocks)
        link_chars = sum(block.link_chars for block in node_blocks)
        slot_values.append(
            (
                node,
                _hash(text),
                len(text),
                link_chars,
                node_blocks[0].in_article,
                node_blocks[0].tag == "h1",
            )
        )
        if node_blocks[0].in_article and node_blocks[0].tag in _BODY_TAGS:
            body_candidates.append(text)
    dedup_text = (
        max(body_candidates, key=len)
        if body_candidates
        else "\n".join(block.text for block in blocks)
    )
    part_hashes = {
        part: _hash("\n".join(texts)) for part, texts in texts_by_part.items()
    }
    block_rows = [
        (block.node, block.text, part_hashes.get((block.node, block.part)))
        for block in blocks
    ]
    return (
        json.dumps(layout, separators=(",", ":")),
        _hash(dedup_text),
        slot_values,
        block_rows,
    )


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def _align_layouts(parsed: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the node ``slots`` of each distinct layout, the layout count, and an upper bound on bytes per layout."""

    def compute_slots(sites: pa.Array, layouts: pa.Array, seeds: pa.Array) -> pa.Array:
        slot_ids = [
            [
                _hash(f"{site}{path}")
                for path in compute_slot_paths(json.loads(layout), json.loads(seed))
            ]
            for site, layout, seed in zip(
                sites.to_pylist(), layouts.to_pylist(), seeds.to_pylist()
            )
        ]
        return pa.array(slot_ids, pa.list_(pa.int64()))

    layouts = store(
        parsed.groupBy("site", "layout_id", "layout").agg(F.count("*").alias("n_pages"))
    )
    n_layouts, max_length = layouts.agg(
        F.count("*"), F.max(F.octet_length("layout"))
    ).first()
    layout_bytes = 64 + 2 * (max_length or 0)
    seeds = layouts.groupBy("site").agg(
        F.max(F.struct("n_pages", "layout"))["layout"].alias("seed"),
        F.count("*").alias("n_layouts"),
    )
    aligned = skew_aware_join(
        layouts, seeds, ["site"], "n_layouts", n_keys=n_layouts, row_bytes=layout_bytes
    ).select(
        "layout_id",
        "n_pages",
        F.arrow_udf(compute_slots, "array<long>")("site", "layout", "seed").alias(
            "slots"
        ),
    )
    return store(aligned), n_layouts, layout_bytes


def _slot_statistics(
    parsed: DataFrame, aligned: DataFrame, n_layouts: int, layout_bytes: int
) -> DataFrame:
    """Count the distinct ``pages`` and ``texts`` for each slot, and compute its link density."""
    pages = parsed.select("layout_id", "page_hash", "fillings")
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in ("in_article", "is_title")]
    size_cols = ("chars", "link_chars")
    return (
        skew_aware_join(
            pages,
            aligned,
            ["layout_id"],
            "n_pages",
            n_keys=n_layouts,
            row_bytes=layout_bytes,
        )
        .select("slots", "page_hash", F.inline("fillings"))
        .groupBy(F.col("slots")[F.col("node")].alias("slot"), "text_hash", "page_hash")
        .agg(*flag_aggs, *(F.max(name).alias(name) for name in size_cols))
        .groupBy("slot", "text_hash")
        .agg(
            *flag_aggs,
            *(F.sum(name).alias(name) for name in size_cols),
            F.count("*").alias("pages"),
        )
        .groupBy("slot")
        .agg(
            *flag_aggs,
            F.sum("pages").alias("pages"),
            F.count("*").alias("texts"),
            (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
        )
    )


def _part_statistics(
    parsed: DataFrame, aligned: DataFrame, n_layouts: int, layout_bytes: int
) -> DataFrame:
    """Count the distinct pages for each slot and ``part`` text hash, as ``part_pages``."""
    parts = F.expr(
        "array_distinct(transform(filter(blocks, b -> b.part IS NOT NULL), b -> struct(b.node, b.part)))"
    )
    page_parts = parsed.select(
        "layout_id", "page_hash", F.inline(parts).alias("node", "part")
    )
    return (
        skew_aware_join(
            page_parts,
            aligned,
            ["layout_id"],
            "n_pages",
            n_keys=n_layouts,
            row_bytes=layout_bytes,
        )
        .groupBy(F.col("slots")[F.col("node")].alias("slot"), "part")
        .agg(F.count_distinct("page_hash").alias("part_pages"))
    )
