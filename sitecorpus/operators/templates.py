"""Site templates: the menus, footers and notices that a host shows on most of its pages.

No list of tags or names is needed: a text block is part of the template if it
recurs on most pages of its host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import canonical_url, host_of
from ..session import cut_lineage
from .pages import once


def template_blocks(blocks: DataFrame, most: float = 0.5, min_pages: int = 5) -> DataFrame:
    """Per ``host``, the sorted hashes of its template blocks.

    ``blocks`` has ``host``, ``page`` and ``hashes``, the hashes of the page's
    blocks.  A block is template if it stands on more than ``most`` of the
    host's pages; hosts with fewer than ``min_pages`` pages have none.  A page
    fetched many times counts once, with the blocks of all its versions.

    Only hashes are shuffled.  A host's list stays short however many pages it
    has: at most the mean number of distinct blocks on a page divided by ``most``.
    """
    # a page without blocks still counts as a page: its only row has a null hash
    seen = blocks.select("host", "page", F.explode_outer(F.array_distinct("hashes")).alias("hash")).distinct()
    pages = blocks.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = seen.where("hash is not null").groupBy("host", "hash").agg(F.count(F.lit(1)).alias("shown_on")).where(F.col("shown_on") >= min_pages * most)
    template = common.join(pages.where(F.col("pages") >= min_pages), "host").where(F.col("shown_on") > most * F.col("pages"))
    return template.groupBy("host").agg(F.array_sort(F.collect_list("hash")).alias("template"))


def site_text(facts: DataFrame, most: float = 0.5, min_pages: int = 5) -> DataFrame:
    """The text of each page without its host's template, and how many blocks were left out.

    ``facts`` are parsed pages with ``url`` and ``blocks``.  Blocks are joined
    by newlines in page order, the title among them.  Pages of hosts too small to show a template
    keep all blocks, and so do pages without a host.
    """
    texts = F.transform("blocks", lambda b: b["text"])
    pages = facts.select("fetch_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64(F.coalesce(canonical_url(F.col("url")), "url")).alias("page"), texts.alias("texts"))
    # parsed once, for the count and for the texts
    pages = cut_lineage(once(pages).withColumn("hashes", F.transform("texts", lambda t: F.xxhash64(t))))
    template = template_blocks(pages.where("host != ''"), most, min_pages)
    own = F.filter("texts", lambda t: ~F.array_contains(F.col("template"), F.xxhash64(t)))
    kept = F.when(F.col("template").isNull(), F.col("texts")).otherwise(own)
    found = pages.join(template, "host", "left").select("fetch_id", "url", "texts", kept.alias("kept"))
    return found.select("fetch_id", "url", F.array_join("kept", "\n").alias("text"), (F.size("texts") - F.size("kept")).alias("template_blocks"))
