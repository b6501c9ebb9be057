"""Fetched responses to pages, and the per-page extraction jobs.

``classify_fetches`` gives every fetched body its checksum and kind.
``parse_pages`` selects the HTML pages and parses each once; every other
function here turns the resulting ``page_facts`` into one answer with
Column expressions only (no Python per row).  A fetch delivered twice is
parsed twice; each job drops the copy from its own narrow result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import first_numeric_date, first_swedish_date, parse_datetime
from ..functions.emails import decode_cfemail, mailto_target
from ..functions.phones import phones_in_text
from ..functions.text import empty_to_null, split_trimmed, utrim
from ..functions.urls import authority
from .html_facts import page_facts

KEYWORD_SPLIT = "[,;|]"


def content_kind(url: Column, content_type: Column) -> Column:
    """'pdf' when the URL ends in .pdf or the content type starts with application/pdf (any case)."""
    is_pdf = F.lower(url).endswith(".pdf") | F.lower(F.coalesce(content_type, F.lit(""))).startswith("application/pdf")
    return F.when(is_pdf, F.lit("pdf")).otherwise(F.lit("html"))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Checksum, kind and length of every distinct fetch with a body.

    The body is hashed where it is read; only the narrow result is
    shuffled to drop repeated deliveries.
    """
    return (
        fetches.where(F.col("body").isNotNull())
        .select(
            "fetch_id",
            F.sha2(F.col("body"), 256).alias("checksum_sha256"),
            content_kind(F.col("url"), F.col("content_type")).alias("kind"),
            F.length("body").cast("bigint").alias("content_length"),
        )
        .dropDuplicates(["fetch_id"])
    )


def html_fetches(fetches: DataFrame, ok_only: bool) -> DataFrame:
    """Fetches with a body of kind html; with ``ok_only`` only statuses below 400."""
    cond = F.col("body").isNotNull() & (content_kind(F.col("url"), F.col("content_type")) == "html")
    if ok_only:
        cond = cond & (F.col("http_status") < 400)
    return fetches.where(cond)


def parse_pages(fetches: DataFrame, *fields: str, ok_only: bool = False) -> DataFrame:
    """The given ``fields`` of ``page_facts`` of the HTML pages among ``fetches``, all if none are given."""
    return page_facts(html_fetches(fetches, ok_only), *fields)


def once(rows: DataFrame) -> DataFrame:
    """One row per fetch: repeated deliveries of a fetch are equal."""
    return rows.dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- titles, headings, lines


def title_of(metas: Column, titles: Column, h1: Column) -> Column:
    """og:title, else the title element, else the first h1; trimmed, empty counts as absent."""
    og = F.filter(metas, lambda m: m["property"] == "og:title")
    og_title = empty_to_null(utrim(F.try_element_at(og, F.lit(1))["content"]))
    title_el = empty_to_null(utrim(F.try_element_at(titles, F.lit(1))))
    first_h1 = empty_to_null(utrim(F.try_element_at(h1, F.lit(1))))
    return F.coalesce(og_title, title_el, first_h1)


def page_title(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", title_of(F.col("metas"), F.col("titles"), F.col("h1")).alias("title")))


def heading_list(facts_h1: Column, facts_h2: Column) -> Column:
    """All non-empty h1 texts, then all non-empty h2 texts, as (level, heading) structs."""
    both = F.concat(
        F.transform(facts_h1, lambda h: F.struct(F.lit(1).alias("level"), h.alias("heading"))),
        F.transform(facts_h2, lambda h: F.struct(F.lit(2).alias("level"), h.alias("heading"))),
    )
    return F.filter(both, lambda x: x["heading"] != "")


def heading_extract(facts: DataFrame) -> DataFrame:
    headings = once(facts.select("fetch_id", heading_list(F.col("h1"), F.col("h2")).alias("headings")))
    return headings.select("fetch_id", F.posexplode("headings")).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), F.col("col.level").alias("level"), F.col("col.heading").alias("heading")
    )


def visible_lines(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", "lines")).select("fetch_id", F.posexplode("lines").alias("line_no", "line")).select(
        "fetch_id", F.col("line_no").cast("int"), "line"
    )


def visible_text(facts_lines: Column) -> Column:
    return F.array_join(facts_lines, "\n")


def main_text_extract(facts: DataFrame) -> DataFrame:
    """Main text of each page and its title.

    Text blocks are taken from inside ``article`` when the page has one,
    else ``main``, else ``body``, else the whole page, without navigation,
    ads, comments and the like.  Text in forms stays, for some sites wrap the
    whole page in one; their controls don't.  Blocks are joined by newlines.
    """
    content = F.filter("blocks", lambda b: ~b["aside"])

    def within(*regions: str) -> Column:
        return F.filter(content, lambda b: b["region"].isin(*regions))

    chosen = content
    for regions in (("body", "main", "article"), ("main", "article"), ("article",)):
        chosen = F.when(F.size(within(*regions)) > 0, within(*regions)).otherwise(chosen)
    text = F.array_join(F.transform(chosen, lambda b: b["text"]), "\n")
    title = title_of(F.col("metas"), F.col("titles"), F.col("h1"))
    return once(facts.select("fetch_id", title.alias("title"), text.alias("text")))


# ---------------------------------------------------------------- JSON-LD, tags, dates


def jsonld_keywords(obj: Column) -> Column:
    """A keyword string split on comma, semicolon or bar; a list's items trimmed, not split."""
    from_text = split_trimmed(obj["keywords_text"], KEYWORD_SPLIT)
    from_items = F.filter(F.transform(obj["keywords_items"], utrim), lambda x: x != "")
    return F.when(obj["keywords_text"].isNotNull(), from_text).when(obj["keywords_items"].isNotNull(), from_items)


def jsonld_extract(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", "jsonld")).select("fetch_id", F.explode("jsonld").alias("o")).select(
        "fetch_id",
        F.col("o.block_no").alias("block_no"),
        F.col("o.obj_no").alias("obj_no"),
        F.col("o.date_published").alias("date_published"),
        F.col("o.date_created").alias("date_created"),
        F.col("o.date_modified").alias("date_modified"),
        jsonld_keywords(F.col("o")).alias("keywords"),
    )


def page_tags(metas: Column, anchors: Column, jsonld: Column) -> Column:
    """Ordered tags: keyword meta, then rel=tag anchor texts, then JSON-LD keywords; deduplicated last."""
    kw_metas = F.filter(
        metas,
        lambda m: F.coalesce(m["name"], F.lit("")).rlike("(?i)keywords|tags") & (F.coalesce(m["content"], F.lit("")) != ""),
    )
    from_meta = F.coalesce(split_trimmed(F.try_element_at(kw_metas, F.lit(1))["content"], KEYWORD_SPLIT), F.array().cast("array<string>"))
    tag_anchors = F.filter(
        anchors, lambda a: F.array_contains(F.split(utrim(F.coalesce(a["rel"], F.lit(""))), "\\s+"), "tag")
    )
    from_anchors = F.filter(F.transform(tag_anchors, lambda a: utrim(a["text"])), lambda t: t != "")
    from_jsonld = F.flatten(
        F.transform(jsonld, lambda o: F.coalesce(jsonld_keywords(o), F.array().cast("array<string>")))
    )
    return F.array_distinct(F.concat(from_meta, from_anchors, from_jsonld))


def tag_extract(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", page_tags(F.col("metas"), F.col("anchors"), F.col("jsonld")).alias("tags")))


def _first_parsed(candidates: Column) -> Column:
    return F.try_element_at(F.filter(F.transform(candidates, lambda c: parse_datetime(c)), lambda t: t.isNotNull()), F.lit(1))


def published_at_resolve(facts: DataFrame) -> DataFrame:
    """Publication time: the first of six ranked candidates that parses, and its rule number.

    The candidate strings are projected first, so the date parser runs on
    plain columns rather than re-evaluating the element lookups.
    """
    meta_pt = F.try_element_at(F.filter("metas", lambda m: m["property"] == "article:published_time"), F.lit(1))
    meta_date = F.try_element_at(
        F.filter("metas", lambda m: F.coalesce(m["name"], F.lit("")).rlike("(?i)date|pub|publish")), F.lit(1)
    )
    first_time = F.try_element_at("times", F.lit(1))
    time_value = F.when(F.coalesce(first_time["datetime"], F.lit("")) != "", first_time["datetime"]).otherwise(
        utrim(first_time["text"])
    )
    jsonld_dates = F.flatten(
        F.transform("jsonld", lambda o: F.array(o["date_published"], o["date_created"], o["date_modified"]))
    )
    staged = facts.select(
        "fetch_id",
        utrim(meta_pt["content"]).alias("c1"),
        utrim(meta_date["content"]).alias("c2"),
        utrim(time_value).alias("c3"),
        F.filter(jsonld_dates, lambda d: d.isNotNull()).alias("c4"),
        visible_text(F.col("lines")).alias("text"),
    )
    cands = [
        parse_datetime(F.col("c1"), trimmed=True),
        parse_datetime(F.col("c2"), trimmed=True),
        parse_datetime(F.col("c3"), trimmed=True),
        _first_parsed(F.col("c4")),
        first_swedish_date(F.col("text")),
        first_numeric_date(F.col("text")),
    ]
    parsed = staged.select("fetch_id", *[c.alias(f"p{i + 1}") for i, c in enumerate(cands)])
    rule = F.coalesce(*[F.when(F.col(f"p{i}").isNotNull(), F.lit(i)) for i in range(1, 7)])
    published_at = F.coalesce(*[F.col(f"p{i}") for i in range(1, 7)])
    return once(parsed.select("fetch_id", published_at.alias("published_at"), rule.cast("int").alias("rule")))


# ---------------------------------------------------------------- emails, phones, people


def page_emails(addresses: Column, email_elems: Column) -> Column:
    """Sorted distinct union of mailto targets, address-pattern hits in the raw HTML and decoded
    ``data-cfemail`` values."""
    published = F.transform(
        email_elems, lambda e: F.when(e["kind"] == "mailto", mailto_target(e["value"])).otherwise(decode_cfemail(e["value"]))
    )
    return F.array_sort(F.array_distinct(F.concat(F.filter(published, lambda x: x.isNotNull()), addresses)))


def email_extract(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", page_emails(F.col("addresses"), F.col("email_elems")).alias("emails")))


def phone_extract(facts: DataFrame) -> DataFrame:
    return once(facts.select("fetch_id", phones_in_text(visible_text(F.col("lines"))).alias("phones")))


def host_summary(facts: DataFrame, max_links: int | None = None) -> DataFrame:
    """Per host: pages, headings, distinct outgoing links and published addresses.

    ``facts`` are the parsed pages with status below 400.  Everything comes
    from one pass over the parsed pages: each page contributes one row per
    outgoing link and per address (plus one row carrying its own counts), and
    a single aggregation per host counts distinct links and collects the
    distinct addresses with map-side partial aggregation, so a large host
    never gathers its raw rows in one place.
    """
    from .links import page_links

    per_page = facts.select(
        "fetch_id",
        F.lower(authority(F.col("url"))).alias("host"),
        F.size(heading_list(F.col("h1"), F.col("h2"))).alias("n_headings"),
        page_emails(F.col("addresses"), F.col("email_elems")).alias("emails"),
        page_links(F.col("anchors"), max_links).alias("links"),
    )
    item = "struct<kind:int,value:string>"
    items = F.concat(
        F.array(F.struct(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("value"))),
        F.transform("links", lambda u: F.struct(F.lit(1).alias("kind"), u.alias("value"))),
        F.transform("emails", lambda e: F.struct(F.lit(2).alias("kind"), e.alias("value"))),
    ).cast(f"array<{item}>")
    rows = once(per_page).select("host", "n_headings", F.explode(items).alias("it"))
    is_page = F.col("it.kind") == 0
    return rows.groupBy("host").agg(
        F.count_if(is_page).alias("pages"),
        F.coalesce(F.sum(F.when(is_page, F.col("n_headings"))), F.lit(0)).cast("bigint").alias("headings"),
        F.count_distinct(F.when(F.col("it.kind") == 1, F.col("it.value"))).alias("links"),
        F.array_sort(F.collect_set(F.when(F.col("it.kind") == 2, F.col("it.value")))).alias("emails"),
    ).select("host", "pages", "headings", F.col("links").cast("bigint"), "emails")
