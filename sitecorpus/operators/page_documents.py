"""Full document rows for the versions an ingest adds: what each page or PDF says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..functions.urls import last_path_segment
from ..session import cut_lineage
from . import pages as P
from . import people as PP
from .documents import pdf_date, pdf_text


def html_contents(fetches: DataFrame) -> DataFrame:
    """``fetch_id, title, text_plain, published_at, headings, tags, contacts`` of each HTML page.

    Every page is parsed once; the parsed rows are kept in the shared folder
    while the steps that need several rows of a page read them.
    """
    facts = cut_lineage(P.once(P.parse_pages(fetches)))
    people = PP.people_merge(PP.people_from_context(facts), PP.people_from_lines(facts))
    lists = facts.select(
        "fetch_id",
        F.transform(P.heading_list(F.col("h1"), F.col("h2")), lambda h: h["heading"]).alias("headings"),
        P.page_tags(F.col("metas"), F.col("anchors"), F.col("jsonld")).alias("tags"),
    )
    text = P.main_text_extract(facts).select("fetch_id", F.coalesce("title", F.lit("Untitled")).alias("title"), F.coalesce("text", F.lit("")).alias("text_plain"))
    published = P.published_at_resolve(facts).select("fetch_id", "published_at")
    return text.join(published, "fetch_id", "left").join(lists, "fetch_id").join(PP.contacts_assemble(facts, people), "fetch_id")


def page_documents(added: DataFrame, fetches: DataFrame, pdfs: DataFrame, date_pages: int | None = None) -> DataFrame:
    """The rows of ``document_append`` with their content.

    An undecoded PDF has an empty text and can only be dated by its file name.
    PDF dates are looked for in the first ``date_pages`` pages, if given.
    """
    added = cut_lineage(added.drop("title", "text_plain", "published_at"))
    is_pdf = F.col("kind") == "pdf"
    wanted = fetches.join(added.where(~is_pdf).select("fetch_id"), "fetch_id", "left_semi")
    pages = added.where(~is_pdf).join(html_contents(wanted), "fetch_id", "left")
    pages = pages.fillna({"title": "Untitled", "text_plain": ""})

    decoded = pdfs.select("fetch_id", "meta", "pages").dropDuplicates(["fetch_id"])
    reports = added.where(is_pdf).join(decoded, "fetch_id", "left")
    reports = reports.withColumn("first_text", pdf_text(F.col("pages"), date_pages))
    name = last_path_segment(F.col("url"), with_query=True)
    nothing = F.array().cast("array<string>")
    reports = reports.select(
        *added.columns,
        F.when(name != "", name).otherwise("PDF").alias("title"),
        utrim(pdf_text(F.col("pages"))).alias("text_plain"),
        pdf_date(F.col("meta"), F.col("first_text"), F.col("url"))["pdf_date"].alias("published_at"),
        nothing.alias("headings"),
        nothing.alias("tags"),
        F.lit(None).cast(pages.schema["contacts"].dataType).alias("contacts"),
    )
    return pages.unionByName(reports)
