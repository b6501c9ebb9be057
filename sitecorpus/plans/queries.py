"""Query plans: each function reads the corpus tables in a folder and runs one job.

Every function takes ``(spark, folder)`` and returns a DataFrame without
collecting it.  Parameters that a job exposes are fixed here to the values
a scheduled run uses; call the operator functions directly for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..operators import pages as P
from ..operators import people as PP
from ..operators import templates
from ..session import spread
from ..sources.tables import read_table


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetches")


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listed_companies")


def _facts(spark: SparkSession, folder: str, *fields: str, ok_only: bool = False) -> DataFrame:
    """The parts of the parsed pages that a job reads."""
    return P.parse_pages(spread(_fetches(spark, folder), "fetch_id"), *fields, ok_only=ok_only)


# ---------------------------------------------------------------- pages


def content_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Checksum, kind and byte length of every distinct fetched body."""
    return P.classify_fetches(_fetches(spark, folder))


def page_title(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_title(_facts(spark, folder, "metas", "titles", "h1"))


def heading_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.heading_extract(_facts(spark, folder, "h1", "h2"))


def visible_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.visible_lines(_facts(spark, folder, "lines"))


def main_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.main_text_extract(_facts(spark, folder, "metas", "titles", "h1", "blocks"))


def site_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the blocks that recur on most pages of its host."""
    return templates.site_text(_facts(spark, folder, "blocks"))


def jsonld_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.jsonld_extract(_facts(spark, folder, "jsonld"))


def tag_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.tag_extract(_facts(spark, folder, "metas", "anchors", "jsonld"))


def published_at_resolve(spark: SparkSession, folder: str) -> DataFrame:
    return P.published_at_resolve(_facts(spark, folder, "metas", "times", "jsonld", "lines"))


def email_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.email_extract(_facts(spark, folder, "addresses", "email_elems"))


def phone_extract(spark: SparkSession, folder: str) -> DataFrame:
    return P.phone_extract(_facts(spark, folder, "lines"))


def people_from_context(spark: SparkSession, folder: str) -> DataFrame:
    return PP.people_from_context(_facts(spark, folder, "email_elems")).select("fetch_id", "email", "name", "role", "phone")


def people_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    return PP.people_from_lines(_facts(spark, folder, "lines")).select("fetch_id", "email", "name", "role")


def _contact_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of the parsed pages the contact jobs read, written once to the shared folder.

    Several jobs branch off the parsed pages; materialising this narrow
    projection (addresses and phones already reduced)
    keeps the parse from running once per branch.
    """
    from ..session import cut_lineage

    return cut_lineage(PP.contact_facts(_facts(spark, folder, "addresses", "email_elems", "lines")))


def people_merge(spark: SparkSession, folder: str) -> DataFrame:
    facts = _contact_facts(spark, folder)
    merged = PP.people_merge(PP.people_from_context(facts), PP.people_from_lines(facts))
    return merged.select("fetch_id", "email", "name", "role", "phone")


def contacts_assemble(spark: SparkSession, folder: str) -> DataFrame:
    facts = _contact_facts(spark, folder)
    return PP.contacts_assemble(facts, PP.people_merge(None, PP.people_from_lines(facts)))


def host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: pages, headings, distinct outgoing links and published addresses."""
    return P.host_summary(_facts(spark, folder, "h1", "h2", "anchors", "addresses", "email_elems", ok_only=True), max_links=500)


# ---------------------------------------------------------------- links and URLs


# ---------------------------------------------------------------- crawl


# ---------------------------------------------------------------- documents and PDFs


# ---------------------------------------------------------------- stored contacts


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "document_versions")


def phone_normalize(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import contacts as K

    return K.phone_normalize(_documents(spark, folder))


def contacts_flatten(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import contacts as K

    return K.contacts_flatten(_documents(spark, folder))


def contacts_sync(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import contacts as K

    return K.contacts_sync(_documents(spark, folder))


def contacts_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the contact export as one CSV with a header to a fresh folder and read it back."""
    from ..operators import contacts as K
    from ..session import scratch_path

    docs = _documents(spark, folder)
    rows = K.contacts_export_rows(K.contacts_sync(docs), docs)
    path = scratch_path(spark, "contacts-csv")
    K.write_contacts_csv(rows, path)
    return K.read_contacts_csv(spark, path, rows.columns)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every tag in use, from a word index that takes the newest month's documents as an addition."""
    from ..functions.text import utrim
    from ..operators import word_index as W
    from ..session import scratch_path

    documents, index = _documents(spark, folder), scratch_path(spark, "word-index")
    W.create_index(spark, index)
    newest = documents.agg(F.trunc(F.max("created_at"), "month")).first()[0]
    W.add_documents(index, documents.where(F.col("created_at") < F.lit(newest)))
    W.add_documents(index, documents)
    tags = documents.select(F.explode("tags").alias("tag")).select(F.lower(utrim(F.col("tag"))).alias("search"))
    return W.ranked_search(index, tags.where("search <> ''"))


def contact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import contacts as K

    found = K.contact_lookup(
        K.contacts_sync(_documents(spark, folder)), emails=["ir@norrvik.test", "IR@NORRVIK.EXAMPLE"], phones=["0812345678"]
    )
    return found.select("document_id", "email_norm", "phone_norm", "name", "role")


# ---------------------------------------------------------------- ingest


def _sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_state")


def corpus_write(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the typed corpus tables: rows written, rows read back, and rows after a reset."""
    from ..schemas import CORPUS_TABLES
    from ..session import scratch_path
    from ..sources import corpus as W

    root = scratch_path(spark, "corpus")
    parts = []
    for name, schema in CORPUS_TABLES.items():
        df = read_table(spark, folder, name)
        path = f"{root}/{name}"
        W.write_table(df, path, schema)
        back = W.read_table(spark, path, schema)
        reset_path = f"{root}/{name}-reset"
        W.reset_table(spark, reset_path, schema)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(back.columns)).alias("columns"),
                "rows_read",
                F.lit(spark.read.parquet(reset_path).count()).cast("bigint").alias("rows_after_reset"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- inventory


def _scans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_scans")


# ---------------------------------------------------------------- companies


def crawl_comparison(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import companies as B

    return B.crawl_comparison(_fetches(spark, folder), _companies(spark, folder))


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import companies as B

    return B.contact_directory(_documents(spark, folder), _sources(spark, folder), _companies(spark, folder))


def company_financials(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import companies as B

    figures = read_table(spark, folder, "figures")
    return B.company_financials(figures, _documents(spark, folder), _sources(spark, folder), _companies(spark, folder))


# ---------------------------------------------------------------- quality and search


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import quality as Q

    return Q.constraint_audit(
        _companies(spark, folder), _sources(spark, folder), _documents(spark, folder), read_table(spark, folder, "figures")
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import quality as Q

    sources = _sources(spark, folder)
    doomed = sources.where(F.col("http_status").isin(404, 410)).select("source_id")
    return Q.cascade_delete(sources, _documents(spark, folder), read_table(spark, folder, "figures"), doomed)["removed"]


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import quality as Q
    from ..sources.tables import try_read_table

    return Q.table_counts(
        spark,
        {
            "source": try_read_table(spark, folder, "source_state"),
            "document": try_read_table(spark, folder, "document_versions"),
            "asset": try_read_table(spark, folder, "asset"),
            "figure": try_read_table(spark, folder, "figures"),
        },
    )


def fulltext_search(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import quality as Q

    return Q.fulltext_search(_documents(spark, folder), "utdelning kvartalet")


def figure_lookup(spark: SparkSession, folder: str) -> DataFrame:
    import datetime as dt

    from ..operators import quality as Q

    return Q.figure_lookup(
        read_table(spark, folder, "figures"), ["revenue", "ebit"], dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    )


# ---------------------------------------------------------------- figures from reports


def _figures_in_reports(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import figures as G

    return G.figure_extract(spread(read_table(spark, folder, "report_texts"), "document_id"), read_table(spark, folder, "metric_labels"))


def figure_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The key figures in all report texts, as added to a new figures table."""
    from ..session import scratch_path
    from .jobs import add_figures

    found, table = _figures_in_reports(spark, folder), scratch_path(spark, "figures")
    add_figures(found, table)
    return spark.read.parquet(table).select(*found.columns)


def company_growth(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import figures as G

    return G.company_growth(_figures_in_reports(spark, folder), _documents(spark, folder), _sources(spark, folder), _companies(spark, folder))


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import figures as G

    return G.company_profile(_figures_in_reports(spark, folder), _documents(spark, folder), _sources(spark, folder), _companies(spark, folder))


# ---------------------------------------------------------------- images and archived files


def asset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.assets import asset_catalog as catalog
    from ..session import scratch_path

    return catalog(read_table(spark, folder, "media_fetches"), scratch_path(spark, "image-store"))


def file_links(spark: SparkSession, folder: str) -> DataFrame:
    """What each file of the download archive is a copy of."""
    from ..operators.assets import file_links as links

    files = read_table(spark, folder, "archive_files")
    return links(files, _documents(spark, folder), _sources(spark, folder), asset_catalog(spark, folder))
