"""What the corpus knows about each listed company: its URLs, crawls, contacts and financial figures.

A URL belongs to every company whose domain is the URL's host or the end of
it after a dot.  Hosts are matched by all their endings, so the match is a
plain join of distinct hosts with company domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.phones import format_phone
from ..functions.text import utrim
from ..functions.urls import host_of
from .contacts import flat_contacts
from .ingest import ORDER, fetch_rows
from .sequence import keyed_sequence


def company_domains(companies: DataFrame) -> DataFrame:
    """``company_id, domain``: the host of each web site without scheme, port and ``www.``."""
    site = F.regexp_replace(F.lower(utrim(F.col("website_url"))), "^[a-z][a-z0-9+.-]*://", "")
    domain = F.regexp_replace(F.regexp_extract(site, "^([^/?#:]*)", 1), "^www\\.", "")
    return companies.select("company_id", domain.alias("domain")).where(F.col("domain") != "")


def host_companies(hosts: DataFrame, companies: DataFrame) -> DataFrame:
    """``host, company_id`` for every company that a host in ``hosts`` belongs to."""
    labels = F.split("host", "\\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    distinct = hosts.select("host").where(F.col("host") != "").distinct()
    return distinct.select("host", F.explode(endings).alias("domain")).join(company_domains(companies), "domain").select("host", "company_id")


def crawl_comparison(fetches: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and month: fetches, URLs, URLs never fetched before, changed contents and failures.

    Fetches are counted per URL and month, then per host, before companies
    come in, so one heavily fetched URL is a handful of rows by then.
    """
    rows = fetch_rows(fetches)
    bodies = keyed_sequence(
        rows.where(F.col("checksum_sha256").isNotNull()), "url_key", ORDER, F.to_date("fetched_at"), "checksum_sha256", "seq", "before"
    ).withColumn("is_changed", F.coalesce(F.col("before") != F.col("checksum_sha256"), F.lit(False)))
    others = rows.where(F.col("checksum_sha256").isNull()).withColumn("is_changed", F.lit(False))
    columns = ["url_key", F.trunc("fetched_at", "month").alias("month"), "http_status", "is_changed"]
    per_url = bodies.select(*columns).unionByName(others.select(*columns)).groupBy("url_key", "month").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("is_changed").alias("changed"),
        F.count_if(F.col("http_status").isNull() | (F.col("http_status") >= 400)).alias("failed"),
    )
    first_month = F.min("month").over(Window.partitionBy("url_key"))
    per_host = per_url.select("*", host_of(F.col("url_key")).alias("host"), (F.col("month") == first_month).alias("is_new")).groupBy("host", "month").agg(
        F.sum("fetches").alias("fetches"),
        F.count(F.lit(1)).alias("urls"),
        F.count_if("is_new").alias("new_urls"),
        F.sum("changed").alias("changed"),
        F.sum("failed").alias("failed"),
    )
    counts = ["fetches", "urls", "new_urls", "changed", "failed"]
    owned = per_host.join(host_companies(per_host, companies), "host")
    return owned.groupBy("company_id", "month").agg(*[F.sum(c).alias(c) for c in counts])


def source_companies(sources: DataFrame, companies: DataFrame) -> DataFrame:
    """``source_id, company_id``: the company stored with each source, else those its URL belongs to."""
    stored = sources.select("source_id", "company_id", host_of(F.col("url")).alias("host"))
    unowned = stored.where(F.col("company_id").isNull()).drop("company_id")
    return stored.where(F.col("company_id").isNotNull()).select("source_id", "company_id").unionByName(
        unowned.join(host_companies(unowned, companies), "host").select("source_id", "company_id")
    )


def document_companies(documents: DataFrame, sources: DataFrame, companies: DataFrame) -> DataFrame:
    """``document_id, company_id``: the companies of each document's source."""
    owners = source_companies(sources, companies)
    return documents.select("document_id", "source_id").join(owners, "source_id").select("document_id", "company_id")


def _filled(value: Column, order: Column) -> Column:
    """The first ``value`` that isn't blank."""
    return F.min_by(value, F.when(value != "", order))


def contact_directory(documents: DataFrame, sources: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per e-mail address: the newest name, role and phone, its companies and the documents that name it.

    Entries are reduced within each document first, so an address in every
    document costs one row per document.
    """
    entries = flat_contacts(documents).select(
        "document_id", "pos", F.lower(utrim(F.col("email"))).alias("email"),
        *[utrim(F.col(c)).alias(c) for c in ("name", "role")], format_phone(F.col("phone_raw")).alias("phone"),
    ).where(F.col("email") != "")
    fields = ["name", "role", "phone"]
    named = entries.groupBy("email", "document_id").agg(*[_filled(F.col(c), F.col("pos")).alias(c) for c in fields])
    owners = document_companies(documents, sources, companies).groupBy("document_id").agg(F.collect_set("company_id").alias("owners"))
    dated = named.join(documents.select("document_id", "created_at"), "document_id").join(owners, "document_id", "left")
    newest = F.struct(-F.unix_micros("created_at"), F.col("document_id"))
    return dated.groupBy("email").agg(
        *[_filled(F.col(c), newest).alias(c) for c in fields],
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("company_ids"),
        F.count(F.lit(1)).alias("documents"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def company_financials(figures: DataFrame, documents: DataFrame, sources: DataFrame, companies: DataFrame) -> DataFrame:
    """The current value of every metric and period of each company, from the newest document that states it.

    Metric names and currencies are compared without case and outer blanks;
    reversed periods are put right.  Values aren't converted.
    """
    start, end = F.col("period_start"), F.col("period_end")
    clean = figures.dropDuplicates(["figure_id"]).where(
        F.col("metric_key").isNotNull() & end.isNotNull() & F.col("value_num").isNotNull()
    ).select(
        "figure_id", "document_id", "value_num", "unit_raw",
        F.lower(utrim(F.col("metric_key"))).alias("metric"),
        F.greatest(start, end).alias("period_end"),
        F.when(start.isNotNull(), F.least(start, end)).alias("period_start"),
        F.upper(utrim(F.col("currency"))).alias("currency"),
    )
    owned = clean.join(documents.select("document_id", "created_at"), "document_id").join(
        document_companies(documents, sources, companies), "document_id"
    )
    newest = F.struct(-F.unix_micros("created_at"), F.col("document_id"), F.col("figure_id"))
    key = ["company_id", "metric", "period_start", "period_end", "currency"]
    best = owned.groupBy(*key).agg(
        F.min_by(F.struct("value_num", "unit_raw", "document_id"), newest).alias("f"), F.count(F.lit(1)).alias("figures")
    )
    return best.select(*key, "f.value_num", "f.unit_raw", "f.document_id", "figures")
