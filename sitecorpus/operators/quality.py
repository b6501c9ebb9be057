"""Corpus-wide jobs: rule audits, cascading deletes, table counts, search and bulk lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Allowed values of the checked text columns.
SOURCE_TYPES = ["html", "pdf", "image", "sitemap"]
DOC_TYPES = ["about", "press", "report", "interim", "governance", "unknown"]


def _rows(df: DataFrame, table: str, rule: str, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(id_col).cast("string").alias("row_id"))


def _key_breaks(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Rows whose id is NULL or occurs more than once."""
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    dup = df.join(counts.where(F.col("_n") > 1).select(id_col), id_col, "left_semi")
    return _rows(df.where(F.col(id_col).isNull()).unionByName(dup), table, "primary_key", id_col)


def _shared(df: DataFrame, table: str, rule: str, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Rows that share the (non-NULL) key columns with another row."""
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    keyed = df.where(cond)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return _rows(keyed.join(counts, list(keys), "left_semi"), table, rule, id_col)


def _orphans(df: DataFrame, table: str, col: str, id_col: str, parent: DataFrame, parent_id: str) -> DataFrame:
    ids = parent.select(F.col(parent_id).alias(col)).where(F.col(col).isNotNull()).distinct()
    return _rows(df.where(F.col(col).isNotNull()).join(ids, col, "left_anti"), table, f"foreign_key:{col}", id_col)


def constraint_audit(companies: DataFrame, sources: DataFrame, documents: DataFrame, figures: DataFrame) -> DataFrame:
    """Rows that break the corpus's key, uniqueness, not-null, allowed-value or reference rules.

    Columns: ``table_name, rule, row_id`` (row_id is the row's first column), distinct.
    """
    parts = [
        _key_breaks(companies, "listed_companies", "company_id"),
        _key_breaks(sources, "source_state", "source_id"),
        _key_breaks(documents, "document_versions", "document_id"),
        _key_breaks(figures, "figures", "figure_id"),
        _rows(companies.where(F.col("name").isNull()), "listed_companies", "not_null:name", "company_id"),
        _rows(sources.where(F.col("url").isNull()), "source_state", "not_null:url", "source_id"),
        _rows(
            sources.where(F.col("source_type").isNotNull() & ~F.col("source_type").isin(*SOURCE_TYPES)),
            "source_state", "enum:source_type", "source_id",
        ),
        _rows(
            documents.where(F.col("doc_type").isNotNull() & ~F.col("doc_type").isin(*DOC_TYPES)),
            "document_versions", "enum:doc_type", "document_id",
        ),
        _shared(sources.withColumn("_lurl", F.lower("url")), "source_state", "unique:url", "source_id", ["_lurl"]),
        _shared(sources, "source_state", "unique:company_id,url", "source_id", ["company_id", "url"]),
        _shared(documents, "document_versions", "unique:source_id,checksum_sha256", "document_id", ["source_id", "checksum_sha256"]),
        _orphans(sources, "source_state", "company_id", "source_id", companies, "company_id"),
        _orphans(documents, "document_versions", "source_id", "document_id", sources, "source_id"),
        _orphans(figures, "figures", "document_id", "figure_id", documents, "document_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cascade_delete(
    sources: DataFrame, documents: DataFrame, figures: DataFrame, doomed: DataFrame, contacts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Remove the sources in ``doomed`` (a DataFrame with ``source_id``) and everything that depends on them.

    Returns ``removed`` (``table_name, row_id``) and the remaining
    ``source_state``, ``document_versions``, ``figures`` and, when given,
    ``contacts`` tables.  Documents without an existing source and figures
    without a document are left alone; blobs stay.
    """
    gone_src = sources.join(doomed.select("source_id").distinct(), "source_id", "left_semi")
    gone_doc = documents.join(gone_src.select("source_id").distinct(), "source_id", "left_semi")
    gone_fig = figures.join(gone_doc.select("document_id").distinct(), "document_id", "left_semi")
    removed = (
        gone_src.select(F.lit("source_state").alias("table_name"), F.col("source_id").alias("row_id"))
        .unionByName(gone_doc.select(F.lit("document_versions").alias("table_name"), F.col("document_id").alias("row_id")))
        .unionByName(gone_fig.select(F.lit("figures").alias("table_name"), F.col("figure_id").alias("row_id")))
        .distinct()
    )
    out = {
        "removed": removed,
        "source_state": sources.join(gone_src.select("source_id").distinct(), "source_id", "left_anti"),
        "document_versions": documents.join(gone_doc.select("source_id").distinct(), "source_id", "left_anti"),
        "figures": figures.join(gone_doc.select("document_id").distinct(), "document_id", "left_anti"),
    }
    if contacts is not None:
        out["contacts"] = contacts.join(gone_doc.select("document_id").distinct(), "document_id", "left_anti")
    return out


def table_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """``(table_name, row_count)`` per named table; NULL for a table that could not be read."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TOKEN_PATTERN = "[\\p{L}\\p{Nd}]+"


def query_tokens(query: str) -> list[str]:
    """The distinct tokens of a search query, as the documents are tokenised."""
    import regex

    return list(dict.fromkeys(t.lower() for t in regex.findall(r"[\p{L}\p{Nd}]+", query)))


def fulltext_search(documents: DataFrame, query: str) -> DataFrame:
    """Documents whose title and text hold every query token: ``document_id, hits``.

    Tokens are maximal runs of letters and digits, lower-cased.  Tokens are
    filtered to the query's inside the scan, so only matching tokens are
    shuffled to the per-document count.
    """
    terms = query_tokens(query)
    if not terms:
        return documents.select("document_id", F.lit(0).cast("bigint").alias("hits")).limit(0)
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("text_plain")))
    toks = documents.select("document_id", F.explode(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)).alias("t"))
    hits = toks.where(F.col("t").isin(*terms)).groupBy("document_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("t").alias("_terms")
    )
    return hits.where(F.col("_terms") == len(terms)).select("document_id", "hits")


def figure_lookup(
    figures: DataFrame, metric_keys: Sequence[str], period_from: dt.date, period_to: dt.date
) -> DataFrame:
    """Distinct figures whose metric key is among ``metric_keys`` and whose period end lies in the range."""
    spark = figures.sparkSession
    keys = spark.createDataFrame([(k,) for k in dict.fromkeys(metric_keys)], "metric_key string")
    hit = figures.where(F.col("period_end").between(F.lit(period_from), F.lit(period_to))).join(keys, "metric_key", "left_semi")
    return hit.dropDuplicates(["figure_id"]).select(
        "figure_id", "document_id", "metric_key", "period_start", "period_end", "value_num", "currency"
    )
