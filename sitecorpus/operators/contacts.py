"""Stored document contacts: phone formatting, flat rows, the curated contact table and lookups.

A document's ``contacts`` value nests three lists (people, emails, phones).
``contacts_flatten`` turns them into rows in one pass over the documents;
``contacts_sync`` derives the curated table keyed by (document, email,
phone digits), where a person outranks a bare email or phone on a clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.phones import format_phone
from ..functions.text import digits_only

FLAT_TYPE = "struct<source:string,rank:int,pos:int,name:string,role:string,email:string,phone_raw:string,phone_digits:string>"


def _null() -> Column:
    return F.lit(None).cast("string")


def phone_normalize(documents: DataFrame) -> DataFrame:
    """``(phone, formatted)`` for every distinct phone string in stored contacts."""
    phones = F.concat(
        F.coalesce(F.col("contacts.phones"), F.array().cast("array<string>")),
        F.coalesce(F.transform("contacts.people", lambda p: p["phone"]), F.array().cast("array<string>")),
    )
    distinct = documents.select(F.explode(phones).alias("phone")).where(F.col("phone").isNotNull()).distinct()
    return distinct.select("phone", format_phone(F.col("phone")).alias("formatted"))


def _entries(contacts: Column) -> Column:
    """All contact entries of one document as flat structs, people first, then emails, then phones."""
    empty = F.array().cast(f"array<{FLAT_TYPE}>")
    people = F.transform(
        contacts["people"],
        lambda p, i: F.struct(
            F.lit("people").alias("source"), F.lit(0).alias("rank"), i.alias("pos"),
            p["name"].alias("name"), p["role"].alias("role"), p["email"].alias("email"),
            p["phone"].alias("phone_raw"), F.coalesce(digits_only(p["phone"]), F.lit("")).alias("phone_digits"),
        ),
    )
    emails = F.transform(
        contacts["emails"],
        lambda e, i: F.struct(
            F.lit("emails").alias("source"), F.lit(1).alias("rank"), i.alias("pos"),
            _null().alias("name"), _null().alias("role"), e.alias("email"), _null().alias("phone_raw"), _null().alias("phone_digits"),
        ),
    )
    phones = F.transform(
        contacts["phones"],
        lambda ph, i: F.struct(
            F.lit("phones").alias("source"), F.lit(2).alias("rank"), i.alias("pos"),
            _null().alias("name"), _null().alias("role"), _null().alias("email"), ph.alias("phone_raw"), digits_only(ph).alias("phone_digits"),
        ),
    )
    return F.concat(F.coalesce(people, empty), F.coalesce(emails, empty), F.coalesce(phones, empty))


def flat_contacts(documents: DataFrame) -> DataFrame:
    """Flat contact entries with their list rank; one scan of the documents, no shuffle."""
    return documents.select("document_id", F.inline(_entries(F.col("contacts"))))


def contacts_flatten(documents: DataFrame) -> DataFrame:
    """Nested contacts as rows labelled people, emails or phones, without de-duplication."""
    return flat_contacts(documents).select(
        "document_id", "source", "pos", "name", "role", "email", "phone_raw", "phone_digits"
    )


def contacts_sync(
    documents: DataFrame, existing: DataFrame | None = None, document_ids: DataFrame | None = None
) -> DataFrame:
    """Curated contacts: one row per (document_id, email_norm, phone_norm).

    People keep name, role and email (phone left out, digits ''); emails keep
    the address; phones keep the number and its digits.  On a key clash the
    first entry wins: people, then emails, then phones, then list position.
    ``document_ids`` (a DataFrame with ``document_id``) limits the rebuild
    to those documents; rows of other documents in ``existing`` are kept.
    """
    docs = documents if document_ids is None else documents.join(document_ids, "document_id", "left_semi")
    flat = flat_contacts(docs).select(
        "document_id",
        "rank",
        "pos",
        "source",
        "name",
        "role",
        "email",
        F.when(F.col("source") == "phones", F.col("phone_raw")).alias("phone_raw"),
        F.when(F.col("source") == "phones", F.col("phone_digits")).otherwise(F.lit("")).alias("phone_digits"),
    )
    keyed = flat.withColumn("email_norm", F.coalesce(F.col("email"), F.lit(""))).withColumn("phone_norm", F.col("phone_digits"))
    best = keyed.groupBy("document_id", "email_norm", "phone_norm").agg(
        F.min_by(F.struct("name", "role", "email", "phone_raw", "phone_digits", "source"), F.struct("rank", "pos")).alias("c")
    )
    fresh = best.select(
        "document_id", "c.name", "c.role", "c.email", "c.phone_raw", "c.phone_digits", "email_norm", "phone_norm", "c.source"
    )
    if existing is None:
        return fresh
    replaced = docs.select("document_id") if document_ids is None else document_ids.select("document_id")
    kept = existing.join(replaced, "document_id", "left_anti").select(*fresh.columns)
    return kept.unionByName(fresh)


def contacts_export_rows(contacts: DataFrame, documents: DataFrame) -> DataFrame:
    """Curated contacts with their document's title and URL (HTML snapshot, else PDF)."""
    docs = documents.select(
        "document_id", "title", F.coalesce("html_snapshot_url", "pdf_blob_url").alias("url")
    ).dropDuplicates(["document_id"])
    return contacts.join(docs, "document_id").select(
        "document_id", "title", "url", "name", "role", "email", "phone_raw", "source", "email_norm", "phone_norm"
    )


# Quotes are doubled and blanks kept, so that any value survives the round trip.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_contacts_csv(rows: DataFrame, path: str) -> None:
    """Write the export as one CSV file with a header row.

    The rows are computed in parallel; only the final write is a single task,
    which is what one file means.
    """
    rows.repartition(1).sortWithinPartitions("document_id", "email_norm", "phone_norm").write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_contacts_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the export back; CSV can't tell '' from NULL, and the key columns are never NULL."""
    schema = ", ".join(f"{c} string" for c in columns)
    rows = spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
    return rows.fillna("", ["email_norm", "phone_norm"])


def contact_lookup(
    contacts: DataFrame, emails: Sequence[str] = (), phones: Sequence[str] = ()
) -> DataFrame:
    """Curated contacts whose lower-cased email or phone digits are among the given keys.

    Keys are joined, not filtered with literals, so a lookup of millions of
    keys is a (broadcast or shuffled) semi join the optimizer chooses.
    """
    spark = contacts.sparkSession
    out = None
    if emails:
        keys = _keys(spark, [e.lower() for e in emails])
        hit = contacts.join(keys, F.lower(contacts["email_norm"]) == keys["k"], "left_semi")
        out = hit
    if phones:
        keys = _keys(spark, list(phones))
        hit = contacts.join(keys, contacts["phone_norm"] == keys["k"], "left_semi")
        out = hit if out is None else out.unionByName(hit)
    if out is None:
        return contacts.limit(0)
    return out.dropDuplicates(["document_id", "email_norm", "phone_norm"])


def _keys(spark: SparkSession, values: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in dict.fromkeys(values)], "k string")
