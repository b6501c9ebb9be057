"""Spark schemas of the stored corpus tables.

Times are UTC instants (``TimestampType`` with a UTC session), UUIDs are
strings, and ``contacts`` is one fixed nested shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
STRINGS = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


PERSON = _struct(("email", S), ("name", S), ("role", S), ("phone", S))
CONTACTS = _struct(("emails", STRINGS), ("phones", STRINGS), ("people", T.ArrayType(PERSON)))

SOURCE = _struct(
    ("source_id", S), ("company_id", L), ("url", S), ("source_type", S), ("discovered_at", TS),
    ("last_fetched_at", TS), ("http_status", I), ("etag", S), ("checksum_sha256", S), ("robots_allowed", B),
)
DOCUMENT = _struct(
    ("document_id", S), ("source_id", S), ("doc_type", S), ("published_at", TS), ("title", S),
    ("text_plain", S), ("html_snapshot_url", S), ("pdf_blob_url", S), ("lang", S), ("blob_id", S),
    ("created_at", TS), ("headings", STRINGS), ("contacts", CONTACTS), ("tags", STRINGS), ("checksum_sha256", S),
)
FIGURE = _struct(
    ("figure_id", S), ("document_id", S), ("metric_key", S), ("metric_label_raw", S), ("period_start", T.DateType()),
    ("period_end", T.DateType()), ("value_num", T.DecimalType(38, 10)), ("currency", S), ("unit_raw", S),
    ("normalized_to", S), ("notes", S),
)
BLOB = _struct(
    ("blob_id", S), ("content_type", S), ("content_length", L), ("checksum_sha256", S), ("data", T.BinaryType()),
    ("created_at", TS),
)
CONTACT = _struct(
    ("document_id", S), ("name", S), ("role", S), ("email", S), ("phone_raw", S), ("phone_digits", S),
    ("email_norm", S), ("phone_norm", S), ("source", S),
)

CORPUS_TABLES = {"source_state": SOURCE, "document_versions": DOCUMENT, "figures": FIGURE}
