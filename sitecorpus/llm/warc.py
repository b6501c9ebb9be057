"""Web archives: write pages as WARC records, and read captures back.

A capture has three records: the request, the response and metadata.  A page
whose payload equals another's is a revisit, a response without payload that
names the record holding it.  Each record is a gzip member of its own, so that
readers can seek to it.  Reading joins the records of a capture through
their concurrent-to identifiers into one nested row.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sitecorpus.llm.common import file_system, store, table
from sitecorpus.session import scratch_path, ship_package

RECORD_END = "\r\n\r\n"
#: Between two records of a file.  Payloads may hold it too, so the reader goes by lengths.
NEXT_RECORD = RECORD_END + "WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_COLUMNS = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, payload_digest string, payload_bytes long, http_header string, body binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 40 bits at a time make 10 digits of base 16 and 8 of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def _record(kind: str, record_id: Column, fields: list[Column], block: Column) -> Column:
    """A record as text; null fields are left out."""
    head = F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">"))
    return F.concat(F.concat_ws("\r\n", head, *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(RECORD_END), block)


@F.pandas_udf(BinaryType())
def _gzip_member(records: pd.Series) -> pd.Series:
    """Each record compressed by itself, without its last byte, which is zero.

    A gzip member ends with its length in four bytes, the lowest first, so the
    last is zero below 16 MB.  Longer records are followed by an empty member.
    """

    def member(record: bytes) -> bytes:
        packed = gzip.compress(record, 6, mtime=0)
        return (packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0))[:-1]

    return records.map(member)


def _rename_parts(spark: SparkSession, path: str, ending: str) -> None:
    """Give the files just written to ``path`` the name ending that archive readers look for."""
    files, folder = file_system(spark, path)
    for part in files.listStatus(folder):
        name = part.getPath().getName()
        if name.endswith(".txt"):
            files.rename(part.getPath(), file_system(spark, f"{path}/{name.removesuffix('.txt')}{ending}")[1])


def write_archives(captures: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``captures`` (``url``, ``payload`` binary, ``metadata`` string) as ``.warc.gz`` files under ``path``.

    Of captures with equal payloads those with the greatest ``rank`` hold it as responses
    (more than one only where ``rank`` is equal); the others are revisits.
    Null payloads are empty.  Record ids are made from the contents: writing
    the same captures again gives the same ids, and so do rows alike in every column.
    """
    rows = captures.select("url", "metadata", "rank", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    hashed = F.md5(F.to_json(F.struct("digest", "rank", "url", "metadata")))
    rows = rows.withColumn("id", F.regexp_replace(hashed, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))
    best = rows.groupBy("digest").agg(F.max(F.struct("rank", "id", "url")).alias("best"))
    marked = rows.join(store(best, "payload-digests"), "digest").withColumn("is_response", F.col("rank").eqNullSafe(F.col("best.rank")))

    def named(part: str) -> Column:
        return F.concat(F.lit("urn:uuid:"), F.col("id"), F.lit(part))

    def address(url: str) -> Column:
        return F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")

    uri = address("url")
    at = [F.concat(F.lit("WARC-Target-URI: "), uri), F.lit(f"WARC-Date: {date}")]
    with_response = F.concat(F.lit("WARC-Concurrent-To: <"), named(""), F.lit(">"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    held_by = [
        F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), F.col("best.id"), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), address("best.url")),
        F.lit(f"WARC-Refers-To-Date: {date}"),
    ]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(RECORD_END))
    http_type = F.lit("Content-Type: application/http; msgtype=response")
    answer = F.when(F.col("is_response"), _record("response", named(""), [*at, digest, http_type], F.concat(http, F.col("payload").cast("string")))).otherwise(
        _record("revisit", named(""), [*at, digest, *held_by, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"), http_type], http)
    )
    asked = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + RECORD_END))
    request = _record("request", named("#request"), [*at, with_response, F.lit("Content-Type: application/http; msgtype=request")], asked)
    metadata = _record("metadata", named("#metadata"), [*at, with_response, F.lit("Content-Type: application/json")], F.coalesce("metadata", F.lit("")))
    records = marked.select(F.explode(F.array(request, answer, metadata)).alias("value"))
    members = records.select(_gzip_member(F.concat("value", F.lit(RECORD_END)).cast("binary")).cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("compression", "none").text(path)
    _rename_parts(captures.sparkSession, path, ".warc.gz")


def _header_fields(head: bytes) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def split_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Header fields and block of each record, from an archive cut at ``NEXT_RECORD``.

    A part that ends before its record does was cut inside the block and is
    joined with the next.  A record cut short by the end of a file is dropped.
    One without a readable length ends where the next begins.
    """
    cut, held = NEXT_RECORD.encode(), bytearray()
    for part in parts:
        if part.startswith(b"WARC/1."):
            held = bytearray(part[len(b"WARC/1.") :])
        elif held:
            held += cut + part
        else:
            held = bytearray(part)
        while held:
            end = held.find(b"\r\n\r\n")
            fields = _header_fields(bytes(held[:end])) if end >= 0 else {}
            claimed = fields.get("content-length", [""])[0]
            if end >= 0 and not re.fullmatch("[0-9]{1,18}", claimed):
                yield fields, bytes(held[end + 4 :]).removesuffix(RECORD_END.encode())
                held = bytearray()
                break
            length = int(claimed or 0)
            if end < 0 or len(held) < end + 4 + length:
                break
            yield fields, bytes(held[end + 4 : end + 4 + length])
            rest = held[end + 4 + length :]
            held = rest[len(cut) :] if rest.startswith(cut) else bytearray()


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("http_header", pa.string()), ("body", pa.binary())])
    rows, size = [], 0
    for fields, block in split_records(part.as_py() for batch in batches for part in batch.column(0)):
        kind = fields.get("warc-type", [""])[0]
        header, body = b"", block
        if kind in ("request", "response", "revisit"):
            header, _, body = block.partition(b"\r\n\r\n")
        claimed = re.search(rb"(?im)^content-length:\s*(\d{1,18})\b", header)
        rows.append(
            {
                "record_id": fields.get("warc-record-id", [None])[0],
                "type": kind,
                "concurrent_to": fields.get("warc-concurrent-to", []),
                "refers_to": fields.get("warc-refers-to", [None])[0],
                "payload_digest": fields.get("warc-payload-digest", [None])[0],
                "payload_bytes": int(claimed[1]) if claimed and kind == "revisit" else len(body),
                "http_header": header.decode("utf-8", "replace"),
                "body": body,
            }
        )
        size += len(body)
        if size > 1 << 24 or len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzipped WARC files under ``path``, with the columns of ``RECORD_COLUMNS``.

    Files are streamed, one task each.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", NEXT_RECORD).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_read_records, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit, with ``requests`` and ``metadata`` as lists of records.

    Records belong together if either names the other as concurrent; a capture
    without such records has empty lists.  The records are stored first, so
    that archives are parsed once.
    """
    records = store(records, "records")
    answers = records.where("type in ('response', 'revisit')")
    others = records.where("type in ('request', 'metadata')")
    member = F.struct("type", "record_id", "http_header", F.col("body").cast("string").alias("body")).alias("member")
    naming = others.select(F.explode("concurrent_to").alias("capture"), member)
    named = answers.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id"))
    named = named.join(others.select("record_id", member), "record_id").select("capture", "member")
    members = naming.union(named).groupBy("capture").agg(F.collect_set("member").alias("members"))
    joined = answers.join(members, F.col("record_id") == F.col("capture"), "left")

    def of_type(kind: str) -> Column:
        return F.filter(F.coalesce("members", F.array().cast(members.schema["members"].dataType)), lambda m: m.type == kind)

    return joined.select(
        "record_id", "type", "refers_to", "payload_digest", "payload_bytes", F.col("body").alias("payload"), of_type("request").alias("requests"), of_type("metadata").alias("metadata")
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives, and say for each page how its payload is stored."""
    pages = table(spark, folder, "pages")
    about = F.to_json(F.struct("page_id", "url"))
    archives = scratch_path(spark, "archives")
    write_archives(pages.select("url", F.col("html").cast("binary").alias("payload"), about.alias("metadata"), F.col("page_id").alias("rank")), archives)
    captures = assemble_captures(read_records(spark, archives).withColumn("body", F.when(F.col("type") == "metadata", F.col("body"))))
    page_id = F.get_json_object(F.col("metadata")[0].body, "$.page_id").cast("long")
    found = store(captures.select(page_id.alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), F.col("type").alias("record_type")), "captures")
    held = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("page_id").alias("held_by"))
    revisit = F.col("record_type") == "revisit"
    return found.join(store(held, "payloads"), "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", F.when(revisit, F.col("held_by")).alias("refers_to"))
