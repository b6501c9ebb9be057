"""Images of archived pages, and the files of an archive that are copies of something stored."""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..functions.urls import canonical_url
from ..session import cut_lineage, ship_package
from .html_facts import page_facts

#: JPEG markers that begin a frame header, which holds the size: all of C0 to CF but tables and arithmetic coding.
JPEG_FRAMES = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}


def pixel_size(body: bytes | None) -> tuple[int | None, int | None]:
    """Width and height that a PNG, GIF or JPEG file states, None for other or broken files."""
    body = body or b""
    try:
        if body.startswith(b"\x89PNG\r\n\x1a\n") and body[12:16] == b"IHDR":
            return struct.unpack_from(">II", body, 16)
        if body[:6] in (b"GIF87a", b"GIF89a"):
            return struct.unpack_from("<HH", body, 6)
        at = 2 if body.startswith(b"\xff\xd8") else len(body)
        while at + 4 <= len(body) and body[at] == 0xFF:
            marker = body[at + 1]
            if marker in JPEG_FRAMES:
                height, width = struct.unpack_from(">HH", body, at + 5)
                return width, height
            # Fill bytes and markers without content are followed by the next marker.
            bare = marker == 0xFF or marker == 0x01 or 0xD0 <= marker <= 0xD8
            at += (1 if marker == 0xFF else 2) if bare else 2 + struct.unpack_from(">H", body, at + 2)[0]
    except struct.error:
        pass
    return None, None


def pixel_sizes(body: Column) -> Column:
    """A struct of ``width`` and ``height`` for each image file."""

    @F.pandas_udf("width int, height int")
    def measured(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pixel_size(b) for b in bodies], columns=["width", "height"]).astype("Int32")

    return measured(body)


def current_responses(fetches: DataFrame) -> DataFrame:
    """``key, fetch_id, url, is_page``: the latest response with content of every canonical URL, without its body."""
    good = fetches.where(F.col("body").isNotNull() & (F.col("http_status") < 400))
    narrow = good.select(canonical_url(F.col("url")).alias("key"), "fetch_id", "url", "fetched_at", F.lower("content_type").startswith("text/html").alias("is_page"))
    latest = narrow.where("key is not null").groupBy("key").agg(F.max_by(F.struct("fetch_id", "url", "is_page"), F.struct("fetched_at", "fetch_id")).alias("f"))
    return latest.select("key", "f.fetch_id", "f.url", F.coalesce("f.is_page", F.lit(False)).alias("is_page"))


def page_images(fetches: DataFrame, current: DataFrame) -> DataFrame:
    """``page_url, asset_url, alt_text``: each image that the current pages show, with its first alternative text."""
    pages = fetches.where(F.col("body").isNotNull()).join(current.where("is_page").select("fetch_id", F.col("key").alias("page_url")), "fetch_id")
    facts = page_facts(pages, "images").join(current.select("fetch_id", F.col("key").alias("page_url")), "fetch_id")
    images = facts.select("page_url", F.posexplode("images").alias("pos", "image"))
    shown = images.select("page_url", "pos", canonical_url(F.col("image.src")).alias("asset_url"), utrim(F.col("image.alt")).alias("alt")).where("asset_url is not null")
    return shown.groupBy("page_url", "asset_url").agg(F.min_by("alt", F.when(F.col("alt") != "", F.col("pos"))).alias("alt_text"))


def image_bodies(fetches: DataFrame, current: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``asset_url, checksum_sha256`` of the ``wanted`` URLs, and each distinct body once: ``checksum_sha256, data``."""
    hits = current.join(wanted.select("asset_url").distinct(), F.col("key") == F.col("asset_url")).select("asset_url", "fetch_id")
    hashed = fetches.join(hits.select("fetch_id"), "fetch_id", "left_semi").select("fetch_id", F.sha2("body", 256).alias("checksum_sha256"), F.col("body").alias("data"))
    sums = hashed.select("fetch_id", "checksum_sha256").distinct()
    one_each = sums.groupBy("checksum_sha256").agg(F.min("fetch_id").alias("fetch_id"))
    bodies = hashed.join(one_each, ["fetch_id", "checksum_sha256"], "left_semi").dropDuplicates(["checksum_sha256"])
    return hits.join(sums, "fetch_id").select("asset_url", "checksum_sha256"), bodies.select("checksum_sha256", "data")


def asset_catalog(fetches: DataFrame, store: str) -> DataFrame:
    """Every image of every current page, with its text, type, size and checksum.

    Distinct image bodies are written once to the new path ``store`` and
    measured from there.
    """
    spark = fetches.sparkSession
    ship_package(spark)
    # Both are read several times below, and they are small beside the bodies.
    current = cut_lineage(current_responses(fetches))
    shown = cut_lineage(page_images(fetches, current))
    sums, bodies = image_bodies(fetches, current, shown)
    bodies.write.parquet(store)
    sizes = spark.read.parquet(store).select("checksum_sha256", pixel_sizes(F.col("data")).alias("size"))
    measured = shown.join(sums, "asset_url", "left").join(sizes, "checksum_sha256", "left")
    is_logo = F.lower(F.concat_ws(" ", "asset_url", "alt_text")).contains("logo")
    return measured.select(
        "page_url", "asset_url", F.when(is_logo, "logo").otherwise("image").alias("asset_type"), "alt_text", "size.width", "size.height", "checksum_sha256"
    )


def file_links(files: DataFrame, documents: DataFrame, sources: DataFrame, assets: DataFrame) -> DataFrame:
    """``file_id, kind, target_id``: the documents, sources and images that each file is a copy of, by checksum."""
    def targets(rows: DataFrame, kind: str, target: Column) -> DataFrame:
        return rows.select(F.lower("checksum_sha256").alias("checksum"), F.lit(kind).alias("kind"), target.alias("target_id"))

    stored = targets(documents, "document", F.col("document_id")).unionByName(targets(sources, "source", F.col("source_id")))
    stored = stored.unionByName(targets(assets, "asset", F.col("asset_url")).distinct())
    return files.select("file_id", F.lower("checksum_sha256").alias("checksum")).join(stored, "checksum").select("file_id", "kind", "target_id")
