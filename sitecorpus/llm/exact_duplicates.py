"""Exact de-duplication: group by a 128-bit content hash, then compare the bytes inside each group.

The hash of every text is stored once in a narrow table.  Texts are read a
second time only for hashes that occur twice or more, to find texts that
differ although their hashes agree; such texts form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import BLANKS, broadcast_if_small, store, table


def without_blanks(text: Column) -> Column:
    """The text, null as empty, without its ASCII white space."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def content_hash(text: Column) -> Column:
    """MD5, 128 bits, as binary."""
    return F.unhex(F.md5(text.cast("binary")))


def colliding_hashes(texts: DataFrame, repeated: DataFrame, broadcast_rows: int) -> DataFrame:
    """Of the ``repeated`` hashes, those under which the column ``content`` has several values.

    Every task keeps the least and greatest text of a hash, so a text with
    very many copies is compared where it is read and hardly moves.
    """
    again = texts.join(broadcast_if_small(repeated, broadcast_rows), "hash", "left_semi")
    bounds = again.groupBy("hash").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
    return bounds.where("least <> greatest").select("hash")


def duplicate_groups(docs: DataFrame, hashed: Column | None = None, broadcast_rows: int = 4_000_000) -> DataFrame:
    """Groups of documents that are equal but for white space.

    Takes ``doc_id`` and ``text`` and returns a row per row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).  The row whose original text is longest stays, then
    the one with the smallest ``doc_id``, null last; of rows equal in that too,
    exactly one stays.  ``hashed`` replaces the hash of the column ``content``.
    """
    hashed = content_hash(F.col("content")) if hashed is None else hashed
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), without_blanks(F.col("text")).alias("content"))
    texts = texts.withColumn("hash", hashed)
    rows = store(texts.select("doc_id", "length", "hash", F.sha2("content", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")), "hashes")
    repeated = store(rows.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    colliding = store(colliding_hashes(texts, repeated, broadcast_rows), "colliding-hashes")
    if not colliding.isEmpty():
        # Texts that share a 128-bit hash are told apart by their second, 256-bit one.
        split = rows.join(colliding.withColumn("collides", F.lit(True)), "hash", "left")
        rows = split.withColumn("hash", F.when(F.col("collides"), F.unhex("text_sha256")).otherwise(F.col("hash"))).drop("collides")
    rank = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = rows.groupBy("hash").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = store(groups.select("hash", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size"), "duplicate-groups")
    alone = F.col("group_size").isNull()
    return rows.join(groups, "hash", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return duplicate_groups(table(spark, folder, "documents"))
