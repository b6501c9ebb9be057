"""Shards of nearly equal size by histogram sort.

Splitters are places in the order of (key, row hash).  Each round counts,
exactly and over all rows, the bytes in every range between two candidate
boundaries around each splitter, and goes on inside the range that holds it,
until the range is within tolerance.  Only these counts reach the driver, and
the rows are exchanged once, when all splitters are known.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import store, table, with_place

#: Each round cuts a range into this many bits' worth of ranges.
ROUND_BITS = 10
SIGN = 1 << 63


@dataclass
class Search:
    """A splitter's range: the leading bits of its rows, and the bytes before it and in it."""

    target: float
    key: int | None = None
    prefix: int = 0
    before: int = 0
    inside: int = 0
    shift: int = 64

    def nearest(self) -> tuple[int, int]:
        """The boundary of the range that is nearer to the target, as (key, hash)."""
        after = self.before + self.inside - self.target < self.target - self.before
        at = (self.prefix + after) << self.shift
        if self.key is None:
            return at, 0
        return self.key + (at >> 64), at % (1 << 64)


def _unsigned(col: Column) -> Column:
    """Longs as if unsigned, in the same order."""
    return col.bitwiseXOR(F.lit(-SIGN))


def _as_long(value: int) -> int:
    return value - (1 << 64) if value >= SIGN else value


def _count_round(sizes: DataFrame, column: str, key: int | None, searches: list[Search]) -> None:
    """Narrow ``searches``, all at one shift, by the next bits of ``column``."""
    old = searches[0].shift
    new = max(0, old - ROUND_BITS)
    rows = sizes if key is None else sizes.where(F.col("key") == F.lit(_as_long(key)))
    if old < 64:
        rows = rows.where(F.shiftrightunsigned(column, old).isin([_as_long(p) for p in {s.prefix for s in searches}]))
    found = rows.groupBy(F.shiftrightunsigned(column, new).alias("prefix")).agg(F.sum("size").alias("size")).collect()
    ranges = sorted((r.prefix % (1 << 64), r["size"]) for r in found)
    for s in searches:
        before, outer = s.before, s.prefix
        for prefix, size in ranges:
            if old < 64 and prefix >> (old - new) != outer:
                continue
            s.key, s.prefix, s.before, s.inside, s.shift = key, prefix, before, size, new
            if before + size >= s.target:
                break
            before += size


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The ``shards - 1`` boundaries, as (key, hash), that cut ``sizes`` (``key``, ``hash``, ``size``) evenly.

    A boundary is off by at most ``tolerance`` of a shard's share or by half of
    one row's size, whichever is more.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    searches = [Search(total * i / shards) for i in range(1, shards)]
    if not total:
        return [s.nearest() for s in searches]
    allowed = tolerance * total / shards
    open_searches = searches
    while open_searches:
        by_step: dict[tuple, list[Search]] = {}
        for s in open_searches:
            key = s.prefix if s.key is None and s.shift == 0 else s.key
            if s.key is None and s.shift == 0:
                s.shift = 64
            by_step.setdefault((key, s.shift), []).append(s)
        for (key, _), group in by_step.items():
            _count_round(sizes, "key" if key is None else "hash", key, group)
        open_searches = [s for s in open_searches if s.inside > allowed and not (s.key is not None and s.shift == 0)]
    return sorted(s.nearest() for s in searches)


def shard_of(key: Column, hashed: Column, splitters: list[tuple[int, int]], first: int = 0) -> Column:
    """The number of splitters at or before a row, by binary search in a tree of conditions."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    at_key, at_hash = splitters[mid]
    if at_key >> 64:
        return shard_of(key, hashed, splitters[:mid], first)
    at_key, at_hash = (F.lit(v - SIGN) for v in (at_key, at_hash))
    right = (key > at_key) | ((key == at_key) & (hashed >= at_hash))
    return F.when(right, shard_of(key, hashed, splitters[mid + 1 :], first + mid + 1)).otherwise(shard_of(key, hashed, splitters[:mid], first))


def into_shards(docs: DataFrame, size: Column, key: str = "doc_id", shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard from 0 without gaps.

    Shards are ranges of ``key``, an integer column, null first, and nearly
    equal in the sum of ``size``.  Rows that share a key may be cut apart by a
    stored hash of their columns and number, so neither a frequent key nor a
    row that is repeated very often makes a large shard.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    order = F.coalesce(F.col(key).cast("long"), F.lit(-SIGN))
    rows = store(docs.withColumn("__hash", F.xxhash64(*docs.columns, F.monotonically_increasing_id())), "hashed-rows")
    sizes = store(rows.select(_unsigned(order).alias("key"), _unsigned(F.col("__hash")).alias("hash"), size.cast("long").alias("size")), "shard-sizes")
    splitters = find_splitters(sizes, shards, tolerance)
    parts = math.isqrt(sizes.count()) + 1
    placed = rows.withColumn("shard", shard_of(order, F.col("__hash"), splitters))
    placed = placed.withColumn("__part", F.pmod("__hash", F.lit(parts)))
    return with_place(placed, ["shard"], ["__part"], [F.col("__hash")], "slot").drop("__hash", "__part")


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents")
    narrow = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = into_shards(narrow, F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
