"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

To find close pairs, each 64-bit fingerprint is cut into blocks.  If two
differ in at most ``d`` bits, at least ``blocks - d`` blocks are equal, so
joining on every choice of that many blocks finds all close pairs; the join
then compares the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecorpus.llm.common import content_key, store, table
from sitecorpus.llm.components import connected_components
from sitecorpus.session import ship_package

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash over shingles of ``words`` words, repeats included, as a signed 64-bit integer.

    Words are split at ASCII white space after A-Z is lower-cased.  A text of
    fewer words is one shingle; without any word the result is 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = found[at : at + CHUNK + words - 1]
        shingles = zip(*(part[i:] for i in range(words))) if n > 1 or len(found) == words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """A column of ``fingerprint``."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text)


def block_masks(distance: int, blocks: int) -> list[int]:
    """Masks, as signed 64-bit integers, for every choice of ``blocks - distance`` of the blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(parts, blocks - distance))]


def close_pairs(distinct: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the column ``fingerprint``, which has no repeats, at ``distance`` bits or fewer."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(distance, blocks))]))
    cut = distinct.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    left, right = cut.withColumnRenamed("fingerprint", "a"), cut.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = left.join(right, ["choice", "bits"]).where((F.col("a") < F.col("b")) & near)
    return pairs.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Groups of documents linked, directly or through others, by close fingerprints.

    Takes ``doc_id`` and ``text`` (null counts as empty) and returns a row per
    row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of its group (null only if no document there has an id).  Equal
    fingerprints are joined once, however many documents share them.
    """
    ship_package(docs.sparkSession)
    marked = store(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")), "fingerprints")
    first = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(close_pairs(first.select("fingerprint"), distance, blocks))
    linked = first.join(nodes, first.fingerprint == nodes.node, "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = store(linked.join(ids, "component").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, **limits) -> DataFrame:
    """Of each near-duplicate group, the row with the smallest ``doc_id`` (null last), unchanged.

    Exactly one row stays, also where a row is repeated as a whole.
    """
    key = content_key(F.col("doc_id"), F.col("text"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), **limits)
    kept = store(groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct(), "kept")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(kept, "key", "left_semi")
    numbered = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    return numbered.where("copy = 1").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
