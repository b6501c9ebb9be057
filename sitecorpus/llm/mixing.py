"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often.  With the
source's documents in order of size, the expected copies are summed up, one
random offset per source is added, and a document is taken once for each whole
number that the sum crosses there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecorpus.llm.common import BETWEEN_WORDS, pieces, store, table, with_place

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)


def count_words(text: Column) -> Column:
    return F.size(pieces(text, BETWEEN_WORDS)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source (``source``, ``source_size``), add ``target``: how much of it the mix should hold.

    The mix is ``share`` of all sizes, dealt by weight; no target is above
    ``most`` times the source's size, and what that leaves over is dealt again
    among the others.  That is ``min(most * size, level * weight)`` at the level
    where the sum is right: the highest one over all numbers of full sources,
    taken in the order in which they fill up.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("full", most * F.col("source_size"))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("full") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    full, light = F.coalesce(F.sum("full").over(filled), F.lit(0.0)), F.coalesce(F.sum("weight").over(filled), F.lit(0))
    weighed = weighed.withColumn("level", (share * F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - light))
    return weighed.select("source", "source_size", F.least("full", F.max("level").over(everything) * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    Takes ``doc_id``, ``source`` and ``size`` (a whole number, not null); null is a
    source of its own, and a source without any size gets no copies.  ``mix``
    goes to ``source_targets``.  The same rows give the same mix.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = store(docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")), "source-sizes")
    targets = store(source_targets(sizes, **mix), "source-targets")
    parts = math.isqrt(sizes.agg(F.sum("rows")).first()[0] or 0) // 4 + 1
    name = F.to_json(F.struct("source")).alias("__name")
    ordered = docs.select("*", name).withColumn("__class", F.floor(16 * F.log2(F.col("size") + 1)))
    ordered = ordered.withColumn("__part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    placed = with_place(ordered, ["__name"], ["__class", "__part"], [F.col("size"), F.col("doc_id")], "__place").drop("__class", "__part")
    mixed = placed.join(targets.select(name, "source_size", "target"), "__name").drop("__name")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    crossed = F.floor((F.col("__place") + 1) * expected + offset) - F.floor(F.col("__place") * expected + offset)
    return mixed.withColumn("copies", crossed).drop("__place")


def mixed_documents(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """The mix itself: the rows of ``docs`` unchanged, each as often as it is taken, sizes counted in words."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("__document"))
    taken = with_copies(sized, seed, **mix).select("__document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select("__document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, folder, "documents")
    sizes = store(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    return with_copies(sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
