"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``, the smallest node it reaches.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so far ends of a chain meet in few rounds.  The
    driver only learns whether a label has changed.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        nearer = store(labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        jump = nearer.select(F.col("node").alias("via"), F.col("label").alias("further"))
        labels = store(nearer.join(jump, F.col("label") == F.col("via")).select("node", "old", F.col("further").alias("label")), "labels")
        changed = not labels.where("label <> old").isEmpty()
        labels = labels.select("node", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")
