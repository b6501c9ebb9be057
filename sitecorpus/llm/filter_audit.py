"""How filters interact: what each removes, alone and after others, in every order of application.

Which filters a document fails doesn't depend on their order, so counts of
documents by failed filters (a mask) answer every order.  Four filters look at
one text.  The fifth removes copies of a text that has a smaller id anywhere in
the table.  The table is therefore read as a stream: keyed state holds the
smallest id seen of each text, and when a smaller one arrives, the earlier
document's mask is retracted from the counters of its part and counted again
as a copy.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sitecorpus.llm.common import store, table
from sitecorpus.session import scratch_path, ship_package

#: Keyed state needs RocksDB.  Its logs get no room in advance, which would cost each small partition several megabytes.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Few words, few distinct words, many capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
MASKED = "mask int, content binary"
#: What documents are counted by, and the changes of these counts.
COUNTED = ["part", "mask", "good", "toxic"]
CHANGE = "part string, mask int, good int, toxic int, n long"
Change = Row(*COUNTED, "n")
SEEN = f"content binary, doc_id long, {CHANGE}"
#: Begins the keys of rows that need no state.
SETTLED = b"settled"
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(data: bytes, chars: int) -> int:
    """The bits of the filters that a text fails by itself."""
    words = data.split()
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * chars,
        len(data) > len(data.translate(None, SYMBOLS)),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def masks(text: Column) -> Column:
    """A struct of the failed filters of each text, null as empty, and a 256-bit hash that names the text."""

    @F.pandas_udf(MASKED)
    def masked(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            rows.append((failed_filters(data, len(text or "")), hashlib.sha256(data).digest()))
        return pd.DataFrame(rows, columns=["mask", "content"])

    return masked(text)


def settle_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count rows that have a smaller id of their text in the same batch as copies, and pass on the others.

    So a text with very many copies sends few rows to its state.  The counts
    get keys of their own, which spread them over all tasks.
    """
    task = TaskContext.get().partitionId()
    for number, rows in enumerate(batches):
        copy = rows.doc_id > rows.groupby("content").doc_id.transform("min")
        counts = rows[copy].assign(mask=rows["mask"] | COPY).groupby(COUNTED, as_index=False).agg({"n": "sum", "doc_id": "min"})
        counts["content"] = [SETTLED + f"{task},{number},{i}".encode() for i in range(len(counts))]
        yield pd.concat([rows[~copy], counts])[list(rows.columns)]


class FirstOfText(StatefulProcessor):
    """Keeps the rows that hold the smallest id of a text, and returns the changes of the counts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", f"doc_id long, rows array<struct<{CHANGE}>>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        if key[0].startswith(SETTLED):
            yield from (Change(r.part, r.mask, r.good, r.toxic, r.n) for r in rows)
            return
        came = [(r.doc_id, (r.part, r.mask, r.good, r.toxic, r.n)) for r in rows]
        least, known = min(came)[0], self.first.get()
        firsts = [tuple(r) for r in known[1]] if known else []
        if known and known[0] < least:
            least, firsts = known[0], []
        elif known and known[0] > least:
            for part, mask, good, toxic, n in firsts:
                yield Change(part, mask, good, toxic, -n)
                yield Change(part, mask | COPY, good, toxic, n)
            firsts = []
        now_first = [row for doc_id, row in came if doc_id == least]
        if now_first:
            self.first.update((least, firsts + now_first))
        for doc_id, (part, mask, good, toxic, n) in came:
            yield Change(part, mask if doc_id == least else mask | COPY, good, toxic, n)

    def close(self) -> None:
        pass


def failure_counts(stream: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of a stream by part, failed filters and labels: ``part``, ``mask``, ``good``, ``toxic`` and ``n``.

    Takes all that the stream has now and ends.  Every micro-batch writes its
    changes to a folder of its own, so one that runs again after a failure
    counts once.  ``stream`` has ``doc_id``, ``text`` and ``source``; ``labels``
    has ``doc_id``, ``quality`` and ``toxic``, each 1 or not.
    """
    spark = stream.sparkSession
    ship_package(spark)
    # Spark also loads the stateful step in a worker that doesn't see shipped packages, so it travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    is_one = lambda name: F.max((F.coalesce(F.col(name), F.lit(0)) == 1).cast("int"))
    known = store(labels.groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic")), "labels")
    rows = stream.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), masks(F.col("text")).alias("m")).join(known, "doc_id", "left")
    last = F.lit((1 << 63) - 1)
    rows = rows.select("m.content", F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), "part", "m.mask", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")], F.lit(1).cast("long").alias("n"))
    changes = rows.mapInPandas(settle_copies, SEEN).groupBy("content").transformWithState(FirstOfText(), CHANGE, "Update", "None")
    counts, work = scratch_path(spark, "filter-counts"), scratch_path(spark, "filter-stream")
    spark.createDataFrame([], CHANGE).write.parquet(f"{counts}/batch=-1")

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy(*COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE}
    try:
        for name, value in STATE.items():
            spark.conf.set(name, value)
        query = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", work).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return spark.read.schema(CHANGE).parquet(f"{counts}/batch=*").groupBy(*COUNTED).agg(F.sum("n").alias("n"))


def every_order(rows: pd.DataFrame) -> pd.DataFrame:
    """One part's results for all orders and steps, from its counts by mask."""
    counts = np.zeros((3, 1 << len(FILTERS)), dtype=np.int64)
    counts[:, rows["mask"]] = rows[["n", "good", "toxic"]].to_numpy().T
    masks, found = np.arange(counts.shape[1]), []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            fails, gone = masks & own > 0, masks & earlier > 0
            n, good, toxic = counts[:, fails & ~gone].sum(axis=1)
            found.append(("".join(order), step, counts[0, ~fails & ~gone].sum(), n, counts[0, fails & gone].sum(), counts[0, own], good, toxic, name))
            earlier |= own
    result = pd.DataFrame(found, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "name"])
    result["shapley"] = result.groupby("name").removed.transform("sum")
    return result.assign(part=rows.part.iloc[0])[[column.split()[0] for column in RESULT.split(", ")]]


def interactions(counts: DataFrame) -> DataFrame:
    """From ``failure_counts``, a row of ``RESULT`` for every part, order of the filters and step."""
    by_mask = counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return by_mask.groupBy("part").applyInPandas(every_order, RESULT)


def document_filters(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """How the filters interact on the documents of each source, read in about ``batches`` micro-batches."""
    docs = table(spark, folder, "documents")
    files = -(-len(docs.inputFiles()) // batches)
    # As a pattern, the path may be one file as well as a folder of part files.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{folder}/documents.parquet*")
    return interactions(failure_counts(stream, table(spark, folder, "labels")))
