"""Helpers shared by the training-data operators: document keys, text functions, stored tables."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecorpus.session import scratch_path

#: White space between words: the ASCII blank and U+0009 to U+000D.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


_STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it,
    and the planner knows its size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if (stored := _STORED.get()) is not None:
        stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that deletes the tables ``store`` has written inside the block, but for the newest.

    A chain of steps calls it after storing each step's result, which no
    longer needs the tables before it.
    """
    stored: list[str] = []

    def delete_older() -> None:
        while len(stored) > 1:
            files, path = file_system(spark, stored.pop(0))
            files.delete(path, True)

    token = _STORED.set(stored)
    try:
        yield delete_older
    finally:
        _STORED.reset(token)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as its kind of path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def broadcast_if_small(stored: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a stored table of narrow rows when it has at most ``max_rows``; else join it by a shuffle."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def pieces(text: Column, between: str) -> Column:
    """The parts of a text that a pattern separates, without empty ones; none for null."""
    return F.coalesce(F.array_remove(F.split(text, between), ""), F.array().cast("array<string>"))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def content_key(doc_id: Column, text: Column) -> Column:
    """Names a document by its id and text, so that rows sharing an id but not a text stay apart; null ids sort last."""
    return F.struct(F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(doc_id, text).alias("hash"))


def with_place(rows: DataFrame, group: list[str], buckets: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place in its group, from 0 and without gaps.

    Rows are numbered inside small buckets, which follow each other in the
    order of ``buckets``, and a table of bucket counts says where each begins.
    So a group holding most of the rows is still spread over all tasks.  The
    columns ``group`` and ``buckets`` have no nulls: rows then move only once.
    """
    keys = [*group, *buckets]
    here = Window.partitionBy(*group).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.select(*[F.col(k).alias(f"__{k}") for k in keys], (F.sum("__n").over(here) - F.col("__n")).alias("__start"))
    numbered = rows.withColumn("__row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = [F.col(k) == F.col(f"__{k}") for k in keys]
    placed = numbered.join(starts, same).withColumn(name, F.col("__start") + F.col("__row") - 1)
    return placed.drop("__row", "__start", *[f"__{k}" for k in keys])
