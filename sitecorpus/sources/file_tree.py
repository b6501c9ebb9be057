"""A file tree as a Spark source: every name in it, whatever it starts with, with its content's checksum.

The tree must be reachable under one path on all executors, as a mounted
folder is.  Folders are listed in parallel.  Files are then dealt out anew and
read in pieces, so neither a folder with most of the files nor a file larger
than a task's memory is a problem.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import ship_package

PIECE = 1 << 20
LISTED = "rel_dir string, name string, size_bytes long, mtime timestamp, path binary"


class Folder(InputPartition):
    """A folder to list, with or without all below it."""

    def __init__(self, path: bytes, deep: bool) -> None:
        super().__init__(path)
        self.path, self.deep = path, deep


def _entries(folder: bytes) -> list[os.DirEntry]:
    """What a folder holds; nothing if it is gone or may not be read."""
    try:
        with os.scandir(folder) as entries:
            return list(entries)
    except OSError:
        return []


class TreeReader(DataSourceReader):
    def __init__(self, root: str, parts: int) -> None:
        self.root, self.parts = os.fsencode(root), parts

    def partitions(self) -> list[Folder]:
        """Folders from the top down, until there are enough to list in parallel."""
        single, deep = [], [self.root]
        while deep and len(deep) < self.parts:
            single += deep
            deep = [e.path for folder in deep for e in _entries(folder) if e.is_dir(follow_symlinks=False)]
        return [Folder(p, False) for p in single] + [Folder(p, True) for p in deep]

    def read(self, partition: Folder) -> Iterator[tuple]:
        folders = [partition.path]
        while folders:
            folder = folders.pop()
            rel_dir = os.path.relpath(folder, self.root).decode("utf-8", "replace")
            for entry in _entries(folder):
                if entry.is_dir(follow_symlinks=False):
                    folders += [entry.path] if partition.deep else []
                elif entry.is_file():
                    facts = entry.stat()
                    mtime = dt.datetime.fromtimestamp(facts.st_mtime, dt.timezone.utc)
                    yield "" if rel_dir == "." else rel_dir, entry.name.decode("utf-8", "replace"), facts.st_size, mtime, entry.path


class FileTree(DataSource):
    """``spark.read.format("file_tree").load(folder)``: one row of ``LISTED`` per file."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> str:
        return LISTED

    def reader(self, schema: object) -> TreeReader:
        return TreeReader(self.options["path"], int(self.options.get("parts", 64)))


def read_in_pieces(path: bytes) -> tuple[str | None, int | None]:
    """SHA-256 and number of lines of a file, the last one with or without a line break; None if it can't be read."""
    digest, lines, last = hashlib.sha256(), 0, b"\n"
    try:
        with open(path, "rb") as file:
            while piece := file.read(PIECE):
                digest.update(piece)
                lines += piece.count(b"\n")
                last = piece[-1:]
    except OSError:
        return None, None
    return digest.hexdigest(), lines + (last != b"\n")


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """``rel_dir, name, size_bytes, mtime, checksum_sha256, line_count`` of every file below ``root``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            found = [read_in_pieces(path) for path in files.path]
            yield files.drop(columns="path").assign(checksum_sha256=[f[0] for f in found], line_count=pd.array([f[1] for f in found], dtype="Int64"))

    ship_package(spark)
    # The source is also loaded in a worker that doesn't see shipped packages, so it travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileTree)
    files = spark.read.format("file_tree").load(re.sub("^file:(//)?(?=/)", "", root))
    columns = "rel_dir string, name string, size_bytes long, mtime timestamp, checksum_sha256 string, line_count long"
    return files.repartition("path").mapInPandas(hashed, columns)
