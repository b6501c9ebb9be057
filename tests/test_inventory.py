"""Inventory history from scans: every action, tombstones of vanished folders, one current version."""

import datetime as dt
import hashlib

import pytest
from sitecorpus.sources import file_tree

DDL = (
    "scan_id int, scanned_at timestamp, root_path string, rel_dir string, name string, size_bytes bigint, "
    "mtime timestamp, checksum_sha256 string, line_count bigint"
)


def t(d):
    return dt.datetime(2025, 1, d)


def row(scan, rel, name, size=1, mtime=1, sha="a", root="/arch"):
    return (scan, t(scan), root, rel, name, size, t(mtime), sha, 1)


@pytest.fixture(scope="module")
def scans(spark):
    rows = [
        # scan 1
        row(1, "pdf/x", "keep.pdf"), row(1, "pdf/x", "touch.pdf"), row(1, "pdf/x", "edit.pdf"),
        row(1, "pdf/x", "gone.pdf"), row(1, "old/dir", "f.txt"), (1, t(1), "/arch", "empty", None, None, None, None, None),
        # scan 2 (root written with a trailing slash): touch, edit, delete, whole folder gone, add
        row(2, "pdf/x", "keep.pdf", root="/arch/"), row(2, "pdf/x", "touch.pdf", mtime=2), row(2, "pdf/x", "edit.pdf", sha="b"),
        row(2, "pdf/x", "new.pdf"), row(2, "pdf/x", "new.pdf"),
        # scan 3: restore the deleted file with its old content
        row(3, "pdf/x", "keep.pdf"), row(3, "pdf/x", "touch.pdf", mtime=2), row(3, "pdf/x", "edit.pdf", sha="b"),
        row(3, "pdf/x", "new.pdf"), row(3, "pdf/x", "gone.pdf"),
    ]
    return spark.createDataFrame(rows, DDL)


def test_large_trees_are_listed_in_parts(tmp_path):
    for i in range(9):
        (tmp_path / str(i) / "sub" / "leaf").mkdir(parents=True)
        (tmp_path / str(i) / "sub" / "leaf" / "f").write_text("x")
        (tmp_path / str(i) / "g").write_text("x")
    for parts in (1, 5, 9, 10, 1000):
        reader = file_tree.TreeReader(str(tmp_path), parts)
        found = [row[-1] for part in reader.partitions() for row in reader.read(part)]
        assert len(found) == len(set(found)) == 18


def test_a_file_that_cannot_be_read_has_no_checksum(tmp_path):
    assert file_tree.read_in_pieces(bytes(tmp_path / "gone")) == (None, None)
