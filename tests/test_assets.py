"""Images of pages, copies in a file archive, and document types; all pages and files are made up."""

import hashlib
import struct

from sitecorpus.operators import assets as A

from .helpers import fetch, fetches_df

PNG = b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + struct.pack(">II", 640, 480) + b"rest"
GIF = b"GIF89a" + struct.pack("<HH", 3, 4)
JPEG = b"\xff\xd8\xff\xe0" + struct.pack(">H", 4) + b"xx" + b"\xff\xff\xc2" + struct.pack(">HBHH", 11, 8, 20, 30) + b"\xff\xd9"


def test_pixel_sizes():
    assert [A.pixel_size(b) for b in (PNG, GIF, JPEG)] == [(640, 480), (3, 4), (30, 20)]
    broken = [None, b"", b"<svg/>", PNG[:18], GIF[:8], JPEG[:4], JPEG[:12], b"\xff\xd8\xff\xe0\x00\x00" * 3]
    assert {A.pixel_size(b) for b in broken} == {(None, None)}


def test_catalog_of_current_pages(spark, tmp_path):
    page = """<img src="/Logo.png#x" alt=" "><img src="/Logo.png" alt=" Ann "><!-- <img src="/no.png"> -->
        <img src="data:image/gif;base64,x" data-src="b.gif?w=1" width=9><img alt="no address"><img src="mailto:x"><img src="http://[bad">"""
    rows = [
        fetch(1, "https://a.test/p/", "<img src=/old.png>", day=1),
        fetch(2, "https://A.test/p", page, day=2, ctype="TEXT/HTML; charset=utf-8"),
        fetch(3, "https://a.test/p", "<img src=/failed.png>", day=3, status=500),
        fetch(4, "https://a.test/Logo.png", PNG, ctype="image/png"),
        fetch(4, "https://a.test/Logo.png", PNG, ctype="image/png"),
        fetch(5, "https://a.test/copy.png", PNG, ctype=None),
        fetch(6, "https://a.test/q", '<img src="copy.png"><img src="gone.png">'),
    ]
    found = A.asset_catalog(fetches_df(spark, rows), f"{tmp_path}/images")
    checksum = hashlib.sha256(PNG).hexdigest()
    assert {tuple(r) for r in found.collect()} == {
        ("https://a.test/p", "https://a.test/Logo.png", "logo", "Ann", 640, 480, checksum),
        ("https://a.test/p", "https://a.test/b.gif?w=1", "image", None, None, None, None),
        ("https://a.test/q", "https://a.test/copy.png", "image", None, 640, 480, checksum),
        ("https://a.test/q", "https://a.test/gone.png", "image", None, None, None, None),
    }
    assert spark.read.parquet(f"{tmp_path}/images").count() == 1


def test_file_links_match_checksums_in_any_case(spark):
    def rows(name, *values):
        return spark.createDataFrame(list(values), f"{name} string, checksum_sha256 string")

    files = spark.createDataFrame([(1, "AB"), (2, "ab"), (3, None), (4, "ff")], "file_id long, checksum_sha256 string")
    links = A.file_links(files, rows("document_id", ("d", "ab"), ("e", None)), rows("source_id", ("s", "Ab")), rows("asset_url", ("u", "ff"), ("u", "ff")))
    assert sorted(map(tuple, links.collect())) == [(1, "document", "d"), (1, "source", "s"), (2, "document", "d"), (2, "source", "s"), (4, "asset", "u")]
