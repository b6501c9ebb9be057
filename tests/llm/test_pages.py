"""Main text and web archives, on pages made up here."""

import base64
import hashlib
import time
import zlib

import pytest
from pyspark.sql import functions as F

from sitecorpus.llm import warc
from sitecorpus.llm.main_text import main_text

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies.</div><div class="wrap"><div class="post"><h1>Head line</h1>
<p>First <a href="x">linked</a> text &amp; more,<br>here. It goes on, as articles do.</p><ul><li>One</li><li>Two</li></ul><p>Yes.</div>
<div class="side-bar"><p>Hot</p></div><div><a href=1>Home</a> <a href=2>About us</a></div>
<section id="comments"><p>Nice one, really, I liked it a lot!</p></section></div><form><p>Name</p></form><footer>2020</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Head line\n\nFirst linked text & more, here. It goes on, as articles do.\n\nOne\n\nTwo\n\nYes."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain") == "plain"


LONG = "<p>The board met on Monday, and it agreed on a plan: more ships, fewer lorries. Work starts in May, if the port has room.</p>" * 3
LONG_TEXT = "\n\n".join(LONG[3:-4].split("</p><p>"))


def test_score_decides_with_and_without_article_elements():
    teasers = "".join(f"<article><h3>Story {i}</h3><p>Read it, now.</p></article>" for i in range(4))
    assert main_text(f"<body><div><h1>Plan</h1>{LONG}</div><div>{teasers}</div></body>") == f"Plan\n\n{LONG_TEXT}"
    more = "<div><div>More from us</div><div>Print</div></div>"
    page = f"<main><article><h1>Plan</h1>{LONG}<h2>Ports</h2><ul><li>Oslo</li><li>Riga</li></ul></article>{more}</main><div>All rights reserved.</div>"
    assert main_text(page) == f"Plan\n\n{LONG_TEXT}\n\nPorts\n\nOslo\n\nRiga"


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="content has-sidebar"', 'div class="no-comments"', 'div class="sidebar-right"', 'div class="comments-open"', 'div class="widget-area"><form']
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrapper_names_do_not_hide_the_article(wrapper, tag):
    around = '<div class="cookie">We use cookies, as others do.</div>{}<div class="sidebar">Hot, hot, hot.</div>'
    comments = f'<section id="comments"><article class="comment-body">{LONG * 9}</article></section>'
    page = f"<{wrapper}><{tag}><h1>Plan</h1>{LONG}</{tag}>{comments}"
    assert main_text(around.format(page + "</form></div>")) == f"Plan\n\n{LONG_TEXT}"


@pytest.mark.parametrize("name", ["market-share", "related-work", "searchResults2023 ad-hoc", "social-policy"])
def test_words_in_longer_names_do_not_hide_a_section(name):
    section = f'<section id="{name}"><p>Our part of the market grew, as planned.</p><p>It is now a third, or more.</p></section>'
    page = f'<article><h1>Plan</h1>{LONG}{section}<div class="share-buttons">Tell others, now.</div></article><div class="related-posts">Read this, too.</div>'
    assert main_text(page) == f"Plan\n\n{LONG_TEXT}\n\nOur part of the market grew, as planned.\n\nIt is now a third, or more."


def test_quotes_and_sources_belong_to_the_article():
    sources = "<h2>Sources</h2><ul><li><a href=1>Port statistics of the year</a></li><li><a href=2>Minutes of the board meeting</a></li></ul>"
    page = f"<article><h1>Plan</h1>{LONG}<blockquote>It will work</blockquote>{sources}</article><ul><li><a href=3>Terms of use of this site</a></li></ul>"
    assert main_text(page) == f"Plan\n\n{LONG_TEXT}\n\nIt will work\n\nSources\n\nPort statistics of the year\n\nMinutes of the board meeting"


def test_a_short_article_beats_a_longer_advert():
    assert main_text('<div class="ad">Buy one, get one free, while stocks last.</div><article><p>Rain.</p><p>Sun.</p></article>') == "Rain.\n\nSun."


def test_article_in_many_widgets():
    parts = "".join(f'<div class="element-{i} widget-text-editor">{LONG}</div>' for i in range(4))
    assert main_text(f'<h1>Plan</h1>{parts}<div class="newsletter">Sign up, now.</div>') == "\n\n".join(["Plan"] + [LONG_TEXT] * 4)


@pytest.mark.parametrize("part", ['<a href="x', "<a", "<div>", "<div>a", "<!--", "<script>", "a<", '<p class="'])
def test_broken_markup_takes_linear_time(part):
    began = time.time()
    main_text(part * 50_000)
    assert time.time() - began < 5


def test_archives_return_what_was_written(spark, tmp_path):
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = ["<p>å</p>", tricky * 3, "", None, "<p>å</p>", "x" * 200_000 + "\r\n", tricky]
    rows = [(f"https://a.example/{i} \n", p.encode() if p is not None else None, f'{{"n": {i}}}', i) for i, p in enumerate(payloads)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "url string, payload binary, metadata string, rank long"), path)
    found = warc.assemble_captures(warc.read_records(spark, path)).withColumn("n", F.get_json_object(F.col("metadata")[0].body, "$.n").cast("int")).orderBy("n").collect()
    assert [r.type for r in found] == ["revisit", "response", "revisit", "response", "response", "response", "response"]
    for r, p in zip(found, payloads):
        data = (p or "").encode()
        assert r.payload_bytes == len(data) and len(r.requests) == len(r.metadata) == 1
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(r.payload) == (data if r.type == "response" else b"")
    assert [r.refers_to for r in found] == [found[4].record_id, None, found[3].record_id, None, None, None, None]
    # each record is a gzip member of its own
    members = 0
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        left = file.read_bytes()
        while left:
            member = zlib.decompressobj(31)
            record = member.decompress(left)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and member.eof
            left, members = member.unused_data, members + 1
    assert members == 3 * len(payloads)


def test_records_without_a_readable_length():
    archive = b"WARC/1.0\r\nWARC-Type: a\r\nContent-Length: many\r\n\r\nabc\r\n\r\nWARC/1.0\r\nWARC-Type: b\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1.0\r\nWARC-Type: c\r\n\r\nyz\r\n\r\n"
    found = warc.split_records(iter(archive.split(warc.NEXT_RECORD.encode())))
    assert [(fields["warc-type"], block) for fields, block in found] == [(["a"], b"abc"), (["b"], b"x"), (["c"], b"yz")]
