"""Page extraction jobs on small made-up pages with the awkward cases spelled out."""

import datetime as dt

import pytest
from sitecorpus.operators import pages as P
from sitecorpus.operators import people as PP
from tests.helpers import fetch, fetches_df

# Made-up pages; names, addresses and numbers are invented for the test.
PAGE_A = """<html><head><title> Rapport  </title>
<meta property="og:title" content=" Kvartalsrapport Q1 ">
<meta name="keywords" content="rapport, Q1; utdelning|rapport">
<meta name="pubdate" content="2024-03-05T10:00:00+01:00">
<script type="application/ld+json">{"datePublished": "2024-01-01", "keywords": "a, b", "keywords": "c"}</script>
<script type="application/ld+json">[{"dateCreated": 20240102}, 5, {"keywords": [" x ", "y,z"]}]</script>
<script type="application/ld+json">{bad json</script>
<script type="application/ld+json">{"@graph": [{"datePublished": "2020-01-01"}]}</script>
<script>var x = "</p> not@text.se";</script>
</head><body>
<h1> Ett <b>stort</b> år </h1><h2>Del 1</h2><h1></h1><h2>Del 1</h2>
<p>Kontakt: <a href="mailto:IR@Bolag.test?subject=x">IR</a>
<span class="__cf_email__" data-cfemail="0e6f4e6b">x</span>
<span data-cfemail="zz11">bad</span><span data-cfemail="0e6">odd</span>
<!-- hidden@comment.test --></p>
<a href="/om-oss/">Om</a><a href="tel:08123">t</a><a href="MAILTO:x@y.se">m</a>
<a href="bild.PNG">img</a><a href="bild.png?v=1">img2</a><a href="https://Ext.test/a;p?q=1#f">ext</a>
<a rel="tag nofollow" href="/t"> Ägare </a><a href="">empty</a>
<p>Ring 08-123 456 78 eller +46 70 123 45 67.</p>
</body></html>"""


@pytest.fixture(scope="module")
def facts(spark):
    rows = [fetch(1, "https://www.bolag.test/sv/", PAGE_A)]
    return P.parse_pages(fetches_df(spark, rows)).cache()


def test_title_prefers_og_title(facts):
    assert P.page_title(facts).collect()[0].title == "Kvartalsrapport Q1"


def test_headings_h1_then_h2_drop_empty_keep_duplicates(facts):
    got = [(r.pos, r.level, r.heading) for r in P.heading_extract(facts).orderBy("pos").collect()]
    assert got == [(0, 1, "Ettstortår"), (1, 2, "Del 1"), (2, 2, "Del 1")]


def test_emails_union_of_mailto_pattern_and_cfemail(facts):
    emails = P.email_extract(facts).collect()[0].emails
    # mailto targets keep their case, comments and scripts count for the pattern,
    # and the obfuscated value decodes with key 0x0e; bad or odd hex gives nothing
    assert emails == ["IR@Bolag.test", "a@e", "hidden@comment.test", "not@text.se", "x@y.se"]


def test_cfemail_decoding(spark):
    from pyspark.sql import functions as F

    from sitecorpus.functions.emails import decode_cfemail

    df = spark.createDataFrame([("0e6f4e6b",), ("zz11",), ("0e6",), ("0e",)], "h string")
    got = [r.d for r in df.select(decode_cfemail(F.col("h")).alias("d")).collect()]
    assert got == ["a@e", None, None, None]


def test_phones_formatted_and_sorted(facts):
    assert P.phone_extract(facts).collect()[0].phones == ["070-123 45 67", "08-123 45 678"]


def test_visible_lines_skip_script_and_comments(facts):
    lines = [r.line for r in P.visible_lines(facts).collect()]
    assert "Rapport" in lines
    assert not any("not@text.se" in line for line in lines)
    assert not any("hidden@comment" in line for line in lines)


def test_jsonld_objects(facts):
    got = [
        (r.block_no, r.obj_no, r.date_published, r.date_created, r.keywords)
        for r in P.jsonld_extract(facts).orderBy("block_no", "obj_no").collect()
    ]
    assert got == [
        (0, 0, "2024-01-01", None, ["c"]),  # a repeated key keeps its last value
        (1, 0, None, "20240102", None),
        (1, 2, None, None, ["x", "y,z"]),  # list items are trimmed, not split
        (3, 0, None, None, None),  # @graph is not descended into
    ]


def test_tags_meta_then_rel_tag_then_jsonld_dedup_last(facts):
    assert P.tag_extract(facts).collect()[0].tags == ["rapport", "Q1", "utdelning", "Ägare", "c", "x", "y,z"]


def test_published_at_uses_first_parsing_candidate(facts):
    r = P.published_at_resolve(facts).collect()[0]
    assert r.rule == 2
    assert r.published_at == dt.datetime(2024, 3, 5, 9, 0, 0)


LINES_PAGE = """<html><body>
<p>Anna Maria Berg</p><p>IR-chef</p><p>anna.berg@bolag.test</p><p>Nästa rad</p>
<p>Kalle Ek</p><p>kalle@bolag.test</p><p>Finanschef och CFO</p>
</body></html>"""


def test_people_from_lines(spark):
    facts = P.parse_pages(fetches_df(spark, [fetch(2, "https://bolag.test/", LINES_PAGE)]))
    got = {r.email: (r.name, r.role) for r in PP.people_from_lines(facts).collect()}
    assert got["anna.berg@bolag.test"] == ("Anna Maria Berg", "IR-chef")
    assert got["kalle@bolag.test"] == ("Kalle Ek", "Finanschef och CFO")


def test_malformed_and_invalid_utf8_pages_parse(spark):
    bad = b"<html><body><p>Hej \xff\xfe v\xe4rlden<b>fet<p>mer</body>"
    facts = P.parse_pages(fetches_df(spark, [fetch(3, "https://x.test/", bad)]))
    lines = [r.line for r in P.visible_lines(facts).collect()]
    assert any(line.startswith("Hej") for line in lines)


def test_repeated_delivery_counts_once(spark):
    rows = [fetch(4, "https://x.test/", "<h1>A</h1>"), fetch(4, "https://x.test/", "<h1>A</h1>")]
    facts = P.parse_pages(fetches_df(spark, rows))
    assert P.page_title(facts).count() == P.heading_extract(facts).count() == P.visible_lines(facts).count() == 1
