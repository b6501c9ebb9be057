"""Pages and sitemaps that parsers stumble over: each costs little and leaves the rows beside it alone."""

import time
from sitecorpus.operators import pages as P
from sitecorpus.operators.html_facts import parse_page

from .helpers import fetch, fetches_df

SITEMAP = '<?xml version="1.0" encoding="{}"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"><url><loc>https://{}/å</loc></url></urlset>'


def test_half_a_surrogate_pair_in_page_data(spark):
    html = '<script type="application/ld+json">{"keywords": ["\\ud83d", "ok"], "datePublished": "2024-05-01"}</script>'
    rows = [fetch(1, "https://a.test/", html), fetch(2, "https://a.test/b", "<h1>b</h1>")]
    found = P.jsonld_extract(P.parse_pages(fetches_df(spark, rows), "jsonld")).collect()
    assert [(r.fetch_id, r.keywords, r.date_published) for r in found] == [(1, ["�", "ok"], "2024-05-01")]


def test_unclosed_and_unopened_elements_take_linear_time():
    for html, count in [("<h1>a", 50_000), ("<a rel=tag>a", 50_000), ("</p>", 50_000), ("<div>", 50_000)]:
        start = time.time()
        facts = parse_page(1, "https://a.test/", (html * count + "<h2>end</h2>").encode())
        assert time.time() - start < 5
        assert facts["h2"] == ["end"]
        assert len(facts["h1"]) == (count if html.startswith("<h1") else 0)
