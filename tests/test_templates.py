"""Site templates against a plain count over made-up sites."""

import random
from collections import Counter

from pyspark.sql import functions as F

from sitecorpus.operators import pages as P
from sitecorpus.operators.templates import site_text, template_blocks

from .helpers import fetch, fetches_df


def test_blocks_on_most_pages_of_a_host_go(spark):
    def page(text):
        return f"<div>Menu</div><p>{text}</p><p>Read more</p><div>Made-up AB, Lund</div>"

    rows = [fetch(i, f"https://a.test/{i}", page(f"News {i}")) for i in range(6)]
    # one page, fetched often: its own text is no template
    rows += [fetch(10 + i, "https://A.test/5/", page("News 5")) for i in range(20)]
    # the same words on a host with few pages, and a page without text
    rows += [fetch(40, "https://b.test/", page("Hello")), fetch(41, "https://a.test/empty", "<p></p>"), fetch(41, "https://a.test/empty", "<p></p>")]
    found = {r.fetch_id: r for r in site_text(P.parse_pages(fetches_df(spark, rows), "blocks")).collect()}
    assert len(found) == 28
    assert [found[i].text for i in range(6)] == [f"News {i}" for i in range(6)]
    assert {found[10 + i].text for i in range(20)} == {"News 5"} and found[0].template_blocks == 3
    assert found[40].text == "Menu\nHello\nRead more\nMade-up AB, Lund" and found[40].template_blocks == 0
    assert found[41].text == "" and found[41].template_blocks == 0


def test_templates_equal_a_plain_count(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.randrange(12), [int(rng.triangular(0, 9, 0)) for _ in range(rng.randrange(9))]) for _ in range(60)]
    expected = {}
    for host in "ab":
        pages = {p for h, p, _ in rows if h == host}
        shown = Counter(x for _, x in {(p, x) for h, p, hashes in rows if h == host for x in hashes})
        expected[host] = sorted(x for x, n in shown.items() if len(pages) >= 5 and n > 0.5 * len(pages))
    found = template_blocks(spark.createDataFrame(rows, "host string, page long, hashes array<long>"))
    assert {r.host: r.template for r in found.collect()} == {h: x for h, x in expected.items() if x}
    assert template_blocks(found.select("host", F.lit(1).alias("page"), F.col("template").alias("hashes")).limit(0)).isEmpty()
