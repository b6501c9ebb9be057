"""Rules of contacts, crawling, exports and lookups on small made-up inputs."""

import os
import time

import pytest
from pyspark.sql import functions as F

from sitecorpus.functions.urls import canonical_url
from sitecorpus.operators import contacts as K
from sitecorpus.operators import pages as P
from sitecorpus.operators import people as PP
from sitecorpus.operators.html_facts import parse_page

from .helpers import fetch, fetches_df


def parsed(spark, html):
    return P.parse_pages(fetches_df(spark, [fetch(1, "https://a.example/", html)]))


def test_person_far_from_the_address_is_found(spark):
    filler = "ord " * 300
    html = f'<body><div>Anna-Lisa von Essen, Finanschef {filler}<a href="mailto:anna@a.example">mejla</a></div></body>'
    row = PP.people_from_context(parsed(spark, html)).first()
    assert (row.email, row.name, row.role) == ("anna@a.example", "Anna-Lisa von Essen", "Finanschef")


def test_neighbouring_contacts_keep_their_own_names(spark):
    html = "<ul>" + "".join(f'<li>{n} <b><a href="mailto:{m}@a.example">{m}@a.example</a></b></li>' for n, m in [("Bo Ek", "bo"), ("Eva Alm", "eva")]) + "</ul>"
    rows = PP.people_from_context(parsed(spark, html)).collect()
    assert {(r.email, r.name) for r in rows} == {("bo@a.example", "Bo Ek"), ("eva@a.example", "Eva Alm")}


def test_address_without_a_mailbox_is_no_person(spark):
    assert PP.people_from_context(parsed(spark, '<p>Bo Ek <a href="mailto:">x</a></p>')).isEmpty()


def test_main_text_keeps_forms_and_whole_sentences(spark):
    html = "<title>T</title><body><nav>Meny</nav><form><p>En <b>fet</b> <a href=x>länk</a>.</p><p>Två.</p><button>Sök</button></form></body>"
    row = P.main_text_extract(parsed(spark, html)).first()
    assert (row.title, row.text) == ("T", "En fet länk.\nTvå.")


@pytest.mark.parametrize("tag", ['<a href="x">', '<a href="mailto:x@a.example">'])
def test_unclosed_links_take_linear_time(tag):
    began = time.time()
    parse_page(1, "https://a.example/", ("<div>" + f"{tag}ord" * 20_000).encode())
    assert time.time() - began < 5


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://a.example/a;x/;y", "https://a.example/a"),
        ("https://a.example/a;x/b", "https://a.example/a;x/b"),
        ("https://a.example//;;/", "https://a.example/"),
        ("https://a.example/" + ";" * 5000 + "/b", "https://a.example/" + ";" * 5000 + "/b"),
    ],
)
def test_canonical_urls_stay_as_they_are(spark, url, expected):
    once = spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u")).alias("u"))
    assert once.first().u == expected
    assert once.select(canonical_url(F.col("u")).alias("u")).first().u == expected


def test_contact_export_survives_the_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([("d", ' two "words",\nline ', "", None, "")], "document_id string, title string, email_norm string, role string, phone_norm string")
    path = str(tmp_path / "csv")
    K.write_contacts_csv(rows, path)
    assert K.read_contacts_csv(spark, path, rows.columns).collect() == rows.collect()
