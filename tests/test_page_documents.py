"""Content of newly ingested documents."""

import os

from sitecorpus.operators.contacts import contacts_sync
from sitecorpus.plans.jobs import write_ingest

from .helpers import fetch, fetches_df


def test_ingested_pages_are_found_by_their_text_and_contacts(spark, sf0001, tmp_path):
    # The page, the person and the report are made up for the test.
    html = '<title>Ny vd</title><h1>Byte</h1><p>Styrelsen valde Eva Alm, <a href="mailto:eva@a.example">mejl</a>.</p>'
    batch = fetches_df(spark, [fetch(1, "https://a.example/ny", html), fetch(2, "https://a.example/q1-2024-05-03.pdf", b"%PDF", ctype="application/pdf"), fetch(3, "https://a.example/okand.pdf", b"%PDF-2", ctype="application/pdf")])
    pdfs = spark.createDataFrame([(2, "u", {"Title": "x"}, [" ", "Rapport ", "Slut "])], "fetch_id bigint, url string, meta map<string,string>, pages array<string>")
    sources, documents = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).limit(0) for t in ("source_state", "document_versions"))
    write_ingest(spark, sources, documents, batch, str(tmp_path / "out"), pdfs)
    written = spark.read.parquet(str(tmp_path / "out" / "document_versions"))
    rows = {r.title: r for r in written.collect()}
    assert rows["Ny vd"].text_plain == "Byte\nStyrelsen valde Eva Alm, mejl." and rows["Ny vd"].headings == ["Byte"]
    assert rows["q1-2024-05-03.pdf"].text_plain == "Rapport \n\nSlut" and rows["q1-2024-05-03.pdf"].published_at is not None
    assert rows["okand.pdf"].text_plain == "" and rows["okand.pdf"].contacts is None
    assert [r.name for r in contacts_sync(written).collect()] == ["Eva Alm"]
