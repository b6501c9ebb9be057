"""Company views, list ingest and scan-by-scan inventory on small made-up inputs and whole tables."""

import datetime as dt

from sitecorpus.operators import companies as B


def test_contact_directory_takes_the_newest_filled_values(spark):
    contacts = "struct<emails:array<string>,phones:array<string>,people:array<struct<email:string,name:string,role:string,phone:string>>>"
    docs = spark.createDataFrame(
        [
            ("d1", "s1", dt.datetime(2024, 1, 1), ([], [], [(" Bo@A.example", "Bo Ek", "VD", "0812345678")])),
            ("d2", "s2", dt.datetime(2024, 2, 1), (["bo@a.example"], [], [("bo@a.example", "Bo Alm", " ", None)])),
            ("d3", "none", dt.datetime(2024, 3, 1), (["bo@a.example", " "], None, None)),
        ],
        f"document_id string, source_id string, created_at timestamp, contacts {contacts}",
    )
    sources = spark.createDataFrame([("s1", 7, "https://x.example/"), ("s2", None, "https://ir.a.example:8080/p")], "source_id string, company_id bigint, url string")
    companies = spark.createDataFrame([(3, " HTTPS://www.A.example/start"), (4, "example.org"), (5, ""), (6, None)], "company_id bigint, website_url string")
    rows = B.contact_directory(docs, sources, companies).collect()
    assert [(r.email, r.name, r.role, r.phone, r.company_ids, r.documents) for r in rows] == [("bo@a.example", "Bo Alm", "VD", "08-123 45 678", [3, 7], 3)]
    assert (rows[0].first_seen, rows[0].last_seen) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1))
