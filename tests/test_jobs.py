"""Write jobs: a replayed ingest adds nothing, inventory tables are written, deletes cascade."""

import os

from sitecorpus.plans import jobs as J
from sitecorpus.schemas import DOCUMENT, SOURCE
from tests.helpers import fetch, fetches_df


def test_ingest_replay_adds_no_rows(spark, tmp_path):
    rows = [fetch(1, "https://x.test/a", "A"), fetch(2, "https://x.test/a", "B", day=2), fetch(3, "https://x.test/r.pdf", b"%PDF", ctype=None)]
    batch = fetches_df(spark, rows)
    empty_s, empty_d = spark.createDataFrame([], SOURCE), spark.createDataFrame([], DOCUMENT)
    first = J.write_ingest(spark, empty_s, empty_d, batch, str(tmp_path / "r1")).collect()[0]
    assert (first.ok, first.total) == (3, 3)
    s1 = spark.read.parquet(str(tmp_path / "r1" / "source_state"))
    d1 = spark.read.parquet(str(tmp_path / "r1" / "document_versions"))
    assert d1.where("blob_id is not null").count() == 1
    J.write_ingest(spark, s1, d1, batch, str(tmp_path / "r2"))
    d2 = spark.read.parquet(str(tmp_path / "r2" / "document_versions"))
    s2 = spark.read.parquet(str(tmp_path / "r2" / "source_state"))
    assert (d2.count(), s2.count()) == (d1.count(), s1.count()) == (3, 2)
    outcomes = spark.read.parquet(str(tmp_path / "r2" / "outcomes"))
    assert outcomes.where("fetch_id = 3").collect()[0].outcome == "unchanged"


def test_inventory_and_cascade_write(spark, sf001, tmp_path):
    scans = spark.read.parquet(os.path.join(sf001, "file_scans.parquet"))
    J.write_inventory(scans, str(tmp_path / "inv"))
    files = spark.read.parquet(str(tmp_path / "inv" / "file_object"))
    assert files.count() > 0 and spark.read.parquet(str(tmp_path / "inv" / "directory")).count() > 0
    sources = spark.read.parquet(os.path.join(sf001, "source_state.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "document_versions.parquet"))
    figs = spark.read.parquet(os.path.join(sf001, "figures.parquet"))
    doomed = sources.where("http_status in (404, 410)").select("source_id")
    removed = J.write_cascade_delete(sources, docs, figs, doomed, str(tmp_path / "del"))
    left = spark.read.parquet(str(tmp_path / "del" / "source_state"))
    assert left.count() + removed.where("table_name = 'source_state'").count() == sources.count()
    contacts = spark.read.parquet(str(tmp_path / "del" / "contacts"))
    gone_docs = removed.where("table_name = 'document_versions'").select("row_id")
    assert contacts.join(gone_docs, contacts.document_id == gone_docs.row_id).count() == 0


def test_list_ingest_writes_documents_and_counts_lines(spark, tmp_path):
    batch = fetches_df(spark, [fetch(1, "https://x.test/a", "A"), fetch(2, "https://x.test/b", "B")])
    lines = spark.createDataFrame([(1, 1, "url"), (1, 2, "x.test/a"), (1, 3, "never.test")], "list_id bigint, line_no int, line string")
    empty_s, empty_d = spark.createDataFrame([], SOURCE), spark.createDataFrame([], DOCUMENT)
    counts = J.write_list_ingest(spark, empty_s, empty_d, batch, lines, str(tmp_path / "out")).first()
    assert (counts.ok, counts.total) == (1, 2)
    assert spark.read.parquet(str(tmp_path / "out" / "document_versions")).count() == 1
