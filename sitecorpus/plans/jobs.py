"""Jobs that write the next corpus state to a new location.

Each job reads its inputs from the paths it is given and writes every
output to a fresh folder under ``out_dir``; it never writes over what it
reads, so a failed run is rerun from the same inputs.  Write order matters
where one table refers to another: documents before the sources that
point at them, directories before the files in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts as K
from ..operators import ingest as I
from ..operators import inventory as V
from ..operators import quality as Q
from ..operators.figures import figure_rows
from ..operators.page_documents import page_documents
from ..schemas import DOCUMENT, FIGURE, SOURCE
from ..session import cut_lineage
from ..sources.corpus import conform, read_or_empty


def write_ingest(
    spark: SparkSession, sources: DataFrame, documents: DataFrame, fetches: DataFrame, out_dir: str,
    pdfs: DataFrame | None = None,
) -> DataFrame:
    """Apply a fetch batch: write the documents (stored plus added), then the next source state,
    then the outcome rows.  Returns the ``(ok, total)`` counts of the batch.

    Rerunning with the written state as input adds no document and marks
    every fetch unchanged.  With ``pdfs``, the decoded PDFs, new documents get
    their title, text, date, headings, tags and contacts, so that search and
    the contact jobs find them; without it they carry no content.
    """
    added = I.document_append(sources, documents, fetches)
    blobs = I.blob_dedup(sources, documents, fetches, with_bytes=True)
    added = I.link_blobs(added, blobs)
    if pdfs is not None:
        added = page_documents(added, fetches, pdfs)
    docs = conform(documents, DOCUMENT).select(*DOCUMENT.fieldNames()).unionByName(
        conform(added, DOCUMENT).select(*DOCUMENT.fieldNames())
    )
    docs.write.mode("errorifexists").parquet(f"{out_dir}/document_versions")
    blobs.select("blob_id", "content_type", "content_length", "checksum_sha256", "data", "created_at").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/blob_store")
    I.source_upsert(sources, fetches).select(*SOURCE.fieldNames()).write.mode("errorifexists").parquet(
        f"{out_dir}/source_state"
    )
    outcomes = I.ingest_batch(sources, documents, fetches)
    outcomes.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    return I.ingest_counts(spark.read.parquet(f"{out_dir}/outcomes"))


def write_inventory(scans: DataFrame, out_dir: str) -> None:
    """Write the location and directory tables, then the versioned file table.

    Tombstones only touch files of locations the scans cover.
    """
    V.storage_locations(scans).write.mode("errorifexists").parquet(f"{out_dir}/storage_location")
    V.directory_upsert(scans).write.mode("errorifexists").parquet(f"{out_dir}/directory")
    V.inventory_history(scans).write.mode("errorifexists").parquet(f"{out_dir}/file_object")


def write_scan(inventory: DataFrame, scan: DataFrame, out_dir: str) -> DataFrame:
    """Apply one new scan to a stored inventory and write the next one, with the changes; returns the changes."""
    V.scan_changes(inventory, scan).write.mode("errorifexists").parquet(f"{out_dir}/changes")
    changes = scan.sparkSession.read.parquet(f"{out_dir}/changes")
    V.next_inventory(inventory, changes).write.mode("errorifexists").parquet(f"{out_dir}/file_object")
    return changes


def write_list_ingest(
    spark: SparkSession, sources: DataFrame, documents: DataFrame, fetches: DataFrame, lines: DataFrame, out_dir: str,
    pdfs: DataFrame | None = None,
) -> DataFrame:
    """Ingest the archived responses of all URLs in CSV lists: documents, then sources, then one outcome per line.

    Returns the ``(ok, total)`` counts of the lines.
    """
    urls = I.url_list_scan(lines)
    wanted = I.latest_responses(urls, fetches).select("fetch_id").where(F.col("fetch_id").isNotNull()).distinct()
    write_ingest(spark, sources, documents, fetches.join(wanted, "fetch_id", "left_semi"), out_dir, pdfs)
    I.list_ingest(urls, fetches, sources).write.mode("errorifexists").parquet(f"{out_dir}/line_outcomes")
    return I.ingest_counts(spark.read.parquet(f"{out_dir}/line_outcomes"))


def add_figures(extracted: DataFrame, table: str) -> DataFrame:
    """Append extracted figures to the figures table at ``table`` and return the added rows' ids.

    A figure that the table holds stays as it is, so a rerun adds nothing.
    """
    spark = extracted.sparkSession
    stored = read_or_empty(spark, table, FIGURE)
    added = cut_lineage(figure_rows(extracted).join(stored, "figure_id", "left_anti"))
    conform(added, FIGURE).write.mode("append").parquet(table)
    return added.select("figure_id")


def write_cascade_delete(
    sources: DataFrame, documents: DataFrame, figures: DataFrame, doomed: DataFrame, out_dir: str
) -> DataFrame:
    """Rewrite sources, documents, figures and curated contacts without the doomed sources and
    their dependants; returns the removed rows as written."""
    contacts = K.contacts_sync(documents)
    res = Q.cascade_delete(sources, documents, figures, doomed, contacts)
    for name in ("document_versions", "figures", "contacts", "source_state"):
        res[name].write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    res["removed"].write.mode("errorifexists").parquet(f"{out_dir}/removed")
    return sources.sparkSession.read.parquet(f"{out_dir}/removed")


def removed_counts(removed: DataFrame) -> DataFrame:
    return removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
