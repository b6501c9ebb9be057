"""Benchmark passages in training documents, by a positional inverted index.

A benchmark item is cut into windows of consecutive words.  The index stores
where the two rarest words of each window, by their counts over all training
documents, occur there.  Where both stand at the item's distance from each
other, the item may be lined up with the document, and the words along that
line are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import ascii_lower, broadcast_if_small, content_key, pieces, store, table

#: Words are made of letters, digits and everything beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    return pieces(ascii_lower(text), BETWEEN_TERMS)


def term_positions(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings ``doc``, ``at`` (from 0) and ``term`` of the ``wanted`` terms (column ``term``)."""
    words = docs.select("doc", terms(F.col("text")).alias("terms"))
    return words.select("doc", F.posexplode("terms").alias("at", "term")).join(wanted, "term")


def rare_pairs(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """For every window of an item its two rarest words, as ``item``, ``first``, ``first_at``, ``second``, ``second_at``.

    ``items`` has ``item`` and ``terms``.  A one-word item pairs its word with itself.
    """
    placed = items.select("item", F.posexplode("terms").alias("at", "term"), F.size("terms").alias("length"))
    rated = placed.join(counts, "term", "left").withColumn("rarity", F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("at"), F.col("term")))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - (window - 1)), F.greatest(F.lit(0), F.least("at", F.col("length") - window)))
    windows = rated.select("item", "rarity", F.explode(starts).alias("start")).groupBy("item", "start").agg(F.sort_array(F.collect_list("rarity")).alias("rarest"))
    first, second = F.col("rarest")[0], F.col("rarest")[F.least(F.lit(1), F.size("rarest") - 1)]
    return windows.select(
        "item", first.term.alias("first"), first.at.alias("first_at"), second.term.alias("second"), second.at.alias("second_at")
    ).distinct()


def aligned_items(postings: DataFrame, pairs: DataFrame, near: int) -> DataFrame:
    """Where both words of a pair occur within ``near`` words: ``doc``, ``item`` and ``shift``.

    ``shift`` is the item's place in the document if the words stand as in the
    item, else null.
    """
    firsts = postings.join(pairs, F.col("term") == F.col("first")).select("doc", "item", F.col("at").alias("here"), "first_at", "second", "second_at")
    cell = F.floor(F.col("here") / near).cast("int")
    firsts = firsts.withColumn("cell", F.explode(F.sequence(cell - 1, cell + 1)))
    seconds = postings.select(F.col("doc"), F.col("term").alias("second"), F.col("at").alias("there"), F.floor(F.col("at") / near).cast("int").alias("cell"))
    met = firsts.join(seconds, ["doc", "second", "cell"]).where(F.abs(F.col("there") - F.col("here")) <= near)
    in_line = F.col("there") - F.col("here") == F.col("second_at") - F.col("first_at")
    return met.select("doc", "item", F.when(in_line, F.col("here") - F.col("first_at")).alias("shift")).distinct()


def matched_starts(doc_terms: Column, item_terms: Column, shift: Column, window: int) -> Column:
    """Places in the document where a whole window of the item occurs, along one alignment."""
    length = F.least(F.size(item_terms), F.lit(window))
    low, high = F.greatest(F.lit(0), -shift), F.size(item_terms) - length

    def same(start: Column) -> Column:
        return F.slice(doc_terms, shift + start + 1, length) == F.slice(item_terms, start + 1, length)

    starts = F.when(low <= high, F.filter(F.sequence(low, high), same)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda s: shift + s)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Documents that hold ``window`` consecutive words of an item, or all words of a shorter one, or its rarest words close together.

    ``docs`` has ``doc`` (any key without nulls) and ``text``; ``items`` has ``item_id`` and
    ``text``.  Returns, for documents with a match, ``doc``, ``hits`` (places
    of all words inside a match), ``item_ids`` (as strings, sorted) and
    ``near_ids``, the items whose rarest words only come close to each other.
    ``hits`` and ``item_ids`` are empty where nothing else was found.
    """
    held = store(items.select(F.col("item_id").cast("string").alias("item_id"), terms(F.col("text")).alias("terms")).where("size(terms) > 0").distinct(), "items")
    held = store(held.withColumn("item", F.monotonically_increasing_id()), "items")
    vocabulary = store(held.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    counts = store(term_positions(docs, broadcast_if_small(vocabulary, broadcast_rows)).groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    pairs = store(rare_pairs(held, counts, window), "pairs")
    wanted = store(pairs.select(F.explode(F.array("first", "second")).alias("term")).distinct(), "pair-terms")
    postings = store(term_positions(docs, broadcast_if_small(wanted, broadcast_rows)), "postings")
    lines = store(aligned_items(postings, broadcast_if_small(pairs, broadcast_rows), window), "alignments")

    lined_up = lines.where("shift is not null").join(held, "item")
    per_doc = lined_up.groupBy("doc").agg(F.collect_list(F.struct("item_id", "shift", "terms")).alias("lines"))
    suspects = store(lines.where("shift is not null").select("doc").distinct(), "suspects")
    read = docs.select("doc", "text").join(broadcast_if_small(suspects, broadcast_rows), "doc", "left_semi").dropDuplicates(["doc"])
    compared = read.select("doc", terms(F.col("text")).alias("doc_terms")).join(per_doc, "doc")
    found = F.transform("lines", lambda x: F.struct(x.item_id.alias("item_id"), F.least(F.size(x.terms), F.lit(window)).alias("length"), matched_starts(F.col("doc_terms"), x.terms, x.shift, window).alias("starts")))
    matches = compared.select("doc", F.filter(found, lambda x: F.size(x.starts) > 0).alias("matches")).where("size(matches) > 0")
    places = F.transform("matches", lambda x: F.flatten(F.transform(x.starts, lambda s: F.sequence(s, s + x.length - 1))))
    exact = matches.select("doc", F.array_distinct(F.flatten(places)).alias("hits"), F.array_sort(F.array_distinct(F.col("matches.item_id"))).alias("item_ids"))
    near = lines.join(held, "item").groupBy("doc").agg(F.collect_set("item_id").alias("close"))
    # Every exact match lies on an alignment, so ``near`` has all documents.
    hits, item_ids = F.coalesce("hits", F.array().cast("array<int>")), F.coalesce("item_ids", F.array().cast("array<string>"))
    return near.join(exact, "doc", "left").select("doc", hits.alias("hits"), item_ids.alias("item_ids"), F.array_sort(F.array_except("close", item_ids)).alias("near_ids"))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_rows: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` finds no whole match, unchanged."""
    key = content_key(F.col("doc_id"), F.col("text")).alias("doc")
    found = store(find_passages(docs.select(key, "text"), benchmark, window).where("size(hits) > 0").select("doc"), "contaminated")
    rows = docs.select(key, F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(found, broadcast_rows), "doc", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = table(spark, folder, "documents")
    key = content_key(F.col("doc_id"), F.col("text")).alias("doc")
    passages = store(find_passages(docs.select(key, "text"), table(spark, folder, "benchmark")), "passages")
    n_words = F.size(pieces(F.col("text"), BETWEEN_TERMS)).cast("long")
    found = docs.select("doc_id", key, n_words.alias("n_words")).join(passages, "doc", "left")
    n_hit = F.coalesce(F.size("hits"), F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce(F.size("near_ids"), F.lit(0)).cast("long").alias("n_near_items"),
    )
