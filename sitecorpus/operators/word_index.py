"""A stored word index over documents: it grows by added documents only, and answers searches without their texts.

An index is a folder.  Every addition writes a segment of its own:

    <index>/<segment>/documents   the ids it adds
    <index>/<segment>/postings    token, document_id, occurrences, length
    <index>/segments              one row per finished segment, written last

Postings are sorted by token, so a search reads the parts of the files that
hold its tokens.  A segment whose addition failed has no row and is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .quality import TOKEN_PATTERN, query_tokens

SEGMENT = "segment string, documents long, tokens long"
POSTING = "token string, document_id string, occurrences long, length int"
#: Searches with up to this many tokens in all look these up in the sorted files; more read the postings once.
LOOKUP_TOKENS = 1000


def create_index(spark: SparkSession, index: str) -> None:
    """Start an empty index at a new path."""
    spark.createDataFrame([], SEGMENT).write.parquet(f"{index}/segments")


def _segments(spark: SparkSession, index: str) -> list:
    return spark.read.schema(SEGMENT).parquet(f"{index}/segments").collect()


def _read(spark: SparkSession, index: str, table: str, schema: str) -> DataFrame:
    paths = [f"{index}/{s.segment}/{table}" for s in _segments(spark, index)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def postings(spark: SparkSession, index: str) -> DataFrame:
    """How often each token occurs in each document, with the document's number of tokens."""
    return _read(spark, index, "postings", POSTING)


def _write_segment(index: str, ids: DataFrame, counts: DataFrame) -> None:
    """Store one segment, and list it when all of it is written."""
    spark, name = ids.sparkSession, uuid.uuid4().hex
    ids.write.parquet(f"{index}/{name}/documents")
    # A range holds a share of one frequent token or many rare ones.
    sorted_counts = counts.repartitionByRange("token", "document_id").sortWithinPartitions("token", "document_id")
    sorted_counts.write.parquet(f"{index}/{name}/postings")
    documents = spark.read.parquet(f"{index}/{name}/documents").count()
    tokens = spark.read.parquet(f"{index}/{name}/postings").agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]
    spark.createDataFrame([(name, documents, tokens)], SEGMENT).coalesce(1).write.mode("append").parquet(f"{index}/segments")


def add_documents(index: str, documents: DataFrame) -> None:
    """Index the ``documents`` (``document_id``, ``title``, ``text_plain``) that the index doesn't hold yet.

    Of the indexed ones only the ids are read.
    """
    known = _read(documents.sparkSession, index, "documents", "document_id string")
    new = documents.join(known, "document_id", "left_anti").dropDuplicates(["document_id"])
    text = F.lower(F.concat_ws(" ", "title", "text_plain"))
    tokens = new.select("document_id", F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0).alias("tokens"))
    words = tokens.select("document_id", F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
    counts = words.groupBy("token", "document_id", "length").agg(F.count(F.lit(1)).alias("occurrences"))
    _write_segment(index, new.select("document_id"), counts.select("token", "document_id", "occurrences", "length"))


def merge_segments(spark: SparkSession, index: str, merged: str) -> None:
    """Write an index of many segments as one of a single segment at the new path ``merged``."""
    create_index(spark, merged)
    _write_segment(merged, _read(spark, index, "documents", "document_id string"), postings(spark, index))


def documents_with_all(spark: SparkSession, index: str, query: str) -> DataFrame:
    """``document_id, hits`` of the documents that hold every token of ``query``, as ``fulltext_search`` finds them."""
    tokens = query_tokens(query)
    found = postings(spark, index).where(F.col("token").isin(tokens)).groupBy("document_id")
    hits = found.agg(F.sum("occurrences").alias("hits"), F.count(F.lit(1)).alias("found"))
    return hits.where((F.col("found") == len(tokens)) & F.lit(bool(tokens))).select("document_id", "hits")


def ranked_search(index: str, searches: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of each ``search``: ``search, rank, document_id, score``.

    The score is BM25 with k = 1.2 and b = 0.75.  A document needs one of a
    search's tokens; case, order and repetition in a search don't matter.
    Each token is weighed once for each document, however many searches hold it.
    """
    spark = searches.sparkSession
    segments = _segments(spark, index)
    documents, tokens = sum(s.documents for s in segments), sum(s.tokens for s in segments)
    words = F.array_distinct(F.regexp_extract_all(F.lower("search"), F.lit(TOKEN_PATTERN), 0))
    terms = searches.select("search").distinct().select("search", F.explode(words).alias("token"))
    wanted = terms.select("token").distinct()
    found = postings(spark, index)
    few = [r.token for r in wanted.limit(LOOKUP_TOKENS + 1).collect()]
    if len(few) <= LOOKUP_TOKENS:
        found = found.where(F.col("token").isin(few))
    else:
        found = found.join(wanted, "token", "left_semi")
    holders = found.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 0.3 + 0.9 * F.col("length") * documents / max(1, tokens)
    weighed = found.join(holders, "token").select("token", "document_id", (rarity * 2.2 * F.col("occurrences") / (F.col("occurrences") + length)).alias("weight"))
    scores = weighed.join(terms, "token").groupBy("search", "document_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "document_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("search", "rank", "document_id", "score")
