"""From raw documents to shards of training text.

Documents without a recognised language go, then near-duplicates, then those
that hold benchmark passages; what is left is mixed by source and sharded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import store, stored_tables, table
from sitecorpus.llm.decontamination import without_passages
from sitecorpus.llm.language_id import in_known_languages
from sitecorpus.llm.mixing import mixed_documents
from sitecorpus.llm.sharding import into_shards, text_size
from sitecorpus.llm.simhash import one_of_each_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_passages(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``."""
    return into_shards(docs, text_size(F.col("text")))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with the shard and slot of each.

    Once a stage is written, the tables of the stages before it are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    with stored_tables(spark) as delete_older:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
            delete_older()
    return docs
