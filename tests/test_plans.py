"""Plan checks: no cross products, filters reach the Parquet scan, bodies stay out of wide shuffles."""

import inspect

import pytest

from sitecorpus.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_pushed_to_scan(spark, sf0001):
    p = plan(Q.figure_lookup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(period_end)" in p


def test_classify_reads_narrow_columns(spark, sf0001):
    p = plan(Q.content_classify(spark, sf0001))
    assert "ReadSchema: struct<fetch_id:bigint,url:string,content_type:string,body:binary>" in p


def test_page_bodies_are_not_shuffled(spark, sf0001, tmp_path):
    """A table of many files is parsed where it is read; only a job's own columns are exchanged."""
    fetches = spark.read.parquet(f"{sf0001}/fetches.parquet")
    fetches.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(str(tmp_path / "fetches.parquet"))
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # one task per file
    try:
        p = plan(Q.page_title(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert p.count("Exchange") == 1 and p.index("Exchange") < p.index("MapInArrow")


def test_growth_reads_reports_once(spark, sf0001):
    """Both years of a comparison come from one reading of the reports, which is by far the most work."""
    assert plan(Q.company_growth(spark, sf0001)).count("ReadSchema: struct<document_id:string,pages:array<string>>") == 1
