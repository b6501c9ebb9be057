"""URL canonical form: examples, and the law that a canonical URL is its own canonical form."""

import os
import random

from pyspark.sql import functions as F

from sitecorpus.functions.urls import canonical_url


def canon(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    return [r.c for r in df.select(canonical_url(F.col("u")).alias("c")).collect()]


def test_examples(spark):
    assert canon(
        spark,
        [
            "HTTP://WWW.A.se/Path/;x?q=1#f",
            "http://a.se",
            "https://a.se:8080/x/",
            "https://a.se:/x",
            "ftp://a.se/",
            "https://a.se/x y/ ",
            "https://HTTPS://A.SE/",
            "https://x.example ",
            " https://a.se/",
            "https://a.se/a;x/;y",
            "https://HTTPS:",
        ],
    ) == [
        "http://www.a.se/Path?q=1",
        "http://a.se/",
        "https://a.se:8080/x",
        "https://a.se:/x",
        None,
        "https://a.se/x y/ ",
        "https://https://A.SE",
        "https://x.example /",
        None,
        "https://a.se/a",
        "https://https:/",
    ]


def test_canonical_is_fixed_point_on_fetched_urls(spark, sf001):
    urls = spark.read.parquet(os.path.join(sf001, "fetches.parquet")).select("url")
    once = urls.select(canonical_url(F.col("url")).alias("c")).where(F.col("c").isNotNull())
    twice = once.select("c", canonical_url(F.col("c")).alias("cc"))
    assert twice.where(~F.col("c").eqNullSafe(F.col("cc"))).count() == 0


def test_any_canonical_url_is_its_own_canonical_form(spark):
    parts = ["https:", "http:", "HTTPS:", "//", "/", "a", ";", "?", "#", ":", " ", "\n"]
    random.seed(4)
    urls = ["https:" + "".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(3000)]
    once = canon(spark, urls)
    assert canon(spark, once) == once
