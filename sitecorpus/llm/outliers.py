"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Each text is measured once.  Among the texts of one language and source, the
minimum-covariance-determinant estimate describes the usual ones: the centre
and covariance of the three quarters of vectors that lie closest together.  A
text whose vector lies too far from that centre, by Mahalanobis distance, is
rejected.

The estimate needs the data only as counts and sums of products by range of
distance.  Tasks add these up before any shuffle, so a source holding most of
the documents costs no more than many small ones.
"""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import broadcast_if_small, store, table
from sitecorpus.session import ship_package

SYMBOLS = b"#*$%&|<>"
#: What the vectors compare, and the least spread that each of these is taken to have.
LEAST_SPREAD = {"word length": 0.05, "symbols": 0.05, "capitals": 0.02, "marks": 0.05, "repeated lines": 0.2, "repeated words": 0.15}
SIZE = len(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
#: Squared distances are counted in ranges, this many to each doubling.
RANGES = 8
MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, x array<double>"
ESTIMATE = "norm string, centre array<double>, inverse array<double>, log_size double, scale double"


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more, its first occurrence included."""
    counts = Counter(zip(words, words[1:], words[2:]))
    if len(counts) == max(0, len(words) - 2):
        return 0
    found = end = 0
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        if counts[window] > 1:
            found += start + 3 - max(start, end)
            end = start + 3
    return found


def measure(text: str | None) -> tuple:
    """The columns of ``MEASURED`` for a whole text; null counts as empty.

    ``x`` holds shares of words, characters and lines, under a root or
    logarithm that evens out their spread, in units of ``LEAST_SPREAD``.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n, chars = len(words), len(text) - sum(map(data.count, b" \t\n\x0b\x0c\r"))
    symbols, same_lines, repeats = sum(map(data.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    capitals, marks = sum(map(data.count, range(65, 91))), sum(map(data.count, b".,;:!?"))
    shares = [symbols / max(1, n), capitals / max(1, chars), marks / max(1, n), same_lines / max(1, len(lines)), repeats / max(1, n)]
    x = [math.log1p(chars / max(1, n)), *map(math.sqrt, shares)]
    return n, chars, symbols, same_lines, repeats, [v / least for v, least in zip(x, LEAST_SPREAD.values())]


def measures(text: Column) -> Column:
    """A struct of ``MEASURED`` for each text."""

    @F.pandas_udf(MEASURED)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURED.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return measured(text)


def norm_of_places(vectors: DataFrame, least_rows: int) -> DataFrame:
    """For each ``place`` (a language and source), the ``norm`` that its texts are held against.

    That is the place itself if it has ``least_rows`` vectors.  Smaller places
    of one language share a norm, and so do the languages whose small places
    are too few even together.
    """
    places = vectors.groupBy("place", "lang").agg(F.count(F.lit(1)).alias("n"))
    small = places.where(F.col("n") < least_rows).groupBy(F.to_json(F.struct("lang")).alias("norm")).agg(F.sum("n").alias("together"))
    joined = places.withColumn("norm", F.to_json(F.struct("lang"))).join(small, "norm", "left")
    norm = F.when(F.col("n") >= least_rows, F.col("place")).when(F.col("together") >= least_rows, F.concat(F.lit("small:"), "norm")).otherwise("small")
    return joined.select("place", norm.alias("norm"))


def distance() -> Column:
    """The squared Mahalanobis distance of ``x`` from ``centre``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((F.col("inverse")[i * SIZE + j] * off[i] * off[j] * (1 if i == j else 2) for i, j in PAIRS), F.lit(0.0))


def first_estimate(vectors: DataFrame) -> DataFrame:
    """Medians, with the quartiles' distance as spread and no correlation."""
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(SIZE)]
    found = vectors.groupBy("norm").agg(*quartiles)
    precision = [F.pow(F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(1.0)), -2) for i in range(SIZE)]
    inverse = [precision[i] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    return found.select("norm", F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]).alias("centre"), F.array(*inverse).alias("inverse"), F.lit(math.inf).alias("log_size"), F.lit(1.0).alias("scale"))


def chi_square(share: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with chance ``share`` (Wilson and Hilferty's formula)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(share) * math.sqrt(part)) ** 3


def concentrate(vectors: DataFrame, estimate: DataFrame, share: float) -> DataFrame:
    """The next estimate: mean and covariance of the ``share`` of vectors that lie nearest by the last one."""
    x = [F.col("x")[i] for i in range(SIZE)]
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(SIZE)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in PAIRS]
    ranges = vectors.join(estimate, "norm").withColumn("range", F.floor(F.log2(1 + distance()) * RANGES))
    ranges = ranges.groupBy("norm", "range").agg(F.count(F.lit(1)).alias("n"), *sums)

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("range")
        upto = rows.n.cumsum().to_numpy()
        median = 2 ** ((rows.range.iloc[int(np.searchsorted(upto, upto[-1] / 2))] + 1) / RANGES) - 1
        near = rows.iloc[: int(np.searchsorted(upto, share * upto[-1])) + 1].sum(numeric_only=True)
        centre = np.array([near[f"s{i}"] for i in range(SIZE)]) / near.n
        spread = np.zeros((SIZE, SIZE))
        for i, j in PAIRS:
            spread[i, j] = spread[j, i] = near[f"p{i}_{j}"] / near.n - centre[i] * centre[j]
        widths, axes = np.linalg.eigh(spread)
        widths = np.maximum(widths, 1.0)
        inverse = (axes / widths) @ axes.T
        return pd.DataFrame({"norm": [rows.norm.iloc[0]], "centre": [centre], "inverse": [inverse.ravel()], "log_size": [np.log(widths).sum()], "scale": [max(1.0, median / chi_square(0.5, SIZE))]})

    return ranges.groupBy("norm").applyInPandas(solved, ESTIMATE)


def usual_texts(vectors: DataFrame, share: float = 0.75, most_steps: int = 12) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``norm``, from rows of ``norm`` and ``x``.

    Each step takes the vectors nearest to the last centre, which never makes
    the covariance's determinant larger; the steps end when none gets smaller.
    """
    estimate = store(first_estimate(vectors), "estimate")
    for _ in range(most_steps):
        following = store(concentrate(vectors, broadcast_if_small(estimate, 100_000), share), "estimate")
        last = estimate.select("norm", F.col("log_size").alias("last"))
        shrunk = following.join(last, "norm").where(F.col("log_size") < F.col("last") - 0.001)
        estimate = following
        if shrunk.isEmpty():
            break
    return estimate


def apply_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, certainty: float = 0.99999, least_rows: int = 100) -> DataFrame:
    """Measure every text and decide which stay.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``, any of them null, and
    returns a row per row: ``doc_id``, the five counts of ``MEASURED``,
    ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` per cent of them in repeated windows), ``distance`` and
    ``kept``.  Texts that pass the base rules are compared with each other;
    equal vectors count once, so a much-copied text doesn't become the norm.
    Usual texts stay with a chance of ``certainty``.  Where fewer than
    ``least_rows`` vectors can be compared, the base rules decide alone.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "lang", F.to_json(F.struct("lang", "source")).alias("place"), measures(F.col("text")).alias("m"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = store(rows.select("doc_id", "lang", "place", "m.*").withColumn("base_failed", failed), "text-measures")
    vectors = store(rows.where(~F.col("base_failed")).select("place", "lang", "x").distinct(), "vectors")
    norms = store(norm_of_places(vectors, least_rows), "norms")
    compared = store(vectors.join(broadcast_if_small(norms, 100_000), "place").select("norm", "x"), "compared")
    enough = compared.groupBy("norm").count().where(F.col("count") >= least_rows)
    estimate = usual_texts(compared).join(enough, "norm", "left_semi")
    places = store(norms.join(estimate, "norm"), "place-estimates")
    judged = rows.join(broadcast_if_small(places, 100_000), "place", "left").withColumn("distance", F.sqrt(distance() / F.col("scale")))
    near = F.coalesce(F.col("distance") <= math.sqrt(chi_square(certainty, SIZE)), F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with their counts."""
    return apply_rules(table(spark, folder, "documents"))
