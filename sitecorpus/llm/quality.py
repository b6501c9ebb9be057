"""Document quality: a kernel ridge classifier over text statistics, calibrated to probabilities.

Random Fourier features stand in for a Gaussian kernel, so fitting needs only
the sums of their products: every task adds up its rows, Spark adds up the
tasks, and the driver solves one small linear system.  Isotonic regression
over counts by score range then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import is_held_out, store, table
from sitecorpus.session import ship_package

SYMBOLS = b"#$%&*+<=>@^_`{|}~\\/"
#: Scores are counted in this many ranges for the calibration.
SCORE_RANGES = 2000


def text_statistics(text: str | None) -> list[float]:
    """Length, variety, repetition and character classes of a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, n_words, n_lines = max(1, len(data)), max(1, len(words)), max(1, len(lines))
    distinct = len(set(words))
    return [
        np.log1p(len(words)),
        np.log1p(sum(map(len, words)) / n_words),
        np.log1p(max(map(len, words), default=0)),
        np.log1p(distinct) - np.log1p(len(words)),
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        np.log1p(n / n_lines),
        kinds[65:91].sum() / n,
        kinds[48:58].sum() / n,
        kinds[list(SYMBOLS)].sum() / n_words,
        kinds[ord("!")] / n_words,
        kinds[ord("|")] / n_words,
        (kinds[ord(".")] + kinds[ord("?")]) / n_words,
        kinds[ord(",")] / n_words,
    ]


@dataclass
class QualityModel:
    """``mean`` and ``spread`` scale the statistics; ``scores`` and ``chances`` are the calibration's corners."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    scores: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(scaled), 1)), waves])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(statistics), self.scores, self.chances)


def rising_steps(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the non-decreasing sequence nearest to ``values``, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def _statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fit_weights(rows: DataFrame, model: QualityModel, ridge: float) -> np.ndarray:
    """Solve the normal equations, whose sums are made in the tasks."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = model.features(_statistics_of(batch))
            total = total + x.T @ np.hstack([x, batch.column("label").to_numpy(zero_copy_only=False)[:, None]])
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total), m=total.shape[1])
            yield pa.RecordBatch.from_pydict({"i": i.astype("int32"), "j": j.astype("int32"), "v": total[i, j]})

    sums = rows.select("statistics", "label").mapInArrow(summed, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(sums.i.max()) + 1
    full = np.zeros((size, size + 1))
    full[sums.i, sums.j] = sums.v
    products = np.triu(full[:, :size]) + np.triu(full[:, :size], 1).T
    penalty = ridge * np.eye(size)
    penalty[0, 0] = 1e-9
    return np.linalg.solve(products + penalty, full[:, size])


def _calibrate(rows: DataFrame, model: QualityModel) -> QualityModel:
    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(statistics.to_numpy())))

    scored = rows.select(raw("statistics").alias("score"), "label")
    place = F.floor(F.least(F.greatest("score", F.lit(-0.5)), F.lit(1.5)) * (SCORE_RANGES / 2))
    counts = scored.groupBy(place.alias("place")).agg(F.avg("score").alias("score"), F.avg("label").alias("label"), F.count("label").alias("n")).toPandas().sort_values("place")
    chances = rising_steps(counts.label.to_numpy(), counts.n.to_numpy())
    return replace(model, scores=counts.score.to_numpy(), chances=chances)


def train_quality(labelled: DataFrame, waves: int = 160, ridge: float = 0.1, seed: int = 0) -> QualityModel | None:
    """Fit on ``statistics`` (from ``text_statistics``) and ``label`` (0 or 1); None without such rows.

    The driver receives sums whose number depends on ``waves`` only.
    """
    rows = labelled.where("label in (0, 1)").select("statistics", F.col("label").cast("double").alias("label"))
    size = len(text_statistics(""))
    each = [F.col("statistics")[i] for i in range(size)]
    moments = rows.agg(F.count("label"), *[f(c) for f in (F.avg, F.stddev_pop) for c in each]).first()
    if not moments[0]:
        return None
    random = np.random.default_rng(seed)
    mean, spread = np.array(moments[1 : size + 1]), np.array(moments[size + 1 :])
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), random.normal(size=(size, waves)) / np.sqrt(size), random.uniform(0, 2 * np.pi, waves))
    return _calibrate(rows, replace(model, weights=_fit_weights(rows, model, ridge)))


def quality_score(model: QualityModel | None, statistics: Column) -> Column:
    """The chance, from 0 to 1, that a document is of good quality; 0.5 if nothing was learned."""

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())) if len(values) else [], dtype="float64")

    return F.lit(0.5) if model is None else scored(statistics)


def document_statistics(text: Column) -> Column:
    """A column of ``text_statistics``."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return measured(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) after learning from ``labels`` (``doc_id``, ``quality``).

    Only documents that aren't held out are learned from.  Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    ship_package(docs.sparkSession)
    known = store(docs.select("doc_id", document_statistics(F.col("text")).alias("statistics")), "text-statistics")
    learned = known.where(~is_held_out(F.col("doc_id"))).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    score = quality_score(train_quality(learned), F.col("statistics"))
    scored = known.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
