"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in every task and sums the counts in Spark; the model
is one matrix of log-probabilities (n-gram buckets by languages), broadcast to
the executors.  A batch of texts is scored at once: each n-gram found looks up
its row of the matrix, and the rows are summed by text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import is_held_out, table
from sitecorpus.session import ship_package

UNDETERMINED = "und"
BUCKET_BITS = 14
#: A text counts as at most this many n-grams in the confidence, which would else be 1 for any long text.
CONFIDENT_GRAMS = 60
#: Characters whose n-grams are held in memory at once.
CHUNK = 1 << 18
_LETTERS = None


def _letters() -> np.ndarray:
    """For each code point of the basic plane, itself if a letter, else a blank."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], dtype=np.uint32)
    return _LETTERS


def _packs(texts: Sequence[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """Pieces of the lower-cased texts, some ``CHUNK`` characters at a time, with each piece's text number and overlap.

    The overlap is how many characters the piece repeats from the one before.
    """
    pieces, rows, overlaps, size = [], [], [], 0
    for row, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), CHUNK):
            overlap = min(at, 2)
            pieces.append(text[at - overlap : at + CHUNK])
            rows.append(row)
            overlaps.append(overlap)
            size += len(pieces[-1])
            if size >= CHUNK:
                yield pieces, rows, overlaps
                pieces, rows, overlaps, size = [], [], [], 0
    if pieces:
        yield pieces, rows, overlaps


def grams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every 1-, 2- and 3-gram of the texts; case and non-letters don't matter."""
    for pieces, rows, overlaps in _packs(texts):
        code = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        code = np.where(code < 1 << 16, _letters()[np.minimum(code, (1 << 16) - 1)], code).astype(np.uint32)
        lengths = np.array([len(p) for p in pieces])
        begins = np.cumsum(lengths) - lengths
        row = np.repeat(np.array(rows), lengths)
        begin, fresh = np.repeat(begins, lengths), np.repeat(begins + overlaps, lengths)
        place = np.arange(len(code))
        hashed = np.zeros(len(code), dtype=np.uint32)
        for n in range(min(3, len(code))):
            hashed = (hashed[: len(code) - n] + code[n:]) * np.uint32(2654435761)
            hashed ^= hashed >> np.uint32(15)
            inside = (place[n:] - n >= begin[n:]) & (place[n:] >= fresh[n:])
            yield row[n:][inside], (hashed >> np.uint32(32 - BUCKET_BITS))[inside]


@dataclass
class LanguageModel:
    """``languages`` in the order of the columns of ``log_p``, which has a row for each bucket."""

    languages: list[str]
    log_p: np.ndarray
    log_prior: np.ndarray

    def fit(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text in each language, and the number of its n-grams."""
        fit, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for row, bucket in grams(texts):
            size += np.bincount(row, minlength=len(texts))
            for i in range(len(self.languages)):
                fit[:, i] += np.bincount(row, self.log_p[bucket, i], len(texts))
        return fit, size

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as a column number, and its probability."""
        fit, size = self.fit(texts)
        fit += self.log_prior
        odds = np.exp((fit - fit.max(axis=1, keepdims=True)) * np.minimum(1.0, CONFIDENT_GRAMS / np.maximum(size, 1))[:, None])
        return fit.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)

    def is_known(self, texts: Sequence[str], most_surprise: float) -> np.ndarray:
        """Whether each text's n-grams are about as likely as those of its best language usually are.

        Scores compare the languages with each other, so a text in another
        one also gets a good score; its n-grams are rarer than the language's
        own by more than ``most_surprise`` on average, in natural logarithms.
        Short texts may deviate more.
        """
        fit, size = self.fit(texts)
        size = np.maximum(size, 1)
        usual = (np.exp(self.log_p) * self.log_p).sum(axis=0)
        spread = np.sqrt((np.exp(self.log_p) * (self.log_p - usual) ** 2).sum(axis=0))
        best = (fit + self.log_prior).argmax(axis=1)
        return usual[best] - fit.max(axis=1) / size <= most_surprise + 3 * spread[best] / np.sqrt(size)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        names = sorted(set(langs))
        column = np.array([names.index(x) for x in langs])
        found = np.zeros(len(names) << BUCKET_BITS, dtype=np.int64)
        for row, bucket in grams(batch.column(1).to_pylist()):
            found += np.bincount((column[row] << BUCKET_BITS) + bucket, minlength=len(found))
        for i, lang in enumerate(names):
            counts[lang] = counts.get(lang, 0) + found[i << BUCKET_BITS : (i + 1) << BUCKET_BITS]
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen.astype("int32"), "n": n[seen]})


def train_languages(labelled: DataFrame, smoothing: float = 0.5, texts_per_language: int = 20_000) -> LanguageModel | None:
    """Fit on columns ``lang`` and ``text``; rows where either is null are skipped.

    Of a language with more than ``texts_per_language`` texts, a random sample
    of about that many is read: its n-gram frequencies no longer change much.
    Priors follow the counts of all labelled texts.  The driver receives one
    count per language and bucket.  None if there is nothing to learn from.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    texts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not texts:
        return None
    sample = rows.sampleBy("lang", {lang: min(1.0, texts_per_language / n) for lang, n in texts.items()}, seed=0)
    found = sample.mapInArrow(_count_by_language, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(texts)
    column = found.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    counts[found.bucket, column] += found.n
    total = np.array([texts[lang] for lang in languages])
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(total / total.sum()))


def predict_language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for null and for texts without any letter."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = np.array(shared.value.languages, dtype=object)
        for texts in batches:
            found = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            lettered = np.flatnonzero(texts.notna())
            if len(lettered):
                best, score = shared.value.score(texts.iloc[lettered].tolist())
                found.iloc[lettered, 0] = languages[best]
                found.iloc[lettered, 1] = score
            yield found

    return predicted(F.when(text.rlike(r"\p{L}"), text))


def languages_learned_from(docs: DataFrame) -> LanguageModel | None:
    """The model learned from those of ``docs`` that aren't held out."""
    return train_languages(docs.where(~is_held_out(F.col("doc_id"))))


def in_known_languages(docs: DataFrame, most_surprise: float = 1.5) -> DataFrame:
    """The rows of ``docs`` in one of the languages of their column ``lang``, unchanged.

    The languages are learned from the same rows; if none has a ``lang``, no
    row is kept.  Null texts and texts without any letter go, and so do texts
    that fit no learned language (see ``LanguageModel.is_known``).
    """
    ship_package(docs.sparkSession)
    model = languages_learned_from(docs)
    if model is None:
        return docs.limit(0)

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            fits = shared.value.is_known(texts.fillna("").tolist(), most_surprise)
            yield pd.Series(fits & texts.notna().to_numpy(), dtype="bool")

    return docs.where(known(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with the documents not learned from marked."""
    docs = table(spark, folder, "documents")
    ship_package(spark)
    found = docs.select("doc_id", predict_language(languages_learned_from(docs), F.col("text")).alias("found"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
