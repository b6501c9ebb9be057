"""Periodic runs: stretches of words that repeat with a fixed period, as looping generators and broken pages leave them.

Every run holds a Lyndon word as long as its period, which is the longest
Lyndon word at its place in the usual or in the reversed order of words.  So
each place gives at most two candidates.  How far a candidate's period
reaches to both sides is the longest common extension of two suffixes, which a
suffix tree answers in constant time: it is the depth of their lowest common
ancestor, the least depth between them on an Euler tour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecorpus.session import ship_package

#: A run is reported from this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


@dataclass
class Tour:
    """An Euler tour: the depths in symbols of the nodes it meets, where it meets each suffix, and the suffixes' order."""

    depths: np.ndarray
    places: np.ndarray
    order: np.ndarray

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The lengths of the common prefixes of suffixes ``a`` and ``b``, each answered from two table cells."""
        low, high = np.minimum(self.places[a], self.places[b]), np.maximum(self.places[a], self.places[b])
        level = np.frexp(high - low + 1)[1] - 1
        found, least = np.zeros(len(low), dtype=np.int64), self.depths
        for k in range(int(level.max(initial=-1)) + 1):
            # ``least`` holds the least depth of every 2**k neighbours; only one such level is in memory.
            if k:
                least = np.minimum(least[: -(1 << (k - 1))], least[1 << (k - 1) :])
            now = level == k
            found[now] = np.minimum(least[low[now]], least[high[now] - (1 << k) + 1])
        return found


class SuffixTree:
    """The suffix tree of a list of symbols from 1, built from left to right by Ukkonen's method.

    Symbol 0 is added as the end.  Node 0 is the root, and leaves are numbered
    in the order of their suffixes.
    """

    def __init__(self, symbols: list[int]) -> None:
        self.text = [*symbols, 0]
        self.size = max(self.text) + 1
        self.start, self.stop, self.link, self.suffix = [0], [0], [0], [-1]
        self.edges: dict[int, int] = {}
        self._build()

    def _node(self, start: int, stop: int, suffix: int) -> int:
        self.start.append(start)
        self.stop.append(stop)
        self.link.append(0)
        self.suffix.append(suffix)
        return len(self.start) - 1

    def _build(self) -> None:
        text, size, edges, start, stop, link = self.text, self.size, self.edges, self.start, self.stop, self.link
        node = matched = suffix = 0
        for at, symbol in enumerate(text):
            unlinked = 0
            while suffix <= at:
                # Walk down until the rest of the match ends inside an edge.
                first = at - matched
                child = edges.get(node * size + text[first])
                while child is not None and matched >= stop[child] - start[child]:
                    matched -= stop[child] - start[child]
                    first, node = at - matched, child
                    child = edges.get(node * size + text[first])
                if child is None:
                    edges[node * size + symbol] = self._node(at, len(text), suffix)
                    parent = node
                elif text[start[child] + matched] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    matched += 1
                    break
                else:
                    parent = self._node(start[child], start[child] + matched, -1)
                    edges[node * size + text[first]] = parent
                    start[child] += matched
                    edges[parent * size + text[start[child]]] = child
                    edges[parent * size + symbol] = self._node(at, len(text), suffix)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if parent != node else 0
                suffix += 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1

    def tour(self, reverse: bool = False) -> Tour:
        """Visit the tree with symbols in rising order, or in falling order with the end still first."""
        keys = np.fromiter(self.edges.keys(), dtype=np.int64, count=len(self.edges))
        nodes = np.fromiter(self.edges.values(), dtype=np.int64, count=len(self.edges))
        parents, symbols = np.divmod(keys, self.size)
        # Children lie on a stack, so the last of each parent is met first.
        by = np.lexsort((np.where(symbols > 0, symbols, self.size) if reverse else -symbols, parents))
        nodes, bounds = nodes[by].tolist(), np.searchsorted(parents[by], np.arange(len(self.start) + 1)).tolist()
        depth, depths, places, order = [0] * len(self.start), [], [0] * len(self.text), []
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                depths.append(depth[~node])
                continue
            depths.append(depth[node])
            if self.suffix[node] >= 0:
                places[self.suffix[node]] = len(depths) - 1
                order.append(self.suffix[node])
            for child in nodes[bounds[node] : bounds[node + 1]]:
                depth[child] = depth[node] + self.stop[child] - self.start[child]
                stack += (~node, child)
        return Tour(np.array(depths), np.array(places), np.array(order))


def lyndon_ends(order: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word at each place ends: at the next suffix that comes earlier in ``order``."""
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    ranks, ends, later = rank.tolist(), [0] * (len(order) - 1), [len(order) - 1]
    for at in range(len(order) - 2, -1, -1):
        while ranks[later[-1]] > ranks[at]:
            later.pop()
        ends[at] = later[-1]
        later.append(at)
    return np.array(ends, dtype=np.int64)


def recurring_stretches(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that a run can hold, as their places and their symbols, with a symbol of its own after each stretch.

    All windows of three words in a run occur three times or more, so places
    outside such windows need no tree.
    """
    pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * (pairs.max() + 1) + ids[2:], return_inverse=True, return_counts=True)[1:]
    often = np.concatenate([[False], counts[windows] >= 3, [False]])
    begin, end = np.flatnonzero(~often[:-1] & often[1:]), np.flatnonzero(often[:-1] & ~often[1:]) + 2
    long = end - begin >= LEAST_WORDS
    parts = [np.arange(a, b + 1) for a, b in zip(begin[long], end[long])]
    places = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    symbols = np.append(ids, 0)[places] + 1
    breaks = np.cumsum([len(p) for p in parts], dtype=np.int64) - 1
    symbols[breaks] = ids.max() + 2 + np.arange(len(breaks))
    return places, np.unique(symbols, return_inverse=True)[1] + 1


def periodic_runs(words: list) -> np.ndarray:
    """All runs of a list of words, as rows of start, length and period, by start and then period.

    A run is a stretch whose smallest period is q, which no neighbouring word
    extends, with at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(words) < LEAST_WORDS:
        return none
    known: dict = {}
    places, symbols = recurring_stretches(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
    if not len(places):
        return none
    n, forward = len(symbols), SuffixTree(symbols.tolist())
    rising = forward.tour()
    ends = np.concatenate([lyndon_ends(rising.order), lyndon_ends(forward.tour(reverse=True).order)])
    starts = np.tile(np.arange(n), 2)
    after = rising.common(starts, ends)
    before = SuffixTree(symbols[::-1].tolist()).tour().common(n - starts, n - ends)
    period, length = ends - starts, before + ends - starts + after
    found = (length >= LEAST_PERIODS * period) & (length >= LEAST_WORDS)
    return np.unique(np.column_stack([places[(starts - before)[found]], period[found], length[found]]), axis=0)[:, [0, 2, 1]]


def collapse(words: list, runs: np.ndarray) -> list:
    """The words without those that only repeat a run's first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def repetitions(text: Column) -> Column:
    """A struct of ``FOUND`` for each text, null as empty; words stand between ASCII white space."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = periodic_runs(words)
            rows.append([*runs.T, b" ".join(collapse(words, runs)).decode("utf-8", "replace")])
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return found(text)


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of ``start``, ``length`` and ``period`` in words, and ``collapsed``, the text without the repeats.

    Both are empty for a null or empty text.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    found = docs.drop("runs", "collapsed").withColumn("__found", repetitions(F.col(text)))
    runs = F.arrays_zip(F.col("__found.starts").alias("start"), F.col("__found.lengths").alias("length"), F.col("__found.periods").alias("period"))
    return found.withColumns({"runs": runs.cast("array<struct<start:long,length:long,period:long>>"), "collapsed": F.col("__found.collapsed")}).drop("__found")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document of ``with_runs``: the number of runs, the longest one, and checksums of the runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest
    period.  Without a run, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (periods in the run, in thousandths) are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    digests = docs.withColumn("__longest", longest)
    return digests.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("__longest.before")).alias("start"),
        F.col("__longest.length").alias("length"),
        (-F.col("__longest.short")).alias("period"),
        F.floor(1000 * F.col("__longest.length") / -F.col("__longest.short")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
