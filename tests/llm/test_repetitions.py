import random

import numpy as np

from sitecorpus.llm.repetitions import SuffixTree, periodic_runs, run_digest, with_runs


def runs_by_comparing(words):
    """Every period at every place, without any tree."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append([at, length, period])
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    random.seed(11)
    for _ in range(2000):
        words = [random.randrange(random.choice([1, 2, 3, 8])) for _ in range(random.randint(0, 50))]
        if len(words) > 8:
            start, period = random.randrange(len(words)), random.randint(1, 7)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert periodic_runs(words).tolist() == runs_by_comparing(words)


def test_suffix_tree_gives_suffix_order_and_common_prefixes():
    random.seed(2)
    for _ in range(300):
        text = [random.randint(1, 3) for _ in range(random.randint(1, 30))]
        tour, n = SuffixTree(text).tour(), len(text)
        assert tour.order.tolist() == sorted(range(n + 1), key=lambda i: text[i:])
        for a in range(n + 1):
            for b in range(n + 1):
                if a != b:
                    same = next((k for k in range(n) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or a + k == n or b + k == n), n)
                    assert tour.common(np.array([a]), np.array([b])).tolist() == [same]


def test_runs_of_odd_rows(spark):
    rows = [(1, None), (1, ""), (2, "one two"), (3, "x " * 9), (4, "s a b a b a b a b a b e"), (None, "a " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as runs")
    found = with_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert {r.text: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()} == {
        None: ([], ""),
        "": ([], ""),
        "one two": ([], "one two"),
        "x " * 9: ([(0, 9, 1)], "x"),
        "s a b a b a b a b a b e": ([(1, 10, 2)], "s a b e"),
        "a " * 5: ([], "a a a a a"),
    }
    digest = {r.doc_id: r for r in run_digest(found.where("doc_id > 2")).collect()}
    assert tuple(digest[4])[1:6] == (1, 1, 10, 2, 5000)
    assert run_digest(with_runs(docs.limit(0))).count() == 0


def test_a_long_loop_is_one_run():
    words = [str(i % 999) for i in range(60_000)]
    assert periodic_runs(words).tolist() == [[0, 60_000, 999]]
