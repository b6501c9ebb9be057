import random
from collections import Counter
from itertools import permutations

from sitecorpus.llm.filter_audit import failure_counts, interactions
from sitecorpus.llm.outliers import apply_rules, measure, repeated_words

PROSE = "the river ran past seven old mills and every morning someone opened a window to look at water moving slowly under grey bridges while children counted boats then forgot their numbers before school began again in that small town where nothing much happened except weather trains letters bread songs and long quiet evenings".split()


def test_filter_audit_equals_a_recount_in_every_order(spark, tmp_path):
    """Made-up texts in three files, so that smaller ids of a text also arrive after larger ones."""
    good = " ".join(PROSE)
    texts = [good, good + " $", "short", "SHORT", "a a " * 40, good.upper(), "", None]
    rows = [(i * 7 % 61, texts[i % len(texts)], [None, "a", "b"][i % 3]) for i in range(1, 61)]
    rows += [(90, good, "b"), (90, good, "a"), (None, good, "a")]
    schema = "doc_id long, text string, source string"
    for part in (rows[40:], rows[20:40], rows[:20]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path))
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)] + [(4, 0, 0), (6, None, None)]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path))
    found = interactions(failure_counts(stream, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()

    far = 1 << 62
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", far), far if doc_id is None else doc_id)
    quality, toxic = ({d: 1 for d, *v in labels if v[k] == 1} for k in (0, 1))
    counts = Counter()
    for doc_id, text, source in rows:
        words, text = (text or "").split(), text or ""
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": (far if doc_id is None else doc_id) > first[text],
        }
        counts[source or "", frozenset(k for k, v in tests.items() if v), quality.get(doc_id, 0), toxic.get(doc_id, 0)] += 1
    removed, expected = Counter(), {}
    for part in ("", "a", "b"):
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                row = Counter()
                for (p, fails, q, t), n in counts.items():
                    if p == part:
                        row["unique"] += n * (fails == {name})
                        earlier = bool(fails & set(order[:step]))
                        row["redundant"] += n * (earlier and name in fails)
                        row["kept"] += n * (not earlier and name not in fails)
                        now = n * (not earlier and name in fails)
                        row["removed"] += now
                        row["good"] += now * q
                        row["toxic"] += now * t
                removed[part, name] += row["removed"]
                expected[part, "".join(order), step + 1] = [row[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")]
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == {k: [*v, removed[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_repeated_words_equal_a_plain_count():
    random.seed(5)
    for _ in range(500):
        words = [random.choice("abc") for _ in range(random.randint(0, 25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(words) == len(inside)


def test_measures_of_odd_texts():
    assert measure(None)[:5] == measure("")[:5] == (0, 0, 0, 0, 0)
    assert measure("å b#\nå b#\n \n\r")[:5] == (4, 6, 2, 1, 0)


def usual_text(random):
    return ". ".join(" ".join(random.sample(PROSE, random.randint(8, 16))) for _ in range(random.randint(8, 20)))


def test_unusual_texts_go_and_copies_do_not_become_the_norm(spark):
    random.seed(3)
    usual = [(i, usual_text(random), "en", "a" if i < 300 else "b") for i in range(320)]
    # A junk page copied more often than there are usual texts.
    copied = " ".join(w + "$%" for w in random.sample(PROSE, 50) + random.sample(PROSE, 20))
    junk = [(1000 + i, copied, "en", "a") for i in range(500)]
    odd = [(2000, None, "en", "a"), (2001, "", None, None), (2002, "word " * 100, "en", "a"), (2003, usual_text(random), None, None), (2003, usual_text(random), None, None)]
    docs = spark.createDataFrame(usual + junk + odd, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as kept", "'x' as norm")
    rows = apply_rules(docs).collect()
    assert len(rows) == len(usual + junk + odd)
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].kept for i, *_ in usual)
    assert not any(by_id[i].kept or by_id[i].base_failed for i, *_ in junk)
    assert all(by_id[i].base_failed and not by_id[i].kept for i in (2000, 2001, 2002))
    assert by_id[2003].kept
    assert apply_rules(docs.limit(0)).count() == 0
