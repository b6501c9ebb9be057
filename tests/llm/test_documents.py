"""Document operators against brute force or expected results, on small rows made up here, odd ones included."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from sitecorpus.llm import decontamination, exact_duplicates, language_id, mixing, personal_data, quality, sharding, simhash
from sitecorpus.llm.common import content_key
from sitecorpus.llm.components import connected_components
from sitecorpus.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(7)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, words):
    """Copies, near copies, a repeated row, null and empty texts, a null id and one long text."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", "\n\t"), texts[4] + " end", texts[5].upper(), "", None, " ", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "own") for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[8], "en", "a", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = base + [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in base for k in (1, 2, 3, 4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, 6)
    near = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert {(r.a, r.b) for r in found.collect()} == near


def test_fingerprint_of_few_words():
    import xxhash

    def signed(v):
        return v - (1 << 64) if v >> 63 else v

    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  two") == signed(xxhash.xxh64_intdigest(b"one two", 42))
    assert simhash.fingerprint("a b c") == signed(xxhash.xxh64_intdigest(b"a b c", 42))


def test_near_duplicate_groups(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[60] == groups[61] == groups[3] and groups[63] == 5 and groups[64] == groups[65] == groups[66] == 64
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()) - {None}) and kept.where("doc_id = 7").count() == 1


def test_exact_duplicates(spark, docs):
    rows = exact_duplicates.duplicate_groups(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_text = {}
    for r in docs.collect():
        by_text.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r.doc_id)
    for content, ids in by_text.items():
        same = [r for r in rows if r.text_sha256 == hashlib.sha256(content.encode()).hexdigest()]
        best = min(ids, key=lambda i: (-len(texts[i]), i is None, i or 0))
        assert len(same) == len(ids) and sum(r.kept for r in same) == 1
        assert {(r.keep_id, r.group_size) for r in same} == {(best, len(ids))}


def test_texts_that_share_a_hash_stay_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a "), (4, "cc")], "doc_id long, text string")
    found = exact_duplicates.duplicate_groups(rows, hashed=F.length("content").cast("string").cast("binary")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {1: (3, 2), 3: (3, 2), 2: (2, 1), 4: (4, 1)}


def test_shards_are_even_and_slots_gapless(spark):
    # A third of the rows share one key.
    rows = spark.range(9000).select(F.when(F.col("id") < 3000, -5).otherwise(F.col("id")).alias("doc_id"), "id", (F.col("id") % 7 + 1).alias("size"))
    found = sharding.into_shards(rows, F.col("size"), shards=8).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(found) == 8 and all(r.n == r.slots == r.last + 1 for r in found)
    assert max(r.size for r in found) - min(r.size for r in found) <= 0.01 * sum(r.size for r in found) / 8 + 14


def test_a_row_repeated_very_often_is_spread(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("doc_id"), F.lit(5).alias("size"))
    found = sharding.into_shards(rows, F.col("size"), shards=8).groupBy("shard").count().collect()
    assert len(found) == 8 and all(abs(r["count"] - 1125) <= 2 for r in found)


def test_sharding_odd_rows(spark, docs):
    assert sharding.into_shards(docs, sharding.text_size(F.col("text"))).count() == docs.count()
    assert sharding.into_shards(docs.limit(0), sharding.text_size(F.col("text"))).isEmpty()


def test_mix_meets_its_targets(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 30 == 1, None).otherwise("b").alias("source"), (F.col("id") % 97).alias("size"))
    found = mixing.with_copies(rows)
    sums = found.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r.size for r in sums))
    assert all(abs(r.taken - r.target) <= 97 and r.most <= 2 for r in sums)
    assert sorted(found.collect()) == sorted(mixing.with_copies(rows.repartition(5)).collect())


def test_mixing_odd_rows(spark, docs):
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).isEmpty()


def test_benchmark_passages(spark, docs, words):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    long = texts[67].split()
    items = [(1, " ".join(long[500:530])), (2, "x y " + " ".join(long[20_000:20_010]).upper() + " z"), (3, " ".join(long[100:109]) + " no"), (4, long[7]), (5, None), (6, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    key = content_key(F.col("doc_id"), F.col("text")).alias("doc")
    found = {r.doc.id: r for r in decontamination.find_passages(docs.select(key, "text"), benchmark).collect()}
    for doc_id, text in texts.items():
        tokens, hits, ids = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for item_id, item in items:
            item = re.findall("[a-z]+", (item or "").lower())
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(tokens) - n + 1):
                if tuple(tokens[i : i + n]) in windows:
                    hits.update(range(i, i + n))
                    ids.add(str(item_id))
        if doc_id in found:
            assert (set(found[doc_id].hits), found[doc_id].item_ids) == (hits, sorted(ids)) and (hits or found[doc_id].near_ids)
        else:
            assert not hits
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id = 67").isEmpty()


def test_edited_benchmark_passage(spark, tmp_path):
    item = "the quick brown fox jumps over one lazy dog near an old stone bridge"
    rows = [(1, item.replace("over", "across").replace("near", "by")), (2, f"so {item} it ends"), (3, "over and over, near and near")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: (r.n_hit, r.n_items, r.contaminated, r.n_near_items) for r in decontamination.document_contamination(spark, str(tmp_path)).collect()}
    assert found == {1: (0, 0, False, 1), 2: (14, 1, True, 0), 3: (0, 0, False, 0)}
    assert {r.doc_id for r in decontamination.without_passages(docs, benchmark).collect()} == {1, 3}


def test_personal_data_and_learned_identifiers(spark):
    # All numbers and addresses are made up for the test.
    calls = [(i, f"Please ring member number +46 8 123 45 {i:02d} today") for i in range(10, 40)]
    odd = [(100, "Please ring member number 08-1234567 today"), (101, "The year 20240517 was fine"), (102, None), (103, ""), (104, "a@b.se, 1.2.3.4 1.2.3.400, 4111 1111 1111 1111 x@y.org"), (104, "a@b.se")]
    odd += [(105, "400 4111 1111 1111 1111 runs on as one number that fails the check")]
    docs = spark.createDataFrame(calls + odd + odd[:1], "doc_id long, text string")
    found = personal_data.find_personal_data(docs.select(content_key(F.col("doc_id"), F.col("text")).alias("doc"), "text")).collect()
    by_doc = {}
    for r in found:
        by_doc.setdefault(r.doc.id, set()).add((r.kind, r.match, r.learned))
    assert by_doc.pop(100) == {("phone", "08-1234567", True)}
    assert by_doc.pop(104) == {("email", "a@b.se", False), ("email", "x@y.org", False), ("ip", "1.2.3.4", False), ("card", "4111 1111 1111 1111", False)}
    assert sorted(by_doc) == list(range(10, 40)) and all(r.end - r.start == len(r.match) for r in found)


def test_patterns_of_any_length_and_place(spark):
    # All numbers and addresses are made up for the test.
    rows = [f"{chr(97 + i)}x {chr(98 + i)}y Tel: +46 8 123 45 {i + 10}" for i in range(8)] + [f"mail:ab{i}@c.se" for i in range(8)]
    rows += [f"{'z' * 70}word{i} Kontonummer: +46 8 765 43 {chr(49 + i)}0" for i in range(8)]
    rows += ["qq Tel: 08-1234567 ok", "mail:abc-1234567", "Kontonummer:08-7654321", "Fax 08-5555555"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc long, text string")
    found = personal_data.find_personal_data(docs).where("learned").collect()
    assert sorted((r.kind, r.match) for r in found) == [("email", "abc-1234567"), ("phone", "08-1234567"), ("phone", "08-7654321")]


def test_secrets_and_what_follows_the_same_words(spark):
    # All tokens and numbers are made up for the test; the private-use character inside a card number must not be skipped.
    rng = random.Random(9)
    tokens = ["".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))) for _ in range(9)]
    rows = [f'so token = "{t}" ok' for t in tokens] + ['the token = "x7-889-qq" too', f"{'f' * 40} {'1' * 40}", "4111\ue0001111\ue0001111\ue0001111"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc long, text string")).collect()
    assert sorted((r.match, r.kind, r.learned) for r in found) == sorted([(t, "secret", False) for t in tokens] + [("x7-889-qq", "secret", True)])
    assert all(rows[r.doc][r.start : r.end] == r.match for r in found)


def test_learned_identifiers_in_groups_of_digits(spark):
    # All numbers are made up for the test.
    numbers = ["08 123 45 67", "(08) 123 45 67", "070-1234 567", "(08)-123.45.67", "4711", "08 (123) 45 67"]
    rows = [f"Please ring +46 8 123 45 {i} today" for i in range(10, 40)] + [f"Please ring {n} today" for n in numbers] + ["Please ring 555 12 2nd floor"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc long, text string")).where("learned").collect()
    assert sorted(r.match for r in found) == sorted([*numbers, "555 12"])
    assert all(rows[r.doc][r.start : r.end] == r.match for r in found)


def test_context_counts(spark):
    # Made-up texts, with words that end where digits begin, digits and marks of other scripts, and nothing to count.
    texts = ["Ring08 RING 08ring", "ring\u0663\u0664x e\u0301t\u00e9 1\u0301", "a a a  a", "--", "", None, "x", "\u00bd ring, 08", "ring ring 08\nring"]
    words = [regex.findall(r"[\p{L}\p{M}]+|\p{N}+", (t or "").lower()) for t in texts]
    runs = (w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1))
    expected = Counter(" ".join(run) for run in runs if run[-1] != "x")
    wanted = spark.createDataFrame([(before,) for before in [*expected, "never seen", "seen"]], "before string")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = {r.before: r.total for r in personal_data.count_contexts(docs, wanted).collect()}
    assert counted == expected


def test_each_form_is_cut_once(spark):
    """Searching a text for a form is most of the work, so no text is cut twice, and those that can't hold a form aren't cut."""
    docs = spark.createDataFrame([(1, "a@b.se")], "doc long, text string")
    plan = personal_data.find_spans(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(regexp_replace(text") == len(personal_data.FORMS)
    assert plan.index("Generate inline") < plan.index("Filter (Contains(text")


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    alphabets = {"xx": "abcde ", "yy": "defgh ", "zz": "åäöгд "}
    rows = [(i, "".join(rng.choices(alphabets[x], k=80)), x) for i, x in enumerate(list(alphabets) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 ?", None), (902, "a", None)], "doc_id long, text string, lang string")
    model = language_id.languages_learned_from(docs)
    found = docs.select("*", language_id.predict_language(model, F.col("text")).alias("p")).collect()
    assert all(r.p.lang == r.lang for r in found if r.doc_id < 900)
    assert [r.p.lang for r in found if r.doc_id in (900, 901)] == ["und", "und"] and all(0 <= r.p.score <= 1 for r in found)
    assert language_id.in_known_languages(docs.where("lang is null")).isEmpty()


def test_grams_of_a_batch_are_those_of_each_text(monkeypatch):
    rng = random.Random(3)
    texts = ["", "a", "Åb", "x1y", *("".join(rng.choices("abcÅ 1𝒳", k=rng.randint(1, 60))) for _ in range(40))]

    def counts(texts):
        return Counter((int(r), int(b)) for rows, buckets in language_id.grams(texts) for r, b in zip(rows, buckets))

    alone = Counter({(i, b): n for i, t in enumerate(texts) for (_, b), n in counts([t]).items()})
    assert alone.total() == sum(max(0, len(t) - n) for t in texts for n in range(3))
    for size in (1, 2, 3, 7, 50):
        monkeypatch.setattr(language_id, "CHUNK", size)
        assert counts(texts) == alone


def test_texts_in_other_languages_go(spark, words):
    rng = random.Random(4)
    other = ["".join(rng.choice("ijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(3, 90))), "en") for i in range(200)]
    rows += [(1000 + i, " ".join(rng.choices(other, k=20)), None) for i in range(20)] + [(2000, None, "en"), (2001, "12 !", "en"), (2002, words[0], None)]
    kept = language_id.in_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in kept} == {*range(200), 2002}


def test_quality_of_unseen_texts(spark, words):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words, k=60)) + "." if i % 2 else "!! ".join(rng.choices(words, k=60)).upper()) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 900, F.col("doc_id") % 2).cast("int").alias("quality"))
    found = quality.score_documents(docs, labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 900) and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_regression():
    assert quality.rising_steps([1, 3, 2, 4], [1, 1, 3, 1]).tolist() == [1, 2.25, 2.25, 4]


def test_stages_take_odd_rows_and_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, "kein Treffer")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()


def test_the_pipeline_leaves_one_table(spark, words, tmp_path):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words, k=40)), "en", f"s{i % 2}", 0) for i in range(60)]
    spark.createDataFrame([*rows, (60, rows[0][1], "en", "s0", 0)], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b", rows[1][1])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {p for p in root.iterdir() if (p / "_SUCCESS").exists()}
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert 1 not in kept and not {0, 60} <= kept and {r.text for r in found} <= {r[1] for r in rows}
    left = {p for p in root.iterdir() if (p / "_SUCCESS").exists()} - before
    assert [p.name.rsplit("-", 1)[0] for p in left] == ["shards"]
