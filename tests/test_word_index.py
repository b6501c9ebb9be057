"""The stored word index: it finds what a scan of all texts finds, and grows by new documents only."""

import pytest

from sitecorpus.operators import word_index as W
from sitecorpus.operators.quality import fulltext_search

TEXTS = [
    ("a", "Utdelning", "kvartalet gav utdelning, Utdelning!"),
    ("b", None, "kvartalet och året"),
    ("c", "Året", None),
    ("d", None, None),
    ("e", "utdelning", "i kvartalet"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(TEXTS, "document_id string, title string, text_plain string")


@pytest.fixture(scope="module")
def index(spark, documents, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('index')}/words"
    W.create_index(spark, path)
    W.add_documents(path, documents.where("document_id < 'c'"))
    # The old documents' texts are gone; they must not be needed again.
    W.add_documents(path, documents.selectExpr("document_id", "if(document_id < 'c', 'other words', title) as title", "text_plain"))
    W.add_documents(path, documents.unionAll(documents))
    return path


@pytest.mark.parametrize("query", ["utdelning KVARTALET", "året", "finns inte", "", "utdelning finns inte"])
def test_finds_what_a_full_scan_finds(spark, documents, index, query):
    scanned = fulltext_search(documents, query).collect()
    assert sorted(W.documents_with_all(spark, index, query).collect()) == sorted(scanned)


def test_search_reads_only_its_tokens(spark, index):
    plan = W.documents_with_all(spark, index, "utdelning")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(token), EqualTo(token,utdelning)]" in plan or "In(token, [utdelning])" in plan


def test_ranking_is_the_same_after_merging(spark, index, tmp_path):
    searches = spark.createDataFrame([("utdelning kvartalet",), ("Kvartalet UTDELNING utdelning",), ("!",), (None,)], "search string")
    ranked = sorted(W.ranked_search(index, searches).collect())
    assert [(r.rank, r.document_id) for r in ranked if r.search == "utdelning kvartalet"] == [(1, "a"), (2, "e"), (3, "b")]
    assert [r[1:] for r in ranked[:3]] == [r[1:] for r in ranked[3:]]
    W.merge_segments(spark, index, f"{tmp_path}/merged")
    assert sorted(W.ranked_search(f"{tmp_path}/merged", searches).collect()) == ranked
    assert W.postings(spark, f"{tmp_path}/merged").count() == W.postings(spark, index).count()


def test_many_tokens_are_joined_instead_of_looked_up(spark, index, monkeypatch):
    searches = spark.createDataFrame([("utdelning kvartalet",)], "search string")
    looked_up = W.ranked_search(index, searches).collect()
    monkeypatch.setattr(W, "LOOKUP_TOKENS", 1)
    assert W.ranked_search(index, searches).collect() == looked_up


def test_an_addition_that_failed_is_ignored(spark, documents, tmp_path):
    path = f"{tmp_path}/words"
    W.create_index(spark, path)
    documents.select("document_id").write.parquet(f"{path}/unfinished/documents")
    W.add_documents(path, documents)
    assert {r.document_id for r in W.documents_with_all(spark, path, "kvartalet").collect()} == {"a", "b", "e"}
