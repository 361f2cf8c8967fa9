"""Ranked search against a version that scores every document, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from mobilake.llm import ranked_search
from mobilake.llm.ranked_search import best_documents, terms


def brute_force(docs, queries, k):
    """(query id, rank, doc_id, score) by scoring all documents for all queries."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for query, text in queries:
        scored = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in Counter(terms(text)).items() if t in c
            )
            scored += [(-score, i)] if score > 0 and i is not None else []
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    made = [" ".join(r.choices(words, common, k=r.choice([1, 5, 40, 300]))) for _ in range(700)]
    odd = ["", None, "  ,.", "É é W1 w1_w2 Wow", "w250 " * 30_000, "w250", made[3], made[3], made[3]]
    return list(enumerate([*made, *odd, *[made[5]] * 60]))


QUERIES = [(1, "w250 w1 W1 w3"), (2, "w299 w7, w7 w7 É"), (3, "nowhere"), (4, None), (5, ""), (6, "w0 " * 50 + "w120 w121")]


@pytest.mark.parametrize(("docs_in_index", "opened"), [(8192, 64), (1024, 3)])
def test_best_documents_match_brute_force(spark, texts, monkeypatch, docs_in_index, opened):
    monkeypatch.setattr(ranked_search, "INDEX_DOCS", docs_in_index)
    monkeypatch.setattr(ranked_search, "OPENED", opened)
    docs = spark.createDataFrame([(t, i, "x", 7) for i, t in texts], "text string, doc_id long, score string, n int").repartition(3)
    queries = spark.createDataFrame([*QUERIES, QUERIES[0]], "item_id int, text string")
    got = best_documents(docs, queries, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(texts, QUERIES, 20)


def test_queries_in_blocks_give_the_same(spark, texts, monkeypatch):
    docs = spark.createDataFrame([*texts, (None, "w250 w1")], "doc_id long, text string")
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 20)
    got = best_documents(docs, spark.createDataFrame(QUERIES, "item_id int, text string"), k=3)
    assert sorted(map(tuple, got.collect())) == brute_force([*texts, (None, "w250 w1")], QUERIES, 3)


def test_nothing_to_search_or_to_ask(spark, texts):
    docs, queries = spark.createDataFrame(texts[:5], "doc_id long, text string"), spark.createDataFrame(QUERIES, "item_id int, text string")
    for d, q in ((docs.limit(0), queries), (docs, queries.limit(0)), (docs.filter("doc_id < 0"), queries)):
        got = best_documents(d, q)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert got.count() == 0
