"""Ranked search against scores worked out from their definition, pair by pair."""

from __future__ import annotations

import math
import re
from collections import Counter

from lendflow.llm.ranked_search import rank_documents
from tests.llm.rows import documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def brute_force(docs: list, items: list, limit: int = 20) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        out += [(item, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1)]
    return out


def same(spark, docs: list, items: list, limit: int = 20) -> None:
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = [tuple(x) for x in rank_documents(table, asked, limit).select("item_id", "rank", "doc_id", "score").collect()]
    assert sorted(got, key=str) == sorted(brute_force(docs, items, limit), key=str)


def test_odd_rows_and_ties(spark):
    items = [(1, "Amber brook! amber"), (2, None), (3, "ÜNÏ cödé 7"), (4, "nowhere-found"), (5, ""), (None, "for one"), (6, prose(2, 70)), (6, "cedar")]
    same(spark, documents(), items)
    same(spark, [], items)
    same(spark, documents(), [])


def test_many_documents_and_more_queries_than_a_block(spark):
    """Bounds drop most pairs here; copies tie."""
    docs = [(i, prose(i % 900, 5 + i % 83)) for i in range(1500)] + [(5000 + i, prose(i, 3000)) for i in range(3)]
    items = [(i, prose(i * 7, 4 + i % 12)) for i in range(300)]
    same(spark, docs, items, limit=7)


def test_sample_tables(spark, data_root):
    read = lambda name: [tuple(x) for x in spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").select(*{"documents": ("doc_id", "text"), "benchmark": ("item_id", "text")}[name]).collect()]
    same(spark, read("documents"), read("benchmark"))
