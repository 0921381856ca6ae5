"""Ranked search against scores of all documents, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents, prose
from tourwise.llm import lexical_search

ITEMS = "item_id string, text string, query long, doc_id long, rank string"
SMALL_LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))


def ranking(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    held = [(k, Counter(terms(t))) for k, t in enumerate(texts) if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    rows = []
    for item_id, text, *_ in set(items):
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in set(terms(text))}
        scored = []
        for doc_id, c in held:
            m = 10 + 90 * c.total() * n // total
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), doc_id))
        rows += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scored if x[0])[:10], 1)]
    return rows


def test_search_finds_the_best_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_A_TIME", 3)
    r = random.Random(2)
    texts = [*ODD_TEXTS, *(prose(r.choice([3, 20, 90, 900]), seed) for seed in range(150)), *[prose(40, 7)] * 15]
    texts += [prose(8, 900 + k) + " " + "rare " * k for k in range(12)]
    items = [(f"i{k}", t, 1, 1, "") for k, t in enumerate([None, "", "?!", "RARE words", "É é ß", prose(30, 7), prose(25, 99, 600), "nothing-like-it", "a A a"])]
    items += [items[3], (None, "rare", 1, 1, ""), ("i3", "long a", 1, 1, "")]
    got = [tuple(row) for row in lexical_search.search(documents(spark, texts), spark.createDataFrame(items, ITEMS)).where("item_id is not null").collect()]
    assert sorted(got) == sorted(row for row in ranking(texts, items) if row[0] is not None)


def test_empty_tables(spark):
    items = spark.createDataFrame([("i", "word", 1, 1, "")], ITEMS)
    assert lexical_search.search(documents(spark, []), items).count() == 0
    assert lexical_search.search(documents(spark, ["word"]), items.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    counts = Counter({b"a": 1, b"b": 9, b"c": 40})
    batch = lexical_search.pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [b" ".join(counts.elements()), b"a d"]})
    (block,) = [row for b in lexical_search._signatures(iter([batch])) for row in b.to_pylist()]
    np = lexical_search.np
    queries = lexical_search.Queries([b"a", b"b", b"c"], np.array([300, 200, 100]), {7: np.arange(3)}, 2, 52)
    doc_id, bounds = lexical_search._bounds(queries, block)
    norm = lexical_search._norm(counts.total(), 2, 52)
    exact = sum(w * lexical_search._saturated(n, norm) for w, n in zip((300, 200, 100), counts.values()))
    assert exact <= bounds[7][list(doc_id).index(1)] < 600 * 10**6
