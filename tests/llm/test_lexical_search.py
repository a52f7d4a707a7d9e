"""Ranked word search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sitelens.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _ranked(docs, items, k):
    """Every document scored for every item."""
    counted = [(i, Counter(WORD.findall((text or "").translate(LOWER)))) for i, text in docs if i is not None]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, holders = sum(n for *_, n in counted), Counter(w for _, c, _ in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 10 + 90 * n * len(counted) // total
            weights = {w: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[w] + 1))) for w in set(WORD.findall((text or "").translate(LOWER)))}
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(found)


def test_equals_scoring_all_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 700)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    monkeypatch.setattr(lexical_search, "_FEW_ENTRIES", 8)
    rng = random.Random(1)
    words = ["été", "Zoo", "zoo9", "中文", "a", *(f"w{i}" for i in range(60))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(len(words), 0, -1), k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(200)] + [(7, docs[7][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, text(20_000)), (None, text(9))]
    items = [(i, text(rng.randint(1, 30))) for i in range(8)] + [(10, docs[0][1]), (11, "unknown"), (12, None), (13, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in [*items, items[0], (None, "zoo")]], "item_id long, text string, word string")
    for k in (1, 10):
        got = lexical_search.rank(documents(docs), table, k).collect()
        assert sorted(map(tuple, got)) == _ranked(docs, items, k)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank(documents([(1, "a")]).limit(0), items).count() == 0
    assert lexical_search.rank(documents([(1, "a")]), items.limit(0)).count() == 0
