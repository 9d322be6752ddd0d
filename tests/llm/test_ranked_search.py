"""Ranked documents, compared with scoring every document for every item.  Made-up texts where none are read."""

import math
import os
import random
import re
from collections import Counter

import pytest

from clipstream.llm import ranked_search
from clipstream.llm.ranked_search import search


def all_scores(docs, items, top=10):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counted = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counted:
            m = 25 + 75 * c.total() * n_docs // total if total else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-score, d is None, d or 0)] if score > 0 else []
        out += [(item, i, None if none else d, -s) for i, (s, none, d) in enumerate(sorted(scores)[:top], 1)]
    return out


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(params=["large blocks", "small blocks"])
def blocks(request, monkeypatch):
    if request.param == "small blocks":
        monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 7)
        monkeypatch.setattr(ranked_search, "ITEMS", 9)


def test_random_documents(spark, blocks):
    draw = random.Random(1)
    text = lambda: " ".join(draw.choices([f"T{i}" for i in range(40)], [1 / (i + 1) for i in range(40)], k=draw.randrange(30)))
    docs = [(i, text()) for i in range(300)]
    docs += [(300 + i, docs[i % 20][1]) for i in range(60)] + [(None, "T1, é5 t1"), (7, "T1"), (7, "T1"), (999, None), (998, "?!"), (997, "t3 " * 50_000)]
    items = [(i, text()) for i in range(20)] + [(20, "É5 é5 t1"), (21, None), (22, ""), (23, "unknown")]
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items + items[:3], "item_id long, text string")
    assert found(search(*given)) == sorted(all_scores(docs, items), key=str)
    assert search(given[0], given[1].limit(0)).count() == 0 == search(given[0].limit(0), given[1]).count()


def test_all_documents(spark, sf001):
    docs, items = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "benchmark"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert found(search(docs, items)) == sorted(all_scores(rows, [tuple(r) for r in items.select("item_id", "text").collect()]), key=str)
