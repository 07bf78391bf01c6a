"""The hierarchical search against scoring every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from staffline.llm import ranked_search


def plain_terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs, items, top=50):
    counted = {i: Counter(plain_terms(text)) for i, text in docs}
    counted = {i: c for i, c in counted.items() if c}
    n, total = len(counted), sum(sum(c.values()) for c in counted.values())
    df = Counter(term for c in counted.values() for term in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(plain_terms(text))
    rows = []
    for item, own in terms.items():
        scores = []
        for doc, c in counted.items():
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def found(frame):
    return sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in frame.collect()), key=str)


def tables(spark, folder):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    return read("documents", "doc_id"), read("benchmark", "item_id")


def test_documents_equal_the_plain_version(spark, sf01):
    assert found(ranked_search.ranked_documents(spark, sf01)) == plain(*tables(spark, sf01))


def test_small_blocks_and_leaves_give_the_same_rows(spark, odd, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 17)
    monkeypatch.setattr(ranked_search, "BOUND_SHARE", 4)
    assert found(ranked_search.ranked_documents(spark, odd)) == plain(*tables(spark, odd))


def test_odd_rows_have_a_defined_result(spark):
    # Made-up rows: NULLs, empty and repeated texts, ties, a long text, an item in two rows and one without matches.
    docs = [(1, None), (2, ""), (3, "Red fox"), (4, "red FOX"), (5, "fox " * 50000), (6, "--"), (7, "blue é whale")]
    items = [(1, "fox"), (1, "whale"), (2, None), (3, "zebra"), (None, "É é red")]
    d = spark.createDataFrame([(i, t, "x") for i, t in docs] + [(None, "red", "x")], "doc_id long, text string, rank string")
    result = found(ranked_search.best_documents(d, spark.createDataFrame(items, "item_id long, text string")))
    expected = [row for row in plain([*docs, (-1, "red")], items) if row[2] != -1]
    assert [row[::2] + row[3:] for row in result] == [row[::2] + row[3:] for row in expected]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert found(ranked_search.best_documents(empty, spark.createDataFrame(items, "item_id long, text string"))) == []
    assert found(ranked_search.best_documents(d, spark.createDataFrame([], "item_id long, text string"))) == []


def test_most_pairs_of_nodes_are_left_out(monkeypatch):
    draw, shares = random.Random(3), []
    weights = np.zeros((64, 512))

    def topic():
        """Six terms of one of 32 topics."""
        first = 16 * draw.randrange(32)
        return [first + i for i in draw.sample(range(16), 6)]

    for row in range(64):
        weights[row, [16 * (row // 2) + i for i in draw.sample(range(16), 6)]] = 5000
    whole = ranked_search.Search.open_pairs

    def counted(search, leaves):
        pairs = whole(search, leaves)
        shares.append(len(pairs[0]) / (len(leaves) * 16))
        return pairs

    monkeypatch.setattr(ranked_search.Search, "open_pairs", counted)
    search = ranked_search.Search(ranked_search.Items(weights, np.zeros(64, np.int64), np.arange(512), 8192, 8192 * 20, 5))
    for start in (0, 4096):
        terms = np.concatenate([topic() for _ in range(4096)])
        search.add(np.arange(start, start + 4096), np.full(4096, 20), np.full(4096, 6), terms, np.ones(len(terms), np.int64))
    assert shares[1] < 0.2
    assert len(search.best[0]) == 64 * 5
