"""Fingerprints and their components against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

from xxhash import xxh64_intdigest

from staffline.llm import covering

# Made-up texts: none, blanks, fewer words than a shingle, upper case, repeats and a long one.
ODD = [None, "", " \n", "One", "one TWO", "ONE two", "a b c d", "é É b c", "x y " * 50000, "a b c d", "a b\x0bc\xa0d e"]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(numbers, radius=3):
    """The smallest member that links lead to, for every number."""
    distinct = sorted(set(numbers))
    parent = {x: x for x in distinct}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(distinct, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in distinct}


def expected(rows):
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    components = plain_components([fp for _, fp in prints])
    smallest = {}
    for i, fp in prints:
        smallest[components[fp]] = min(i, smallest.get(components[fp], i))
    return {i: (f"{fp:016x}", smallest[components[fp]]) for i, fp in prints}


def result(spark, folder):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in covering.similar_fingerprints(spark, folder).collect()}


def test_documents_equal_the_plain_version(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    assert result(spark, sf01) == expected(rows)


def test_odd_texts_equal_the_plain_version(spark, tmp_path):
    rows = list(enumerate(ODD, 5))
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string").write.parquet(f"{tmp_path}/documents.parquet")
    assert result(spark, str(tmp_path)) == expected(rows)


def test_no_few_bits_escape_every_mask():
    masks = covering.covering_masks()
    for places in combinations(range(64), 3):
        bits = sum(1 << place for place in places)
        assert any(not mask & bits for mask in masks)


def test_large_groups_are_linked_like_small_ones(spark, monkeypatch):
    draw = random.Random(7)
    # Made-up fingerprints: a dense group around each of a few centres, and single ones.
    numbers = {draw.getrandbits(64) for _ in range(50)}
    for _ in range(4):
        centre = draw.getrandbits(64)
        numbers |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(150)}
    nodes = spark.createDataFrame([(covering.signed(x),) for x in numbers], "fp long")
    components = plain_components(numbers)
    wanted = {frozenset(x for x in numbers if components[x] == c) for c in set(components.values())}
    for few in (1, 8, 1000):
        monkeypatch.setattr(covering, "FEW", few)
        labels = {r.node % 2**64: r.label for r in covering.linked_classes(nodes).collect()}
        groups = {}
        for x in numbers:
            groups.setdefault(labels.get(x, x), set()).add(x)
        assert {frozenset(g) for g in groups.values()} == wanted


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert result(spark, str(tmp_path)) == {}
