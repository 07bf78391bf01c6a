"""Name variant jobs against brute-force Python over the same rows."""

from __future__ import annotations

import unicodedata

import duckdb
from pyspark.sql import functions as F

from staffline.operators import names as N
from staffline.plans import names as P


def normal(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def within_one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_clusters(rows):
    """rows: list of (kind, name) -> {(kind, name): cluster} by union-find over all pairs."""
    parent = {r: r for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[0] == b[0] and within_one_edit(normal(a[1]), normal(b[1])):
                parent[find(a)] = find(b)
    groups = {}
    for r in rows:
        groups.setdefault(find(r), []).append(r[1])
    return {r: min(groups[find(r)]) for r in rows}


def test_name_clusters_match_brute_force(spark, sf001):
    got = {(r.kind, r.name): r.cluster for r in P.name_clusters(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT 'department', department FROM '{sf001}/landed_departments.parquet' WHERE department IS NOT NULL "
        f"UNION SELECT DISTINCT 'job', job FROM '{sf001}/landed_jobs.parquet' WHERE job IS NOT NULL"
    ).fetchall()
    assert got == brute_clusters(sorted(rows))


def test_name_clusters_chain_and_kinds(spark):
    # Made-up names: a chain of single edits, a case variant and a same name of another kind.
    depts = spark.createDataFrame([("abc",), ("abd",), ("abde",), ("xyz",), ("ABC ",), (None,)], "name string")
    jobs = spark.createDataFrame([("abc",), ("zzz",)], "name string")
    got = {(r.kind, r.name): r.cluster for r in N.name_clusters({"department": depts, "job": jobs}).collect()}
    assert got == {
        ("department", "abc"): "ABC ",
        ("department", "abd"): "ABC ",
        ("department", "abde"): "ABC ",
        ("department", "ABC "): "ABC ",
        ("department", "xyz"): "xyz",
        ("job", "abc"): "abc",
        ("job", "zzz"): "zzz",
    }


def test_canonical_departments(spark, sf001):
    got = {r.id: (r.canonical_id, r.canonical_name) for r in P.canonical_departments(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT id, department FROM (SELECT id, department, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) rn "
        f"FROM '{sf001}/landed_departments.parquet' WHERE id IS NOT NULL AND department IS NOT NULL) WHERE rn = 1"
    ).fetchall()
    first = dict(rows)
    for i, name in first.items():
        same = [j for j, n in first.items() if normal(n) == normal(name)]
        assert got[i] == (min(same), first[min(same)])
    assert set(got) == set(first)


def test_department_name_variants(spark, sf001):
    got = {r.normal_name: (list(r.names), list(r.ids)) for r in P.department_name_variants(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT id, department FROM '{sf001}/landed_departments.parquet' WHERE id IS NOT NULL AND department IS NOT NULL"
    ).fetchall()
    groups = {}
    for i, n in rows:
        g = groups.setdefault(normal(n), (set(), set()))
        g[0].add(n)
        g[1].add(i)
    want = {k: (sorted(v[0]), sorted(v[1])) for k, v in groups.items() if len(v[0]) > 1 or len(v[1]) > 1}
    assert got == want
    assert "treasury" in got


def test_hires_by_canonical_department_sums_match(spark, sf001):
    from staffline.plans import reports

    canon = P.hires_by_canonical_department(spark, sf001)
    raw = reports.hires_by_department_year(spark, sf001)
    assert canon.agg(F.sum("hired")).first()[0] == raw.agg(F.sum("hired")).first()[0]
