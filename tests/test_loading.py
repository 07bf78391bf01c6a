"""Historical loads against a plain file-by-file sequential load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staffline.operators import loads
from staffline.plans import loading as L
from tests.brute import cleaned_rows, sequential_load
from tests.oracle import duckdb_rows


def _bulk_expected(data_dir):
    rows = cleaned_rows(data_dir)
    entries = []
    seq = 0
    for t in ("departments", "jobs", "hired_employees"):
        _, files = duckdb_rows(data_dir, f"SELECT DISTINCT source_file FROM {L.LANDED_OF[t]} ORDER BY 1")
        for (f,) in files:
            seq += 1
            entries.append((seq, t, f, True))
    status, tables = sequential_load(entries, rows)
    return {e[2]: status[e[0]] for e in entries}, tables


def test_bulk_load_all_matches_sequential(spark, sf01, scratch):
    got = L.bulk_load_all(spark, sf01, scratch)
    rows = {r.file: r for r in got.collect()}
    want, tables = _bulk_expected(sf01)
    assert {f: r.status == "loaded" for f, r in rows.items()} == want
    assert any(not ok for ok in want.values()) and any(want.values())
    targets = L.Targets(spark, scratch)
    for t in ("departments", "jobs", "hired_employees"):
        assert targets.read(t).count() == len(tables[t])
    hires = sorted(targets.read("hired_employees").select("id").rdd.map(lambda r: r.id).collect())
    assert hires == sorted(r[0] for r in tables["hired_employees"])
    for t in ("departments", "jobs", "hired_employees"):
        lines = dict(duckdb_rows(sf01, f"SELECT source_file, count(*) FROM {L.LANDED_OF[t]} GROUP BY 1")[1])
        assert {f: r.rows_read for f, r in rows.items() if r.table_name == t} == lines
        kept = {f: len(cleaned) for (table, f), cleaned in cleaned_rows(sf01).items() if table == t}
        assert {f: r.rows_loaded for f, r in rows.items() if r.table_name == t} == {f: kept.get(f, 0) * want[f] for f in lines}
        quarantined = {r.source_file: r["count"] for r in targets.read(L.quarantine_of(t)).groupBy("source_file").count().collect()}
        assert quarantined == {f: n for f, n in lines.items() if not want[f]}


def _manifest_expected(data_dir):
    rows = cleaned_rows(data_dir)
    _, req = duckdb_rows(
        data_dir,
        "SELECT manifest_id, ord, table_name, input_path, schema_path, process_date FROM load_requests ORDER BY 1, 2",
    )
    good_desc = {
        "departments": "schemas/department_schema.json",
        "jobs": "schemas/jobs_schema.json",
        "hired_employees": "schemas/employees_schema.json",
    }
    entries = []
    for seq, (m, o, t, f, s, p) in enumerate(req, start=1):
        ok = t in good_desc and s == good_desc[t] and p is not None and (t, f) in {k for k in rows} | set()
        if ok is False and t in good_desc and s == good_desc[t] and p is not None:
            _, exists = duckdb_rows(data_dir, f"SELECT count(*) FROM {L.LANDED_OF[t]} WHERE source_file = '{f}'")
            ok = exists[0][0] > 0
        entries.append((seq, t, f, ok))
    status, tables = sequential_load(entries, rows)
    return {(r[0], r[1]): status[i] for i, r in enumerate(req, start=1)}, tables


def test_load_historical_many_matches_sequential(spark, sf01, scratch):
    got = {(r.manifest_id, r.ord): r for r in L.load_historical_many(spark, sf01, scratch).collect()}
    want, tables = _manifest_expected(sf01)
    assert {k: r.status == "success" for k, r in got.items()} == want
    for r in got.values():
        assert (r.message is None) == (r.status == "success")
    targets = L.Targets(spark, scratch)
    for t in ("departments", "jobs", "hired_employees"):
        assert targets.read(t).count() == len(tables[t])


def test_resume_equals_uninterrupted(spark, sf01, scratch):
    plain = L.load_historical_many(spark, sf01, scratch + "/plain")
    resumed = L.resume_historical_load(spark, sf01, scratch + "/resumed")
    assert sorted(plain.collect()) == sorted(resumed.collect())
    a, b = L.Targets(spark, scratch + "/plain"), L.Targets(spark, scratch + "/resumed")
    for t in ("departments", "jobs", "hired_employees"):
        assert sorted(a.read(t).collect()) == sorted(b.read(t).collect())


def test_ledger_of_a_stopped_and_restarted_run(spark, sf01, scratch):
    rows = L.load_run_ledger(spark, sf01, scratch).orderBy("manifest_id", "ord").collect()
    requested = duckdb_rows(sf01, "SELECT manifest_id, ord, table_name, input_path FROM load_requests ORDER BY 1, 2")[1]
    assert [(r.manifest_id, r.ord, r.table_name, r.input_path) for r in rows] == [tuple(r) for r in requested]
    middle = (len(rows) + 1) // 2
    assert [(r.run, r.attempts) for r in rows] == [(1 + (i >= middle), 1 + (i == middle)) for i in range(1, len(rows) + 1)]
    assert all((r.message is None) == (r.status == "success") and (r.rows_loaded == 0 or r.status == "success") for r in rows)
    assert [r.finished_at for r in rows] == sorted(r.finished_at for r in rows)
    hires = L.Targets(spark, scratch).read("hired_employees")
    assert sum(r.rows_loaded for r in rows if r.table_name == "hired_employees") == hires.count() == hires.select("id").distinct().count() > 0


def test_a_stop_before_the_record_changes_nothing(spark, sf001, scratch, monkeypatch):
    lines, targets = L.landed_lines(spark, sf001), L.Targets(spark, scratch)
    publish = L.Targets.publish

    def stopped(self, staged, replace=(), **facts):
        if staged:
            raise L.Interrupted("stopped after all writes")
        publish(self, staged, replace, **facts)

    monkeypatch.setattr(L.Targets, "publish", stopped)
    with pytest.raises(L.Interrupted):
        L.load_all(lines, targets)
    assert [targets.read(t).count() for t in (*L.TABLES, "ledger")] == [0, 0, 0, 0]
    monkeypatch.setattr(L.Targets, "publish", publish)
    L.load_all(lines, targets)
    plain = L.bulk_targets(spark, sf001, scratch + "/plain")
    for t in L.TABLES:
        assert sorted(targets.read(t).collect()) == sorted(plain.read(t).collect())
        assert targets.last_id(t) == plain.read(t).agg(F.max("id")).first()[0]
    assert {r.attempts for r in targets.finished().collect()} == {2}


def test_a_file_without_kept_lines_loads_once(spark, scratch):
    # Made-up file: cleaning drops its only line.
    line = spark.createDataFrame([(1, None, "a.csv", 1)], "id int, department string, source_file string, line_no int")
    entries = spark.createDataFrame([(n, "departments", "a.csv", True, None) for n in (1, 2)], L.ENTRIES)
    L.run_entries(lambda t: line, entries.limit(1), L.Targets(spark, scratch), tables=["departments"])
    ledger = L.run_entries(lambda t: line, entries, L.Targets(spark, scratch), tables=["departments"])
    assert {r.seq: r.status for r in ledger.collect()} == {1: "loaded", 2: "refused"}
    both = L.run_entries(lambda t: line, entries, L.Targets(spark, scratch + "/new"), tables=["departments"])
    assert {r.seq: r.status for r in both.collect()} == {1: "loaded", 2: "refused"}


def test_incremental_load_then_nothing(spark, sf01, scratch):
    first = L.incremental_load(spark, sf01, "2021-12-31", scratch)
    n = first.count()
    assert n > 0
    assert first.agg(F.min("id")).first()[0] is not None
    again = L.incremental_load(spark, sf01, "2021-12-31", scratch)
    assert again.count() == 0


def test_load_historical_matches_sequential(spark, sf01, scratch):
    got = sorted(r.id for r in L.load_historical(spark, sf01, root=scratch + "/a").collect())
    rows = cleaned_rows(sf01)
    entries, seq = [], 0
    for t in ("departments", "jobs"):
        _, files = duckdb_rows(sf01, f"SELECT DISTINCT source_file FROM {L.LANDED_OF[t]} ORDER BY 1")
        for (f,) in files:
            seq += 1
            entries.append((seq, t, f, True))
    first = duckdb_rows(sf01, "SELECT min(source_file) FROM landed_hires")[1][0][0]
    entries.append((seq + 1, "hired_employees", first, True))
    status, tables = sequential_load(entries, rows)
    assert got == sorted(r[0] for r in tables["hired_employees"])


def test_incremental_load_matches_sequential(spark, sf01, scratch):
    import datetime as dt

    watermark = dt.date(2021, 12, 31)
    got = sorted(r.id for r in L.incremental_load(spark, sf01, watermark.isoformat(), scratch).collect())
    rows = cleaned_rows(sf01)
    entries, seq = [], 0
    for t in ("departments", "jobs", "hired_employees"):
        _, files = duckdb_rows(sf01, f"SELECT DISTINCT source_file FROM {L.LANDED_OF[t]} ORDER BY 1")
        for (f,) in files:
            seq += 1
            entries.append((seq, t, f, True))
    status, _ = sequential_load(entries, rows)
    want = []
    for s, t, f, _ in entries:
        if t == "hired_employees" and status[s] and dt.date.fromisoformat(f.split("/")[2]) > watermark:
            want.extend(r[0] for r in rows[(t, f)])
    assert got == sorted(want)


def test_bulk_and_manifest_loads_on_odd_tables(spark, odd, scratch):
    test_bulk_load_all_matches_sequential(spark, odd, scratch + "/bulk")
    test_load_historical_many_matches_sequential(spark, odd, scratch + "/many")


def test_decisions_keep_neighbouring_ids_together(spark):
    # Made-up entries: 2 repeats an id of 1, 3 interleaves with 1 without sharing any, 4 has an id twice, 5 one loaded before.
    ids = {1: [*range(-640, 6400, 2), 2**63 - 1, -(2**63)], 2: [2**63 - 1], 3: [*range(1, 6400, 2)], 4: [7001, 7002, 7001], 5: [8000, 8001]}
    rows = spark.createDataFrame(
        [(seq, "departments", i, "x", None, None) for seq, held in ids.items() for i in held],
        "seq bigint, table_name string, id bigint, name string, department_id bigint, job_id bigint",
    )
    entries = spark.createDataFrame([(n, "departments", f"f{n}", True, None) for n in ids], "seq bigint, table_name string, file string, ok boolean, message string")
    before = {"departments": spark.createDataFrame([(8001,), (8064,)], "id bigint")}
    got = {r.seq: r.status for r in loads.resolve(entries, rows, before).collect()}
    assert got == {1: "loaded", 2: "refused", 3: "loaded", 4: "refused", 5: "refused"}
    assert loads.key_sets(rows.filter("seq = 3")).count() == 100


def test_a_stopped_run_decides_no_entry_after_the_stop(spark, sf001, monkeypatch):
    last, resolve = [], loads.resolve

    def noted(entries, *others):
        last.append(entries.agg(F.max("seq")).first()[0])
        return resolve(entries, *others)

    monkeypatch.setattr(loads, "resolve", noted)
    with pytest.raises(L.Interrupted):
        L.load_historical_many(spark, sf001, stop_inside=2)
    assert last == [2]


def test_lines_of_files_without_an_entry_are_not_parsed(spark, sf001):
    lines = L.landed_lines(spark, sf001)
    file = lines("hired_employees").agg(F.min("source_file")).first()[0]
    entries = spark.createDataFrame([(1, "hired_employees", file, True, None)], L.ENTRIES)
    plan = L._entry_rows(lines, entries, ["hired_employees"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("try_cast" if "try_cast" in plan else "unix_micros") < plan.index("Join")  # the join is below the parser


def test_decisions_count_the_rows_of_each_entry(spark):
    # Made-up entries: repeated and missing ids count too, and cleaning left no row of the last one.
    ids = {1: [1, 2, 64, 65], 2: [70, 70, None, None], 3: []}
    rows = [(seq, "hired_employees", i, "x", None, 2) for seq, held in ids.items() for i in held]
    rows = spark.createDataFrame(rows, "seq bigint, table_name string, id bigint, name string, department_id bigint, job_id bigint")
    entries = spark.createDataFrame([(n, "hired_employees", f"f{n}", True, None) for n in ids], L.ENTRIES)
    known = {"jobs": spark.createDataFrame([(2,)], "id bigint")}
    assert {r.seq: (r.status, r.rows) for r in loads.resolve(entries, rows, known).collect()} == {1: ("loaded", 4), 2: ("refused", 4), 3: ("loaded", 0)}
