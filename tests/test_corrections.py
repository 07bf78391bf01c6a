"""Withdrawn loads, merged names, row origins and the recovery drill, each against a plain version."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from staffline.operators import reports
from staffline.plans import corrections, inserts, loading, snapshots
from staffline.sources import avro, landed
from tests.brute import NAME_OF
from tests.test_files_recovery import bulk_state, texts

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def table_texts(targets):
    return texts(loading.table_rows({t: targets.read(t) for t in loading.TABLES}).collect())


@FOLDERS
def test_withdrawn_files_can_load_again(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, _, loaded, rows = bulk_state(data_dir)
    dates = sorted({part for files in loaded.values() for f in files for part in f.split("/") if part[:2] == "20" and len(part) == 10})
    for number, since in enumerate({dates[0], dates[len(dates) // 2], "2021-01-01"}):
        late = {t: [f for f in files if any(part >= since for part in f.split("/") if part in dates)] for t, files in loaded.items()}
        left = [r for f in loaded["hired_employees"] if f not in late["hired_employees"] for r in rows.get(("hired_employees", f), [])]
        used = {"departments": {r[3] for r in left}, "jobs": {r[4] for r in left}, "hired_employees": set()}
        expected = {}
        for t, files in late.items():
            for f in files:
                ids = {r[0] for r in rows.get((t, f), [])}
                expected[(t, f)] = ("refused", 0) if ids & used[t] else ("withdrawn", len(ids))
        targets = loading.bulk_targets(spark, data_dir, f"{scratch}/{number}")
        before = table_texts(targets)
        report = corrections.withdraw(targets, since).collect()
        assert {(r.table_name, r.file): (r.status, r.rows_removed) for r in report} == expected and len(report) == len(expected)
        assert snapshots.orphans(targets).isEmpty()
        assert len(table_texts(targets)) == len(before) - sum(n for _, n in expected.values())
        loading.load_all(loading.landed_lines(spark, data_dir), targets, quarantine=False)
        assert table_texts(targets) == before


def test_parent_files_in_use_stay(spark, scratch):
    """Made-up files: the second jobs file is needed by an early hire, the second departments file by none."""
    files = {
        "departments": [("d/2024-01-01/a", 1, "Sales"), ("d/2024-02-01/b", 2, "Legal")],
        "jobs": [("j/2024-02-01/a", 1, "Clerk")],
        "hired_employees": [("h/2024-01-01/a", 1, "Ana"), ("h/2024-02-01/b", 2, "Bo")],
    }

    def lines(table):
        hire = table == "hired_employees"
        rows = [(f, 1, i, n, *(("2024-01-01T00:00:00Z", i, 1) if hire else ())) for f, i, n in files[table]]
        extra = ", datetime string, department_id int, job_id int" if hire else ""
        return spark.createDataFrame(rows, f"source_file string, line_no int, id int, {NAME_OF[table]} string{extra}")

    targets = loading.Targets(spark, scratch)
    loading.load_all(lines, targets)
    report = {(r.table_name, r.file): (r.status, r.rows_removed) for r in corrections.withdraw(targets, "2024-02-01").collect()}
    assert report == {
        ("departments", "d/2024-02-01/b"): ("withdrawn", 1), ("jobs", "j/2024-02-01/a"): ("refused", 0),
        ("hired_employees", "h/2024-02-01/b"): ("withdrawn", 1),
    }
    assert [r.id for r in targets.read("hired_employees").collect()] == [1]
    assert corrections.withdraw(targets, "2025-01-01").isEmpty()


@FOLDERS
def test_merged_names(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    targets = loading.bulk_targets(spark, data_dir, scratch + "/plain")
    kept, expected = {}, []
    for t in ("departments", "jobs"):
        smallest = {}
        for i, name in sorted(targets.read(t).collect()):
            normal = " ".join(unicodedata.normalize("NFC", name).split()).lower()
            if normal not in smallest:
                expected.append((t, i, name, None, None, None))
            kept[t, i] = smallest.setdefault(normal, i)
    hires = targets.read("hired_employees").collect()
    expected += [("hired_employees", h.id, h.name, h.datetime, kept.get(("departments", h.department_id)), kept.get(("jobs", h.job_id))) for h in hires]
    result = corrections.merge_duplicate_names(spark, data_dir, scratch + "/merged")
    assert texts(result.collect()) == texts(expected)
    merged = loading.Targets(spark, scratch + "/merged")
    state = merged.state()
    corrections.merge_names(merged)
    assert merged.state() == state


@FOLDERS
def test_every_row_has_one_origin(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    origins = corrections.trace_rows(spark, data_dir, scratch).collect()
    targets = loading.Targets(spark, scratch)
    rows = {(t, r[0]): r for t in loading.TABLES for r in targets.read(t).collect()}
    assert Counter((o.table_name, o.id) for o in origins) == Counter(rows.keys())
    assert len({(o.table_name, *o[2:]) for o in origins}) == len(origins)
    lines = {
        (t, r.source_file, r.line_no): (r.id, r[NAME_OF[t]]) for t in loading.TABLES for r in landed.read_table(spark, data_dir, loading.LANDED_OF[t]).collect()
    }
    items = {}
    for r in landed.insert_requests(spark, data_dir).collect():
        for t in loading.TABLES:
            items |= {(t, r.request_id, pos): item[NAME_OF[t]] for pos, item in enumerate(r[t] or [], 1)}
    accepted = {r.request_id: r for r in targets.read("outcomes").filter("outcome = 'accepted'").collect()}
    for o in origins:
        row = rows[o.table_name, o.id]
        if o.request_id is None:
            assert lines[o.table_name, o.source_file, o.line_no] == row[:2]
        else:
            assert o.source_file is None and o.line_no is None and o.request_id in accepted
            assert items[o.table_name, o.request_id, o.pos] == row[1]
    hires = Counter(o.request_id for o in origins if o.table_name == "hired_employees" and o.request_id is not None)
    assert hires == Counter({i: r.added_hires for i, r in accepted.items() if r.added_hires})


def test_report_after_recovery_equals_the_one_before(spark, sf001, scratch):
    plain = loading.bulk_targets(spark, sf001, scratch + "/plain")
    inserts.apply_to_targets(spark, landed.insert_requests(spark, sf001), plain)
    tables = [plain.read(t) for t in ("hired_employees", "departments", "jobs")]
    expected = reports.hires_by_quarter(*tables, 2021).collect()
    assert snapshots.report_after_recovery(spark, sf001, root=scratch + "/drill").collect() == expected and expected

    label = "20240101_000000"
    for t in ("departments", "hired_employees"):
        avro.write_snapshot(plain.read(t), scratch + "/backup", t, label)
    before = plain.state()
    with pytest.raises(avro.SnapshotMissing):
        snapshots.restore_all(plain, scratch + "/backup", label)
    doubled = plain.read("jobs").unionByName(plain.read("jobs"))
    avro.write_snapshot(doubled, scratch + "/backup", "jobs", label)
    with pytest.raises(snapshots.BadSnapshot):
        snapshots.restore_all(plain, scratch + "/backup", label)
    assert plain.state() == before
