"""CSV files by path, salvage of refused files and recovery, each against a plain version."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staffline.operators.cleaning import with_instant
from staffline.plans import inserts, landing, loading, snapshots
from staffline.sources import landed
from tests.brute import cleaned_rows, sequential_load
from tests.oracle import duckdb_rows

KINDS = {
    "departments": [("id", "integer"), ("department", "string")],
    "jobs": [("id", "integer"), ("job", "string")],
    "hired_employees": [("id", "integer"), ("name", "string"), ("datetime", "timestamp"), ("department_id", "integer"), ("job_id", "integer")],
}

# Made-up files: quotes, commas, blanks, empty against quoted empty text, a repeated line and odd characters in a path.
FILES = {
    "departments": {"d 1%20é/2024-01-01/a.csv": '1,"Sales, ""North"""\n2,\n3,""\n4, padded \n4, padded \nx,NULL\n'},
    "jobs": {"jobs/2024-01-01/j.csv": "1,Analyst\n", "jobs/2024-01-02/j.csv": "1,Again\n"},
    "hired_employees": {"h/2024-02-03/h.csv": '7,Ana Diaz,2024-01-05T10:00:00+02:00,1,1\n8,Bo\\Lee,nope,,\n9,Cy,2024-01-06 10:00:00,,1\n'},
}


def written(folder, files=FILES, kinds=KINDS):
    """The files below ``folder``, as paths by table, and the descriptor paths."""
    paths = {table: [f"{folder}/{name}" for name in own] for table, own in files.items()}
    for table, own in files.items():
        for name, text in own.items():
            Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
            Path(folder, name).write_text(text, encoding="utf-8")
    for table, fields in kinds.items():
        document = {"fields": [{"name": n, "type": k, "nullable": True, "description": ""} for n, k in fields]}
        Path(folder, f"{table}.json").write_text(json.dumps(document), encoding="utf-8")
    return paths, {table: f"{folder}/{table}.json" for table in KINDS}


def texts(rows):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in rows), key=str)


def test_csv_files_land_unchanged(spark, scratch):
    files, descriptors = written(scratch + "/in")
    for _ in range(2):  # landing again replaces every dataset
        rows = landing.land_csv_files(spark, files, descriptors, scratch + "/out")
        assert texts(rows.filter("table_name != 'jobs'").collect()) == texts([
            ("departments", 1, 'Sales, "North"', None, None, None, "2024-01-01"),
            ("departments", 2, None, None, None, None, "2024-01-01"),
            ("departments", 3, "", None, None, None, "2024-01-01"),
            ("departments", 4, " padded ", None, None, None, "2024-01-01"),
            ("departments", 4, " padded ", None, None, None, "2024-01-01"),
            ("departments", None, "NULL", None, None, None, "2024-01-01"),
            ("hired_employees", 7, "Ana Diaz", "2024-01-05 08:00:00", 1, 1, "2024-02-03"),
            ("hired_employees", 8, "Bo\\Lee", None, None, None, "2024-02-03"),
            ("hired_employees", 9, "Cy", "2024-01-06 10:00:00", None, 1, "2024-02-03"),
        ])
        assert rows.filter("table_name = 'jobs'").count() == 2


def test_missing_files_and_descriptors_are_refused(spark, scratch):
    files, descriptors = written(scratch)
    Path(scratch, "broken.json").write_text('{"fields": [{"name": "id", "type": "double"', encoding="utf-8")
    with pytest.warns(UserWarning, match="jobs lands nothing"):
        rows = landing.land_csv_files(spark, files, descriptors | {"jobs": scratch + "/broken.json"}, scratch + "/out")
    assert {r.table_name for r in rows.select("table_name").distinct().collect()} == {"departments", "hired_employees"}
    for paths, problem in (([scratch + "/none/2024-01-01/x.csv"], "file not found"), ([scratch + "/jobs.json"], "no date folder")):
        with pytest.raises(landing.LandingError, match=problem):
            landing.land_files(spark, paths, descriptors["jobs"], scratch + "/never")
    assert not Path(scratch, "never").exists()


def test_csv_files_load_by_the_rules_of_landed_files(spark, scratch):
    good = {"departments": {"d/a.csv": '1,"Sales, North"\n2,\n'}, "jobs": FILES["jobs"], "hired_employees": FILES["hired_employees"]}
    files, descriptors = written(scratch, good)
    files["jobs"].append(scratch + "/jobs/2024-01-03/missing.csv")
    rows = loading.load_csv_files(spark, files, descriptors, scratch + "/out")
    assert texts(rows.collect()) == texts([
        ("departments", 1, "Sales, North", None, None, None), ("jobs", 1, "Analyst", None, None, None),
        ("hired_employees", 7, "Ana Diaz", "2024-01-05 08:00:00", 1, 1), ("hired_employees", 9, "Cy", "2024-01-06 10:00:00", None, 1),
    ])
    targets = loading.Targets(spark, scratch + "/out")
    status = {r.file.removeprefix(scratch): r.status for r in targets.finished().collect()}
    assert status["/jobs/2024-01-02/j.csv"] == status["/jobs/2024-01-03/missing.csv"] == "refused"
    assert [r.name for r in targets.read("quarantine_jobs").collect()] == ["Again"]
    # Without a usable descriptor for jobs, no hire finds its job.
    rows = loading.load_csv_files(spark, files, descriptors | {"jobs": scratch + "/none.json"}, scratch + "/no-jobs")
    assert {r.table_name for r in rows.collect()} == {"departments"}


def bulk_state(data_dir):
    """Per table its refused files, its rows and its loaded files, by a plain sequential load."""
    rows, entries = cleaned_rows(data_dir), []
    for t in loading.TABLES:
        for (f,) in duckdb_rows(data_dir, f"SELECT DISTINCT source_file FROM {loading.LANDED_OF[t]} ORDER BY 1")[1]:
            entries.append((len(entries) + 1, t, f, True))
    status, tables = sequential_load(entries, rows)
    return {t: [f for s, table, f, _ in entries if table == t and not status[s]] for t in loading.TABLES}, tables, {
        t: [f for s, table, f, _ in entries if table == t and status[s]] for t in loading.TABLES
    }, rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_salvage_equals_judging_line_by_line(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    refused, tables, _, _ = bulk_state(data_dir)
    ids = {t: {r[0] for r in tables[t]} for t in loading.TABLES}
    cleaned = {
        t: {(r.source_file, r.line_no) for r in lines.collect()}
        for t, lines in {
            "departments": landed.landed_departments(spark, data_dir).filter("department IS NOT NULL"),
            "jobs": landed.landed_jobs(spark, data_dir).filter("job IS NOT NULL"),
            "hired_employees": with_instant(landed.landed_hires(spark, data_dir)).filter("datetime IS NOT NULL AND length(name) < 255"),
        }.items()
    }
    expected = {}
    for t in loading.TABLES:
        lines = {(r.source_file, r.line_no): r for r in landed.read_table(spark, data_dir, loading.LANDED_OF[t]).collect() if r.source_file in refused[t]}
        for key in sorted(lines, key=lambda k: (k[0].encode(), k[1])):
            line, reason = lines[key], None
            if key not in cleaned[t]:
                reason = "dropped"
            elif line.id is None:
                reason = "id_missing"
            elif len(line[loading.NAME_OF[t]]) > 255:
                reason = "name_too_long"
            elif t == "hired_employees" and line.department_id is not None and line.department_id not in ids["departments"]:
                reason = "department_unknown"
            elif t == "hired_employees" and line.job_id is not None and line.job_id not in ids["jobs"]:
                reason = "job_unknown"
            elif line.id in ids[t]:
                reason = "id_taken"
            else:
                ids[t].add(line.id)
            expected[(t, *key)] = (line.id, reason)
    result = loading.salvage_refused_files(spark, data_dir, scratch).collect()
    assert {(r.table_name, r.source_file, r.line_no): (r.id, r.reason) for r in result} == expected and len(result) == len(expected)
    targets = loading.Targets(spark, scratch)
    sizes = {t: targets.read(t).count() for t in loading.TABLES}
    assert sizes == {t: len(ids[t]) for t in loading.TABLES}
    assert loading.salvage(targets).filter("reason IS NULL").count() == 0
    assert {t: targets.read(t).count() for t in loading.TABLES} == sizes


def test_orphans_after_older_snapshots(spark, sf01, scratch):
    _, _, loaded, rows = bulk_state(sf01)
    expected = Counter()
    for t, fk in (("departments", "department_id"), ("jobs", "job_id")):
        left = {r[0] for f in loaded[t][:-1] for r in rows.get((t, f), [])}
        hires = loading.bulk_targets(spark, sf01, f"{scratch}/{t}").read("hired_employees").select(fk).collect()
        expected.update((fk, r[0]) for r in hires if r[0] is not None and r[0] not in left)
    result = snapshots.restore_orphans(spark, sf01, scratch + "/r").collect()
    assert {(r.fk, r.value): r.rows for r in result} == dict(expected) and expected


def test_tables_as_of_an_instant(spark, sf001, scratch):
    back = lambda at, name, label=None: texts(snapshots.point_in_time_restore(spark, sf001, at, label=label, root=f"{scratch}/{name}").collect())
    result = back("2024-07-01T00:00:00", "a")
    labels = sorted(p.name.split("=")[1] for p in Path(scratch, "a/backup/jobs").iterdir())
    assert len(labels) == 2 and result == back("2024-07-01T00:00:00", "b", labels[0])
    reqs = landed.insert_requests(spark, sf001)
    plain = loading.bulk_targets(spark, sf001, scratch + "/plain")
    migrated = loading.table_rows({t: plain.read(t) for t in loading.TABLES}).collect()
    assert back("2023-01-01T00:00:00", "c") == texts(migrated)
    inserts.apply_to_targets(spark, reqs.filter(F.col("received_at") <= F.lit("2024-07-01 00:00:00").cast("timestamp")), plain)
    assert result == texts(loading.table_rows({t: plain.read(t) for t in loading.TABLES}).collect())
