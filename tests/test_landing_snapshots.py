"""Landing, backup and restore round trips on small tables."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators import requests
from staffline.plans import landing as LD
from staffline.plans import loading as L
from staffline.plans import snapshots as S
from staffline.sources import avro, landed
from staffline.sources.records import Records
from staffline.tables import UnknownTable
from tests.oracle import duckdb_rows


def test_land_csv_keeps_every_line(spark, sf001, scratch):
    out = LD.land_csv(spark, sf001, output_path=scratch + "/silver")
    first = duckdb_rows(sf001, "SELECT min(source_file) FROM landed_hires")[1][0][0]
    n = duckdb_rows(sf001, f"SELECT count(*) FROM landed_hires WHERE source_file = '{first}'")[1][0][0]
    assert out.count() == n
    assert out.select("process_date").distinct().collect()[0][0] == first.split("/")[2]
    assert out.select("load_timestamp").distinct().count() == 1
    assert out.columns == ["id", "name", "datetime", "department_id", "job_id", "process_date", "load_timestamp"]


def test_land_csv_rejects_empty_and_missing(spark, sf001, scratch):
    with pytest.raises(LD.LandingError):
        LD.land_file(spark, sf001, "", scratch + "/x", LD.HIRES_DESCRIPTOR, "2021-01-01")
    with pytest.raises(LD.LandingError):
        LD.land_file(spark, sf001, "landing/none.csv", scratch + "/x", LD.HIRES_DESCRIPTOR, "2021-01-01")


def test_static_overwrite_replaces_dynamic_keeps(spark, sf001, scratch):
    files = [r[0] for r in duckdb_rows(sf001, "SELECT DISTINCT source_file FROM landed_hires ORDER BY 1")[1]]
    a, b = files[0], files[-1]
    LD.land_file(spark, sf001, a, scratch + "/s", LD.HIRES_DESCRIPTOR, "2021-01-01")
    LD.land_file(spark, sf001, b, scratch + "/s", LD.HIRES_DESCRIPTOR, "2021-01-02")
    dates = {r[0] for r in avro.read_landed(spark, scratch + "/s", LD.LANDED_HIRES_SCHEMA).select("process_date").distinct().collect()}
    assert dates == {"2021-01-02"}
    LD.land_file(spark, sf001, a, scratch + "/d", LD.HIRES_DESCRIPTOR, "2021-01-01", overwrite="dynamic")
    LD.land_file(spark, sf001, b, scratch + "/d", LD.HIRES_DESCRIPTOR, "2021-01-02", overwrite="dynamic")
    dates = {r[0] for r in avro.read_landed(spark, scratch + "/d", LD.LANDED_HIRES_SCHEMA).select("process_date").distinct().collect()}
    assert dates == {"2021-01-01", "2021-01-02"}


def test_land_dynamic_overwrite_last_file_per_date_wins(spark, sf01, scratch):
    out = LD.land_dynamic_overwrite(spark, sf01, scratch + "/dyn")
    _, want = duckdb_rows(
        sf01,
        "WITH f AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS d, max(source_file) AS w FROM landed_hires GROUP BY 1) "
        "SELECT count(*) FROM landed_hires h JOIN f ON h.source_file = f.w",
    )
    assert out.count() == want[0][0]
    assert "load_timestamp" not in out.columns


def test_land_many_statuses(spark, sf01, scratch):
    out = {(r.manifest_id, r.ord): r for r in LD.land_many(spark, sf01, scratch).collect()}
    _, req = duckdb_rows(sf01, "SELECT manifest_id, ord, input_path, output_path FROM landing_requests")
    assert set(out) == {(m, o) for m, o, _, _ in req}
    for m, o, inp, outp in req:
        r = out[(m, o)]
        if r.status == "success":
            assert r.file == outp and r.message is None
        else:
            assert r.file == inp and r.message
    assert any(r.status == "error" for r in out.values())
    # On each output path the last successful entry's rows remain.
    last = {outp: (inp, m, o) for m, o, inp, outp in sorted(req) if out[(m, o)].status == "success"}
    for outp, (inp, m, o) in last.items():
        date = duckdb_rows(sf01, f"SELECT process_date FROM landing_requests WHERE manifest_id = {m} AND ord = {o}")[1][0][0]
        rows = avro.read_landed(spark, f"{scratch}/{outp}", T.StructType([T.StructField("process_date", T.StringType())]))
        lines = sum(duckdb_rows(sf01, f"SELECT count(*) FROM {t} WHERE source_file = '{inp}'")[1][0][0] for t in ("landed_hires", "landed_jobs", "landed_departments"))
        assert [(r.process_date, r["count"]) for r in rows.groupBy("process_date").count().collect()] == [(date, lines)]


def test_land_many_reads_the_tables_once_for_all_entries(spark, scratch, monkeypatch):
    # Made-up landed files and manifest: one path is rewritten by many entries, another cannot be written.
    lines = [(i, f"name {i}", "2021-01-01T00:00:00Z", 1, 1, f"in/{i % 4}.csv", i) for i in range(40)]
    columns = "id bigint, name string, datetime string, department_id int, job_id int, source_file string, line_no int"
    spark.createDataFrame(lines, columns).write.parquet(scratch + "/landed_hires.parquet")
    for table, name in (("departments", "department"), ("jobs", "job")):
        spark.createDataFrame([], f"id int, {name} string, source_file string, line_no int").write.parquet(f"{scratch}/landed_{table}.parquet")
    fields = [("id", "integer", False), ("name", "string", True)]
    kinds = "schema_path string, fields array<struct<name: string, type: string, nullable: boolean>>"
    spark.createDataFrame([("s", fields), ("id only", fields[:1])], kinds).write.parquet(scratch + "/schema_descriptors.parquet")
    entries = [(1, n, f"in/{n % 4}.csv", "silver/hires" + "/" * (n % 2), "id only" if n % 3 else "s", f"day {n}") for n in range(12)]
    entries += [(2, 1, "in/none.csv", "silver/hires", "s", "day"), (2, 2, "in/1.csv", "taken", "s", "day"), (2, 3, "in/1.csv", "taken", "s", "day")]
    manifest = "manifest_id bigint, ord int, input_path string, output_path string, schema_path string, process_date string"
    spark.createDataFrame(entries, manifest).write.parquet(scratch + "/landing_requests.parquet")
    spark.range(1).write.parquet(scratch + "/out/taken")

    reads, read = [], landed.read_table
    monkeypatch.setattr(landed, "read_table", lambda spark, folder, name: reads.append(name) or read(spark, folder, name))
    out = LD.land_many(spark, scratch, scratch + "/out").orderBy("manifest_id", "ord").collect()
    # To list its files, once for each of the two descriptors, and for the path that cannot be written: together, then singly.
    assert reads.count("landed_hires") == 1 + 2 + 3
    assert [r.status for r in out] == ["success"] * 12 + ["error"] * 3
    assert "not found" in out[12].message and "refusing to write" in out[13].message and "refusing to write" in out[14].message
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("process_date", T.StringType())])
    rows = avro.read_landed(spark, scratch + "/out/silver/hires", schema).orderBy("id").collect()
    assert [(r.id, r.process_date) for r in rows] == [(i, "day 11") for i in range(3, 40, 4)]
    assert spark.read.format(avro.AVRO).schema("id bigint").load(scratch + "/out/silver/hires").count() == 12 * 10  # every entry was written


def test_backup_restore_round_trip(spark, sf001, scratch):
    targets = L.bulk_targets(spark, sf001, scratch + "/t")
    status = S.backup(targets, scratch + "/b", "20240101_000000").collect()
    assert [r.table_name for r in status] == ["departments", "jobs", "hired_employees"]
    assert all(r.status == "success" for r in status)
    before = sorted(targets.read("hired_employees").collect())
    assert status[2].rows == len(before)
    targets.append("hired_employees", targets.read("hired_employees").limit(0), 5)
    S.restore(targets, scratch + "/b", "hired_employees", "20240101_000000")
    assert sorted(targets.read("hired_employees").collect()) == before


def test_restore_refuses_bad_requests(spark, sf001, scratch):
    targets = L.bulk_targets(spark, sf001, scratch + "/t")
    S.backup(targets, scratch + "/b", "20240101_000000")
    before = targets.read("jobs").count()
    with pytest.raises(avro.SnapshotMissing):
        S.restore(targets, scratch + "/b", "jobs", "20990101_000000")
    with pytest.raises(avro.BadLabel):
        S.restore(targets, scratch + "/b", "jobs", "../x")
    with pytest.raises(UnknownTable):
        S.restore(targets, scratch + "/b", "Jobs", "20240101_000000")
    assert targets.read("jobs").count() == before


def test_restore_dimension_reports_orphans(spark, scratch):
    # Made-up tables: the snapshot predates department 3, which a hire references.
    targets = L.Targets(spark, scratch + "/t")
    targets.append("departments", spark.createDataFrame([(1, "Sales"), (2, "Legal")], "id bigint, department string"), 0)
    targets.append("jobs", spark.createDataFrame([(1, "Analyst")], "id bigint, job string"), 0)
    S.backup(targets, scratch + "/b", "20240101_000000")
    targets.append("departments", spark.createDataFrame([(3, "IT")], "id bigint, department string"), 1)
    hire = spark.sql("SELECT 1L AS id, 'Ana' AS name, TIMESTAMP_NTZ'2021-01-01 00:00:00' AS datetime, 3L AS department_id, 1L AS job_id")
    targets.append("hired_employees", hire, 1)
    orphans = S.restore(targets, scratch + "/b", "departments", "20240101_000000").collect()
    assert [(r.fk, r.value, r.rows) for r in orphans] == [("department_id", 3, 1)]
    assert targets.read("hired_employees").count() == 1


def test_backup_empty_table_reads_back(spark, scratch):
    targets = L.Targets(spark, scratch + "/t")
    status = S.backup(targets, scratch + "/b", "20240101_000000").collect()
    assert [r.rows for r in status] == [0, 0, 0]
    snap = avro.read_snapshot(spark, scratch + "/b", "jobs", "20240101_000000", L.TARGET_SCHEMAS["jobs"])
    assert snap.count() == 0


def test_diff_changes(spark):
    # Made-up snapshot and current rows.
    snap = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, name string")
    cur = spark.createDataFrame([(1, "a"), (3, None), (4, "d"), (2, "B")], "id bigint, name string")
    got = {(r.id, r.change) for r in S.diff(cur, snap).collect()}
    assert got == {(2, "changed"), (4, "added")}
    assert {(r.id, r.change) for r in S.diff(cur.filter("id != 1"), snap).collect()} == {(1, "removed"), (2, "changed"), (4, "added")}
    assert F is not None


def test_overwrite_refuses_paths_this_run_did_not_create(spark, sf001, scratch):
    import os
    import tempfile

    from staffline.session import ForeignPath

    foreign = tempfile.mkdtemp(prefix="not-ours-")
    with open(os.path.join(foreign, "keep.txt"), "w", encoding="utf-8") as fh:
        fh.write("kept")
    with pytest.raises(ForeignPath):
        LD.land_csv(spark, sf001, output_path=foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


SECOND_RUN = """
import sys
from pyspark.sql import SparkSession
from staffline.plans import landing, loading, snapshots
from staffline.streaming import jobs

data, out = sys.argv[1:]
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
print("landed", landing.land_csv(spark, data, output_path=out + "/silver").count())
print("many", landing.land_many(spark, data, out + "/many").filter("status = 'success'").count())
print("backup", [r.rows for r in snapshots.backup_tables(spark, data, "20240101_000000", out + "/backup").collect()])
targets = loading.Targets(spark, out + "/backup/tables")
snapshots.restore(targets, out + "/backup/backup", "jobs", "20240101_000000")
print("jobs", targets.read("jobs").count())
print("resumed", loading.resume_historical_load(spark, data, out + "/load").filter("status = 'success'").count())
print("quality", jobs.stream_file_quality(spark, data, out + "/quality", runs=1).agg({"lines": "sum"}).first()[0])
"""


def test_a_stopped_write_leaves_the_old_version(spark, scratch, monkeypatch):
    # Made-up rows.
    old = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "id bigint, process_date string")
    avro.write_landed(old, scratch + "/d")
    with monkeypatch.context() as broken:
        broken.setattr(Records, "add", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            avro.write_landed(old.limit(1), scratch + "/d")
        with pytest.raises(ZeroDivisionError):
            avro.write_landed(old, scratch + "/new")
    assert sorted(avro.read_landed(spark, scratch + "/d", old.schema).collect()) == sorted(old.collect())
    assert avro.read_landed(spark, scratch + "/new", old.schema).count() == 0
    avro.write_landed(old, scratch + "/new")
    avro.write_landed(old.limit(0), scratch + "/d")
    assert sorted(avro.read_landed(spark, scratch + "/new", old.schema).collect()) == sorted(old.collect())
    assert avro.read_landed(spark, scratch + "/d", old.schema).count() == 0


def test_snapshot_ids_are_checked_in_blocks(spark, tmp_path):
    """Ids are told apart on both sides of zero and of a block's edge, with no group for each of them."""
    root, ids = str(tmp_path), [-65, -64, -1, 0, 1, 63, 64, 2**40]
    cases = {"20240101_000000": ids, "20240102_000000": [*ids, -64], "20240103_000000": [*ids, None]}
    for label, rows in cases.items():
        avro.write_snapshot(spark.createDataFrame([(i, "Sales") for i in rows], "id bigint, department string"), root, "departments", label)
    assert S.checked_snapshot(spark, root, "departments", "20240101_000000").count() == len(ids)
    for label in list(cases)[1:]:
        with pytest.raises(S.BadSnapshot):
            S.checked_snapshot(spark, root, "departments", label)


def test_recovery_numbers_hires_after_the_snapshot_without_reading_it(spark, scratch, monkeypatch):
    # Made-up tables and a request; the second recovery starts from a snapshot whose record lacks the totals.
    targets, label = L.Targets(spark, scratch + "/t"), "20240101_000000"
    targets.append("departments", spark.createDataFrame([(1, "Sales")], "id bigint, department string"))
    hires = "SELECT id, 'Ana' AS name, TIMESTAMP_NTZ'2021-01-01 00:00:00' AS datetime, 1L AS department_id, 1L AS job_id FROM VALUES (7L), (3L) AS t(id)"
    targets.append("hired_employees", spark.sql(hires))
    assert [r.rows for r in S.backup(targets, scratch + "/b", label).collect()] == [1, 0, 2]
    assert avro.snapshot_totals(spark, scratch + "/b", "hired_employees", label) == {"rows": 2, "last_id": 7}
    assert avro.snapshot_totals(spark, scratch + "/b", "jobs", label) == {"rows": 0, "last_id": None}
    request = spark.sql("""SELECT 1L AS request_id, TIMESTAMP'2024-01-02 00:00:00' AS received_at,
        CAST(array() AS array<struct<department: string>>) AS departments, array(named_struct('job', 'Analyst')) AS jobs,
        array(named_struct('name', 'Ben', 'datetime', '2024-01-01T00:00:00Z', 'department_id', 1, 'job_id', 2)) AS hired_employees""")
    looked_up, id_base = [], requests.id_base
    monkeypatch.setattr(requests, "id_base", lambda table: looked_up.append(table.columns) or id_base(table))
    for scans in (0, 1):
        S.recover(targets, scratch + "/b", request, dt.datetime(2024, 2, 1))
        assert sorted(r.id for r in targets.read("hired_employees").collect()) == [3, 7, 8]
        assert looked_up.count(["id"]) == scans
        records = Records(spark, f"{avro.snapshot_dir(scratch + '/b', 'hired_employees', label)}/_versions")
        number, record = records.newest()
        records.add({"folders": record["folders"]}, number)
