"""Backups of the target tables as labelled Avro snapshots, restores, and snapshot diffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import checks, loads, reports, requests
from staffline.plans import inserts
from staffline.plans.loading import TABLES, TARGET_SCHEMAS, Targets, bulk_targets, table_rows
from staffline.session import pin_utc, workspace
from staffline.sources import avro, landed
from staffline.sources.store import Store
from staffline.tables import MAX_NAME, UnknownTable


def current_label() -> str:
    """The current UTC time as a snapshot label."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def backup(targets: Targets, root: str, label: str | None = None) -> DataFrame:
    """Snapshot the three tables under one shared label; one status row per table."""
    spark = targets.spark
    label = label or current_label()
    rows = []
    for table in TABLES:
        try:
            avro.write_snapshot(targets.read(table), root, table, label)
            avro.read_snapshot(spark, root, table, label, TARGET_SCHEMAS[table])  # raises unless readers find it
            rows.append((table, label, "success", avro.snapshot_totals(spark, root, table, label)["rows"]))
        except Exception:
            # One table's failure is reported and does not stop the others.
            rows.append((table, label, "error", 0))
    return spark.createDataFrame(rows, "table_name string, label string, status string, rows bigint")


def backup_tables(
    spark: SparkSession, data_dir: str, label: str | None = None, root: str | None = None
) -> DataFrame:
    """Snapshot the migrated departments, jobs and hires tables under one label."""
    pin_utc(spark)
    root = root or workspace(spark, "backup")
    targets = bulk_targets(spark, data_dir, root + "/tables")
    return backup(targets, root + "/backup", label)


class BadSnapshot(ValueError):
    """A snapshot that would break the table's keys or name limit."""


def checked_snapshot(spark: SparkSession, backup_root: str, table: str, label: str) -> DataFrame:
    """A snapshot whose ids and names fit its table; others raise :class:`BadSnapshot`.

    Ids are told apart as bits of blocks, so a task keeps no group per id where ids lie close together.
    """
    schema = TARGET_SCHEMAS[table]
    snap = avro.read_snapshot(spark, backup_root, table, label, schema)
    bad = snap.groupBy(loads.id_block(F.col("id"))).agg(
        loads.id_bits("id"), F.count(F.lit(1)).alias("n"), F.max(F.length(schema.fieldNames()[1])).alias("len")
    ).filter(F.col("block").isNull() | (F.col("n") > F.bit_count("bits")) | (F.col("len") > MAX_NAME))
    if not bad.isEmpty():
        raise BadSnapshot(f"snapshot {label} of {table} has NULL or repeated ids or long names")
    return snap


def restore(targets: Targets, backup_root: str, table: str, label: str) -> DataFrame:
    """Replace one table's rows with a snapshot after checking it; return the orphan report.

    Unknown tables, malformed labels, missing snapshots and snapshots with a
    NULL or repeated id or an over-long name are refused before the table is
    touched.
    """
    if table not in TABLES:
        raise UnknownTable(table)
    snap = checked_snapshot(targets.spark, backup_root, table, label)
    targets.commit({table: targets.rows(table, snap)}, f"restore-{label}", replace=[table])
    return orphans(targets)


def restore_all(targets: Targets, backup_root: str, label: str) -> None:
    """Replace all three tables with their snapshots under one label, together.

    All snapshots are checked first, so one that is missing or bad leaves every table as it is.
    """
    snaps = {t: targets.rows(t, checked_snapshot(targets.spark, backup_root, t, label)) for t in TABLES}
    targets.commit(snaps, f"restore-{label}", replace=TABLES)


def report_after_recovery(spark: SparkSession, data_dir: str, year: int = 2021, root: str | None = None) -> DataFrame:
    """Recovery drill: the quarterly hiring report from tables that were backed up, emptied and restored.

    The tables hold the migrated history and all accepted insert requests.
    """
    pin_utc(spark)
    root, label = root or workspace(spark, "recovery-drill"), current_label()
    targets = bulk_targets(spark, data_dir, root + "/tables")
    inserts.apply_to_targets(spark, landed.insert_requests(spark, data_dir), targets)
    failed = backup(targets, root + "/backup", label).filter("status != 'success'")
    if not failed.isEmpty():
        raise BadSnapshot(f"backup {label} is incomplete; the tables stay as they are")
    targets.commit({t: targets.rows(t, targets.read(t).limit(0)) for t in TABLES}, f"emptied-{label}", replace=TABLES)
    restore_all(targets, root + "/backup", label)
    return reports.hires_by_quarter(*(targets.read(t) for t in ("hired_employees", "departments", "jobs")), year)


def orphans(targets: Targets) -> DataFrame:
    """Hire references to departments or jobs that the tables do not hold."""
    hires = targets.read("hired_employees")
    return checks.orphan_references(hires, "department_id", targets.read("departments")).unionByName(
        checks.orphan_references(hires, "job_id", targets.read("jobs"))
    )


def diff(current: DataFrame, snapshot: DataFrame, key: str = "id") -> DataFrame:
    """Ids added, removed or changed between a snapshot and the current table (NULL equals NULL)."""
    values = [c for c in current.columns if c != key]
    cur = current.select(key, F.struct(*values).alias("cur"))
    old = snapshot.select(key, F.struct(*values).alias("old"))
    both = cur.join(old, key, "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(~F.col("cur").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    return both.select(key, change.alias("change")).filter(F.col("change").isNotNull())


def before_last_load(targets: Targets, table: str) -> DataFrame:
    """A table as it stood before the last file that was loaded into it."""
    last = targets.finished().filter((F.col("table_name") == table) & (F.col("status") == loads.LOADED)).agg(F.max("seq")).first()[0]
    return Store.read_parts(targets, table, targets.parts(table)).filter(F.col("load_seq") < F.lit(last)).drop("load_seq")


def restore_orphans(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The hires' references that are missing once departments and jobs return to older snapshots.

    Each snapshot is one file older than the migrated table. The hires stay as they are.
    """
    pin_utc(spark)
    root, label = root or workspace(spark, "restore-orphans"), "20240101_000000"
    targets = bulk_targets(spark, data_dir, root + "/tables")
    for table in ("departments", "jobs"):
        avro.write_snapshot(before_last_load(targets, table), root + "/backup", table, label)
    for table in ("departments", "jobs"):
        restore(targets, root + "/backup", table, label)
    return orphans(targets)


def label_time(label: str) -> dt.datetime:
    return dt.datetime.strptime(label, "%Y%m%d_%H%M%S")


def recover(targets: Targets, backup_root: str, reqs: DataFrame, at: dt.datetime, label: str | None = None) -> None:
    """Make the three tables what they were at the UTC instant ``at``, all of them or none.

    Starts from the snapshot ``label``, by default the newest of all three tables
    that is not later, and applies the insert requests received since. A snapshot
    holds the requests received before the time that its label names.
    """
    spark = targets.spark
    common = set.intersection(*(set(avro.snapshot_labels(spark, backup_root, t)) for t in TABLES))
    usable = sorted(known for known in common if label_time(known) <= at and label in (None, known))
    if not usable:
        raise avro.SnapshotMissing(f"no snapshot of all tables up to {at}")
    tables = {t: avro.read_snapshot(spark, backup_root, t, usable[-1], TARGET_SCHEMAS[t]) for t in TABLES}
    received = F.col("received_at").cast("timestamp_ntz")
    since = reqs.filter((received >= F.lit(label_time(usable[-1])).cast("timestamp_ntz")) & (received <= F.lit(at).cast("timestamp_ntz")))
    totals = avro.snapshot_totals(spark, backup_root, "hired_employees", usable[-1])
    last_ids = {"hired_employees": totals["last_id"]} if "last_id" in totals else {}
    added = requests.apply_requests(since, tables["departments"], tables["jobs"], tables["hired_employees"].select("id"), last_ids)
    for table, key in (("departments", "departments"), ("jobs", "jobs"), ("hired_employees", "hires")):
        tables[table] = targets.rows(table, tables[table].unionByName(added[key].select(tables[table].columns)))
    targets.commit(tables, f"recovered-{at.isoformat()}", replace=TABLES)


def point_in_time_restore(
    spark: SparkSession, data_dir: str, at: str = "2024-07-01T00:00:00", second_snapshot: str = "20240401_000000",
    label: str | None = None, root: str | None = None,
) -> DataFrame:
    """The rows of all three tables as they stood at an instant, rebuilt from a snapshot and the requests since.

    The migrated tables are snapshotted before the first request and once more on
    the way; then every request applies, and the tables go back to ``at``.
    """
    pin_utc(spark)
    root = root or workspace(spark, "point-in-time")
    targets = bulk_targets(spark, data_dir, root + "/tables")
    reqs = landed.insert_requests(spark, data_dir)
    first = reqs.agg(F.min("received_at")).first()[0] or label_time(second_snapshot)
    backup(targets, root + "/backup", min(first, label_time(second_snapshot), dt.datetime.fromisoformat(at)).strftime("%Y%m%d_%H%M%S"))
    early = F.col("received_at").cast("timestamp_ntz") < F.lit(label_time(second_snapshot)).cast("timestamp_ntz")
    inserts.apply_to_targets(spark, reqs.filter(early), targets, "early-requests")
    backup(targets, root + "/backup", second_snapshot)
    inserts.apply_to_targets(spark, reqs.filter(~early), targets, "late-requests")
    recover(targets, root + "/backup", reqs, dt.datetime.fromisoformat(at), label)
    rows = table_rows({t: targets.read(t) for t in TABLES})
    return rows.withColumns({c: F.col(c).cast("int") for c in ("department_id", "job_id")})
