"""Corrections of loaded data: bad deliveries taken back, spellings merged, and the origin of every row."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.instants import process_date_of
from staffline.operators import loads
from staffline.operators.joins import sized_broadcast
from staffline.operators.names import merged_ids
from staffline.plans import inserts
from staffline.plans.loading import NAME_OF, TABLES, Lines, Targets, bulk_targets, cleaned_rows, landed_lines, table_rows
from staffline.session import checkpoint_root, pin_utc, workspace
from staffline.sources import landed

PARENTS = {"departments": "department_id", "jobs": "job_id"}


def withdraw(targets: Targets, since: str) -> DataFrame:
    """Take back what files dated ``since`` or later brought; one row per such file.

    Hires files go first. A departments or jobs file stays whole, as 'refused',
    while a remaining hire refers to one of its rows. The tables, the ledger and
    the watermark change together, so the files, or corrected ones, can be
    loaded again. Files without a date folder stay.
    """
    checkpoint_root(targets.spark)
    ledger = targets.finished()
    late = (F.col("status") == loads.LOADED) & (process_date_of(F.col("file")) >= F.lit(since).cast("date"))
    files = ledger.filter(late).select("seq", "table_name", "file").checkpoint()
    held = {t: targets.with_loads(t) for t in TABLES}

    def brought_by(table: str) -> DataFrame:
        return sized_broadcast(files.filter(F.col("table_name") == table).select(F.col("seq").alias("load_seq")))

    hires = held["hired_employees"].join(brought_by("hired_employees"), "load_seq", "left_anti")
    needed = [
        held[t].join(brought_by(t), "load_seq").join(hires.select(F.col(key).alias("id")).distinct(), "id", "left_semi").select("load_seq")
        for t, key in PARENTS.items()
    ]
    refused = reduce(DataFrame.unionByName, needed).distinct().select(F.col("load_seq").alias("seq"), F.lit("refused").alias("status"))
    judged = files.join(refused, "seq", "left").withColumn("status", F.coalesce("status", F.lit("withdrawn"))).checkpoint()
    gone = sized_broadcast(judged.filter("status = 'withdrawn'").select(F.col("seq").alias("load_seq")))
    removed = reduce(DataFrame.unionByName, [rows.select("load_seq") for rows in held.values()]).join(gone, "load_seq")
    removed = removed.groupBy(F.col("load_seq").alias("seq")).agg(F.count(F.lit(1)).alias("rows_removed"))
    report = judged.join(removed, "seq", "left").select("table_name", "file", "status", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed")).checkpoint()

    if not gone.isEmpty():
        left = {t: rows.join(gone, "load_seq", "left_anti") for t, rows in held.items()}
        left["ledger"] = ledger.join(gone.withColumnRenamed("load_seq", "seq"), "seq", "left_anti")
        watermark = targets.fact("watermark")
        before = (dt.date.fromisoformat(since) - dt.timedelta(days=1)).isoformat()
        facts = {} if watermark is None else {"watermark": min(watermark, before)}
        targets.commit(left, f"withdraw-{uuid.uuid4().hex}", replace=list(left), **facts)
    return report


def withdraw_loads(spark: SparkSession, data_dir: str, since: str = "2021-01-01", root: str | None = None) -> DataFrame:
    """Migrate every landed file, then take back the files dated ``since`` or later."""
    pin_utc(spark)
    return withdraw(bulk_targets(spark, data_dir, root or workspace(spark, "withdraw")), since)


def merge_names(targets: Targets) -> None:
    """Leave one department and one job per normal form of a name, and point the hires at them.

    The smallest id stays, with its own name. All three tables change together;
    without duplicates nothing is written.
    """
    checkpoint_root(targets.spark)
    changed, hires = {}, targets.with_loads("hired_employees")
    for table, key in PARENTS.items():
        moved = merged_ids(targets.read(table), NAME_OF[table]).checkpoint()
        if moved.isEmpty():
            continue
        moved = sized_broadcast(moved)
        changed[table] = targets.with_loads(table).join(moved, "id", "left_anti")
        hires = hires.join(moved.withColumnRenamed("id", key), key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")
    if changed:
        changed["hired_employees"] = hires
        targets.commit(changed, f"merge-{uuid.uuid4().hex}", replace=list(changed))


def merge_duplicate_names(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The rows of the migrated tables after departments and jobs with several spellings became one each."""
    pin_utc(spark)
    targets = bulk_targets(spark, data_dir, root or workspace(spark, "merge-names"))
    merge_names(targets)
    rows = table_rows({t: targets.read(t) for t in TABLES})
    return rows.withColumns({key: F.col(key).cast("int") for key in PARENTS.values()})


def file_origins(lines: Lines, ledger: DataFrame) -> DataFrame:
    """The line that brought each row loaded from a file.

    A loaded file brought all its clean lines, so they are found without a join to the tables.
    """
    files = sized_broadcast(ledger.filter(F.col("status") == loads.LOADED).select("table_name", F.col("file").alias("source_file")))
    rows = reduce(DataFrame.unionByName, [cleaned_rows(lines, t) for t in TABLES])
    return rows.join(files, ["table_name", "source_file"]).select("table_name", "id", "source_file", "line_no")


def request_origins(added: dict[str, DataFrame]) -> DataFrame:
    """The request item that brought each row which ``apply_requests`` added."""
    requests = added["outcomes"].select("rseq", "request_id")
    parts = [added[t].join(requests, "rseq").select(F.lit(t).alias("table_name"), "id", "request_id", "pos") for t in PARENTS]
    parts.append(added["hires"].select(F.lit("hired_employees").alias("table_name"), "id", "request_id", "pos"))
    return reduce(DataFrame.unionByName, parts)


def trace_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The file line or request item behind every row, once history is migrated and all requests are applied."""
    pin_utc(spark)
    targets = bulk_targets(spark, data_dir, root or workspace(spark, "trace"))
    added = inserts.apply_to_targets(spark, landed.insert_requests(spark, data_dir), targets)
    origins = file_origins(landed_lines(spark, data_dir), targets.finished()).unionByName(request_origins(added), allowMissingColumns=True)
    return origins.select("table_name", "id", "source_file", "line_no", "request_id", "pos")
