"""Avro datasets: landed (silver) data partitioned by process date, and table snapshots.

Spark's Avro support is addressed by its file-format class name, which needs
no extra package. Snapshots live at ``<root>/<table>/backup_timestamp=<label>``;
writing one label replaces only that label's rows. Nothing is ever deleted: a
write adds folders and a record that names the current ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.session import ForeignPath, hadoop_path
from staffline.sources.records import Records

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# A snapshot label is a UTC time written yyyyMMdd_HHmmss.
LABEL_PATTERN = re.compile(r"^\d{8}_\d{6}$")


def snapshot_labels(spark: SparkSession, root: str, table: str) -> list[str]:
    """The labels under which complete snapshots of a table exist, oldest first."""
    fs, pattern = hadoop_path(spark, f"{root.rstrip('/')}/{table}/backup_timestamp=*")
    labels = [status.getPath().getName().split("=")[1] for status in fs.globStatus(pattern) or []]
    return sorted(label for label in labels if _current(spark, snapshot_dir(root, table, label))[2] is not None)


class SnapshotMissing(LookupError):
    """No snapshot exists for the requested table and label."""


class BadLabel(ValueError):
    """A snapshot label that is not of the form yyyyMMdd_HHmmss."""


def _current(spark: SparkSession, path: str) -> tuple[Records, int, list[str] | None]:
    """The records of a dataset, the number of the last one and the folders that it names."""
    records = Records(spark, path.rstrip("/") + "/_versions")
    number, record = records.newest()
    return records, number, None if record is None else record["folders"]


def _for_writing(spark: SparkSession, path: str) -> tuple[Records, int, list[str]]:
    """As ``_current``, for a path that is new, empty or a dataset written here; others are refused."""
    records, number, folders = _current(spark, path)
    fs, folder = hadoop_path(spark, path)
    if not records.numbers():
        if fs.exists(folder) and len(fs.listStatus(folder)):
            raise ForeignPath(f"refusing to write to {path}: it holds files that are not versions of a dataset")
        records.begin()
    return records, number, folders or []


def write_landed(df: DataFrame, path: str, overwrite: str = "static") -> None:
    """Write a dataset partitioned by ``process_date``.

    ``static`` replaces everything the path held; ``dynamic`` replaces only
    the process dates present in ``df``. The rows go to new folders and a
    record then names the current ones, so readers (``read_landed``) see the old
    dataset or the new one, whichever process wrote them.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    records, number, before = _for_writing(spark, path)
    version = uuid.uuid4().hex
    df.withColumn("version", F.lit(version)).write.format(AVRO).mode("append").partitionBy("process_date", "version").save(path)
    fs, pattern = hadoop_path(spark, f"{path}/process_date=*/version={version}")
    new = [f"{s.getPath().getParent().getName()}/version={version}" for s in fs.globStatus(pattern) or []]
    dates = {folder.split("/")[0] for folder in new}
    kept = [f for f in before if f.split("/")[0] not in dates] if overwrite == "dynamic" else []
    records.add({"folders": kept + new}, number)


def write_versions(parts: Sequence[DataFrame], path: str, last: str) -> None:
    """Write several versions of a dataset, of which the one named ``last`` stays current.

    The rows of ``parts`` carry the ``version`` that they belong to, and each part
    is written in one job, whatever the number of versions.
    """
    spark, path = parts[0].sparkSession, path.rstrip("/")
    records, number, _ = _for_writing(spark, path)
    for part in parts:
        part.write.format(AVRO).mode("append").partitionBy("process_date", "version").save(path)
    fs, pattern = hadoop_path(spark, f"{path}/process_date=*/version={last}")
    folders = [f"{s.getPath().getParent().getName()}/version={last}" for s in fs.globStatus(pattern) or []]
    records.add({"folders": folders}, number)


def write_datasets(df: DataFrame, root: str) -> None:
    """Write one dataset for each value of ``output``, at ``<root>/output=<value>``, in a single job.

    Each is a dataset as ``write_landed`` makes it, and replaces what its path held.
    """
    spark, root, version = df.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    df.withColumn("version", F.lit(version)).write.format(AVRO).mode("append").partitionBy("output", "process_date", "version").save(root)
    fs, pattern = hadoop_path(spark, f"{root}/output=*/process_date=*/version={version}")
    folders: dict[str, list[str]] = {}
    for status in fs.globStatus(pattern) or []:
        date = status.getPath().getParent()
        folders.setdefault(date.getParent().getName(), []).append(f"{date.getName()}/version={version}")
    for output, new in folders.items():
        records = Records(spark, f"{root}/{output}/_versions")
        records.add({"folders": new}, records.newest()[0])


def read_datasets(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of all datasets under ``root`` that ``write_datasets`` made."""
    root = root.rstrip("/")
    fs, pattern = hadoop_path(spark, f"{root}/output=*")
    outputs = [status.getPath().getName() for status in fs.globStatus(pattern) or []]
    paths = [f"{root}/{output}/{folder}" for output in outputs for folder in _current(spark, f"{root}/{output}")[2] or []]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(AVRO).option("basePath", root).load(paths).select(schema.fieldNames())


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a landed dataset; ``schema`` keeps process_date as text."""
    records, _, folders = _current(spark, path)
    reader = spark.read.schema(schema).format(AVRO)
    if not records.numbers():  # written by a stream, which keeps its own record of complete files
        return reader.load(path)
    if not folders:
        return spark.createDataFrame([], schema)
    path = path.rstrip("/")
    return reader.option("basePath", path).load([f"{path}/{folder}" for folder in folders]).select(schema.fieldNames())


def snapshot_dir(root: str, table: str, label: str) -> str:
    if not LABEL_PATTERN.match(label or ""):
        raise BadLabel(f"snapshot label {label!r} is not yyyyMMdd_HHmmss")
    return f"{root.rstrip('/')}/{table}/backup_timestamp={label}"


def write_snapshot(df: DataFrame, root: str, table: str, label: str) -> str:
    """Write a full copy of ``df`` under one label, replacing only that label.

    Its row count and largest id are recorded with it (``snapshot_totals``), so neither needs a scan later.
    """
    path = snapshot_dir(root, table, label)
    records, number, _ = _for_writing(df.sparkSession, path)
    version, seen = f"version={uuid.uuid4().hex}", Observation()
    top = F.max("id" if "id" in df.columns else F.lit(None)).cast("bigint")
    df.observe(seen, F.count(F.lit(1)).alias("rows"), top.alias("last_id")).write.format(AVRO).save(f"{path}/{version}")
    records.add({"folders": [version], "rows": seen.get["rows"], "last_id": seen.get["last_id"]}, number)
    return path


def snapshot_totals(spark: SparkSession, root: str, table: str, label: str) -> dict:
    """The ``rows`` and ``last_id`` recorded with a snapshot; a snapshot written before they were recorded has neither."""
    record = Records(spark, f"{snapshot_dir(root, table, label)}/_versions").newest()[1] or {}
    return {name: record[name] for name in ("rows", "last_id") if name in record}


def read_snapshot(spark: SparkSession, root: str, table: str, label: str, schema: T.StructType) -> DataFrame:
    """The snapshot with exactly this label, without any backup_timestamp column."""
    path = snapshot_dir(root, table, label)
    _, _, folders = _current(spark, path)
    if folders is None:
        raise SnapshotMissing(f"no snapshot of {table} labelled {label}")
    return spark.read.schema(schema).format(AVRO).load(f"{path}/{folders[0]}").drop("backup_timestamp")
