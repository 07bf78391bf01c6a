"""Landing: a landed file bound to a descriptor and written as a dataset partitioned by process date.

A landing file is identified by its path (``source_file`` of a landed table).
Landing does not clean: every line is kept, values that do not convert become
NULL, and audit columns record the process date and the write time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.instants import process_date_of
from staffline.operators.joins import sized_broadcast
from staffline.operators.lines import with_audit
from staffline.plans.manifests import FILE_FIELDS
from staffline.session import pin_utc, workspace
from staffline.sources import avro, csv
from staffline.sources import descriptors as D
from staffline.sources import landed
from staffline.tables import spec_for

HIRES_DESCRIPTOR = "schemas/employees_schema.json"

LANDED_HIRES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("process_date", T.StringType()),
    ]
)


class LandingError(ValueError):
    """A landing request that cannot run: empty argument, missing file or bad descriptor."""


def _schema_for(fields: list[D.Field]) -> T.StructType:
    kinds = {"integer": T.LongType(), "string": T.StringType(), "timestamp": T.TimestampNTZType()}
    return T.StructType(
        [T.StructField(f.name, kinds[f.type]) for f in fields]
        + [T.StructField("load_timestamp", T.TimestampType()), T.StructField("process_date", T.StringType())]
    )


def file_lines(spark: SparkSession, data_dir: str, input_path: str) -> tuple[DataFrame, list[str]]:
    """The lines of one landed file and the names of its fields, or raise if no table holds it."""
    for table in ("landed_hires", "landed_departments", "landed_jobs"):
        rows = landed.read_table(spark, data_dir, table).filter(F.col("source_file") == input_path)
        if rows.limit(1).count() > 0:
            return rows, FILE_FIELDS[table]
    raise LandingError(f"file not found: {input_path}")


def land_file(
    spark: SparkSession,
    data_dir: str,
    input_path: str,
    output_path: str,
    schema_path: str,
    process_date: str,
    loaded_at=None,
    overwrite: str = "static",
) -> T.StructType:
    """Land one file; returns the schema of the written dataset."""
    args = {"input_path": input_path, "output_path": output_path, "schema_path": schema_path, "process_date": process_date}
    empty = [k for k, v in args.items() if not v]
    if empty:
        raise LandingError("empty argument: " + ", ".join(empty))
    try:
        fields = D.load(spark, landed.schema_descriptors(spark, data_dir), schema_path)
    except D.InvalidDescriptor as exc:
        raise LandingError(str(exc)) from exc
    rows, file_fields = file_lines(spark, data_dir, input_path)
    bound = with_audit(D.bind(rows, file_fields, fields), process_date, loaded_at)
    avro.write_landed(bound, output_path, overwrite)
    return _schema_for(fields)


def land_csv(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None = None,
    schema_path: str = HIRES_DESCRIPTOR,
    process_date: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Land one hires file unchanged (bound, with audit columns) and return the written dataset.

    Defaults: the first hires file by path, its folder date as process date,
    and a fresh output folder.
    """
    pin_utc(spark)
    if input_path is None:
        input_path = landed.landed_hires(spark, data_dir).agg(F.min("source_file")).first()[0]
    if process_date is None:
        process_date = landed.landed_hires(spark, data_dir).filter(
            F.col("source_file") == input_path
        ).select(process_date_of(F.col("source_file")).cast("string")).first()[0]
    output_path = output_path or workspace(spark, "land") + "/silver/hired_employees"
    schema = land_file(spark, data_dir, input_path, output_path, schema_path, process_date)
    fields = [f for f in schema.fieldNames() if f not in ("process_date", "load_timestamp")]
    return avro.read_landed(spark, output_path, schema).select(*fields, "process_date", "load_timestamp")


def _land_in_turn(
    spark: SparkSession, data_dir: str, path: str, entries: list[Row], descriptors: dict[str, list[D.Field]]
) -> dict[tuple[int, int], str]:
    """Land checked manifest entries of one output path, the last one staying current.

    Returns the reason of every entry that failed, by (manifest_id, ord). When a
    write fails, its entries are tried in halves, so the others still land.
    """
    versions = [uuid.uuid4().hex for _ in entries]
    alike: dict[tuple[str, str], list[tuple[str, str, str]]] = {}
    for e, version in zip(entries, versions, strict=True):
        alike.setdefault((e["landed_table"], e["schema_path"]), []).append((e["input_path"], e["process_date"], version))
    try:
        parts = []
        for (table, schema_path), files in alike.items():
            landings = spark.createDataFrame(files, "source_file string, process_date string, version string")
            landings = landings.select("source_file", F.struct("process_date", "version").alias("_landing"))
            rows = landed.read_table(spark, data_dir, table).join(sized_broadcast(landings), "source_file")
            bound = D.bind(rows, FILE_FIELDS[table], descriptors[schema_path], keep=["_landing"]).withColumns(
                {"process_date": F.col("_landing.process_date"), "load_timestamp": F.current_timestamp(), "version": F.col("_landing.version")}
            )
            # Brings the lines of an entry together, so that it gets few files, and splits large entries.
            parts.append(bound.drop("_landing").hint("rebalance", "version"))
        avro.write_versions(parts, path, versions[-1])
    except Exception as exc:
        if len(entries) > 1:
            half = len(entries) // 2
            first = _land_in_turn(spark, data_dir, path, entries[:half], descriptors)
            return first | _land_in_turn(spark, data_dir, path, entries[half:], descriptors)
        reason = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
        return {(entries[0]["manifest_id"], entries[0]["ord"]): f"write failed: {reason}"}
    return {}


def land_many(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run landing for every landing manifest entry in (manifest_id, ord) order; one status per entry.

    Every entry is checked in one set-based pass (arguments, file, descriptor).
    Each entry that passes rewrites its output path (taken relative to
    ``root``), so on a shared path the last one wins. The entries of a path are
    written together, one job per table and descriptor, so the landed tables
    are not read once per entry. A failed entry writes nothing.
    """
    pin_utc(spark)
    root = (root or workspace(spark, "land-many")).rstrip("/")
    req = landed.landing_requests(spark, data_dir).dropDuplicates(["manifest_id", "ord"])
    files = None
    for table in ("landed_hires", "landed_departments", "landed_jobs"):
        part = landed.read_table(spark, data_dir, table).select(
            F.col("source_file").alias("input_path"), F.lit(table).alias("landed_table")
        ).distinct()
        files = part if files is None else files.unionByName(part)
    files = files.groupBy("input_path").agg(F.min("landed_table").alias("landed_table"))
    checks = D.validate(landed.schema_descriptors(spark, data_dir)).select("schema_path", "valid", "error")

    def empty(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    message = (
        F.when(
            empty("input_path") | empty("output_path") | empty("schema_path") | empty("process_date"),
            F.lit("empty argument"),
        )
        .when(F.col("landed_table").isNull(), F.concat(F.lit("file not found: "), F.col("input_path")))
        .when(F.col("valid").isNull(), F.concat(F.lit("no descriptor at "), F.col("schema_path")))
        .when(~F.col("valid"), F.concat(F.lit("invalid descriptor: "), F.col("error")))
    )
    entries = (
        req.join(sized_broadcast(files), "input_path", "left")
        .join(sized_broadcast(checks), "schema_path", "left")
        .select("manifest_id", "ord", "input_path", "output_path", "schema_path", "process_date", "landed_table", message.alias("message"))
        .orderBy("manifest_id", "ord")
        .collect()
    )
    descriptors = {
        r["schema_path"]: [D.Field(f["name"], f["type"], bool(f["nullable"])) for f in r["fields"] or []]
        for r in landed.schema_descriptors(spark, data_dir).select("schema_path", "fields").collect()
    }
    by_path: dict[str, list[Row]] = {}
    for e in entries:
        if e["message"] is None:
            by_path.setdefault(re.sub("/+", "/", f"/{e['output_path']}").rstrip("/"), []).append(e)
    failed = {}
    for path, group in by_path.items():
        failed |= _land_in_turn(spark, data_dir, root + path, group, descriptors)
    status = []
    for e in entries:
        message = e["message"] or failed.get((e["manifest_id"], e["ord"]))
        state, file = ("success", e["output_path"]) if message is None else ("error", e["input_path"])
        status.append((e["manifest_id"], e["ord"], state, file, message))
    return spark.createDataFrame(
        status, "manifest_id bigint, ord int, status string, file string, message string"
    )


def land_dynamic_overwrite(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Land every hires file by its folder date, replacing only the dates written.

    Writing the files one after another in path order with dynamic partition
    overwrite leaves, for each date, the last file of that date. The same
    final dataset is written here in one job: the winning file of each date
    is chosen with an aggregation, and one dynamic overwrite replaces exactly
    those dates while keeping every other date already in the dataset.
    """
    pin_utc(spark)
    output_path = output_path or workspace(spark, "land-dynamic") + "/silver/hired_employees"
    fields = D.load(spark, landed.schema_descriptors(spark, data_dir), HIRES_DESCRIPTOR)
    hires = landed.landed_hires(spark, data_dir).withColumn(
        "process_date", process_date_of(F.col("source_file")).cast("string")
    )
    if undated := hires.filter("process_date IS NULL").select("source_file").distinct().limit(5).collect():
        raise LandingError("no date folder in: " + ", ".join(r.source_file for r in undated))
    winners = hires.groupBy("process_date").agg(F.max("source_file").alias("source_file"))
    rows = hires.join(winners, ["process_date", "source_file"], "left_semi")
    bound = D.bind(rows, FILE_FIELDS["landed_hires"], fields, keep=["process_date"]).withColumn(
        "load_timestamp", F.current_timestamp()
    )
    avro.write_landed(bound, output_path, "dynamic")
    return avro.read_landed(spark, output_path, LANDED_HIRES_SCHEMA).drop("load_timestamp")


def output_name(path: str) -> str:
    """A folder name for the dataset of one file: readable, and different for different paths."""
    return re.sub(r"[^A-Za-z0-9]+", "-", path)[-80:] + "-" + hashlib.sha256(path.encode()).hexdigest()[:12]


def land_files(spark: SparkSession, paths: Sequence[str], descriptor: str, root: str) -> T.StructType:
    """Land CSV files with the fields of a JSON descriptor file, each as a dataset of its own below ``root``.

    The date folder in a file's path is its process date. All files are read in
    one scan and written in one job. A missing file, a path without a date or an
    unfit descriptor is refused before anything is written. Returns the datasets' schema.
    """
    try:
        fields = csv.read_descriptor(spark, descriptor)
    except D.InvalidDescriptor as exc:
        raise LandingError(str(exc)) from exc
    if missing := csv.missing_files(spark, paths):
        raise LandingError("file not found: " + ", ".join(missing[:5]))
    names = [f"_{i}" for i in range(len(fields))]
    outputs = spark.createDataFrame([(p, output_name(p)) for p in paths], "source_file string, output string")
    outputs = outputs.withColumn("process_date", process_date_of("source_file").cast("string"))
    if undated := outputs.filter("process_date IS NULL").limit(5).collect():
        raise LandingError("no date folder in: " + ", ".join(r.source_file for r in undated))
    lines = csv.read_lines(spark, paths, names).join(sized_broadcast(outputs), "source_file")
    bound = D.bind(lines, names, fields, keep=["output", "process_date"]).withColumn("load_timestamp", F.current_timestamp())
    avro.write_datasets(bound, root)
    return _schema_for(fields)


def land_csv_files(
    spark: SparkSession, files: dict[str, Sequence[str]], descriptors: dict[str, str], root: str | None = None
) -> DataFrame:
    """Land the CSV ``files`` of each table as its descriptor file says, and return the rows of all datasets.

    A table whose descriptor is missing or unfit lands nothing; the others do.
    """
    pin_utc(spark)
    root = (root or workspace(spark, "land-files")).rstrip("/")
    landed_rows = [spark.createDataFrame([], "table_name string, id bigint, name string, datetime timestamp_ntz, department_id bigint, job_id bigint, process_date string")]
    for table, paths in files.items():
        try:
            schema = land_files(spark, paths, descriptors.get(table, ""), f"{root}/{table}")
        except LandingError as exc:
            if not isinstance(exc.__cause__, D.InvalidDescriptor):
                raise
            warnings.warn(f"{table} lands nothing: {exc}", stacklevel=2)
            continue
        rows = avro.read_datasets(spark, f"{root}/{table}", schema).withColumn("table_name", F.lit(table))
        name = spec_for(table).name_column
        rows = rows.withColumnRenamed(name, "name") if name in rows.columns else rows
        landed_rows.append(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in landed_rows[0].columns]))
    return reduce(DataFrame.unionByName, landed_rows)
