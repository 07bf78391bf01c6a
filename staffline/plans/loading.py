"""Historical loads: landed files cleaned and appended to the three target tables.

The targets, the ledger of finished entries and the quarantine are tables of
one store: what an entry adds to each of them becomes visible with a single
record. A run that stops therefore leaves whole entries or none, and a restarted
run, in this process or another, skips what the ledger holds. Decisions come
from :mod:`staffline.operators.loads`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.instants import parse_instant, process_date_of
from staffline.operators import loads
from staffline.operators.cleaning import hire_is_clean
from staffline.operators.joins import sized_broadcast
from staffline.operators.sequence import number_rows
from staffline.session import checkpoint_root, pin_utc, small_tasks, workspace
from staffline.sources import csv, landed
from staffline.sources import descriptors as D
from staffline.sources.store import Store
from staffline.tables import MAX_NAME, SPECS

TABLES = ("departments", "jobs", "hired_employees")
LANDED_OF = {"departments": "landed_departments", "jobs": "landed_jobs", "hired_employees": "landed_hires"}
NAME_OF = {"departments": "department", "jobs": "job", "hired_employees": "name"}

TARGET_SCHEMAS = {
    "departments": T.StructType([T.StructField("id", T.LongType()), T.StructField("department", T.StringType())]),
    "jobs": T.StructType([T.StructField("id", T.LongType()), T.StructField("job", T.StringType())]),
    "hired_employees": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("department_id", T.LongType()),
            T.StructField("job_id", T.LongType()),
        ]
    ),
}

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("added_departments", T.IntegerType()),
        T.StructField("added_jobs", T.IntegerType()),
        T.StructField("added_hires", T.IntegerType()),
        T.StructField("first_hire_id", T.LongType()),
    ]
)

LOAD_SEQ = T.StructField("load_seq", T.LongType())

# The lines of a table as they were landed, by table name.
Lines = Callable[[str], DataFrame]


ENTRIES = "seq bigint, table_name string, file string, ok boolean, message string"


class Interrupted(RuntimeError):
    """Raised when a run is stopped on purpose inside an entry."""


class Targets(Store):
    """The three target tables, and the ledger, quarantine and request outcomes that change with them."""

    def __init__(self, spark: SparkSession, root: str):
        small_tasks(spark)
        schemas = {t: T.StructType(TARGET_SCHEMAS[t].fields + [LOAD_SEQ]) for t in TABLES}
        schemas |= {quarantine_of(t): QUARANTINE_SCHEMA for t in TABLES}
        super().__init__(spark, root, schemas | {"ledger": LEDGER_SCHEMA, "outcomes": OUTCOME_SCHEMA})

    def read_parts(self, table: str, parts: list[dict]) -> DataFrame:
        return super().read_parts(table, parts).drop("load_seq")

    def with_loads(self, table: str) -> DataFrame:
        """The rows of a target with the ``load_seq`` of the entry that brought them."""
        return super().read_parts(table, self.parts(table))

    def rows(self, table: str, added: DataFrame, load_seq: int | None = None) -> DataFrame:
        """Rows for a target, with the entry that brought them (none for other work)."""
        return added.withColumn("load_seq", F.lit(load_seq).cast("bigint"))

    def append(self, table: str, added: DataFrame, load_seq: int | None = None) -> None:
        self.commit({table: self.rows(table, added, load_seq)}, f"append-{uuid.uuid4().hex}")

    def finished(self) -> DataFrame:
        """The entries recorded so far."""
        return self.read("ledger")


def quarantine_of(table: str) -> str:
    return f"quarantine_{table}"


def landed_lines(spark: SparkSession, data_dir: str) -> Lines:
    """The landed tables of a folder."""
    return lambda table: landed.read_table(spark, data_dir, LANDED_OF[table])


def cleaned_rows(lines: Lines, table: str) -> DataFrame:
    """Landed lines of ``table`` bound to its columns and cleaned by its rule.

    Columns: source_file, line_no, table_name, id, name, datetime, department_id, job_id,
    and the ``seq`` of the entry if the lines have one.
    """
    df = lines(table)
    name = NAME_OF[table]
    entry = ["seq"] if "seq" in df.columns else []
    if table == "hired_employees":
        bound = df.select(
            "source_file",
            "line_no",
            F.col("id").cast("bigint").alias("id"),
            F.col("name"),
            F.explode(F.array(parse_instant(F.col("datetime")))).alias("datetime"),  # a filter on it does not parse again
            F.col("department_id").cast("bigint").alias("department_id"),
            F.col("job_id").cast("bigint").alias("job_id"),
            *entry,
        ).filter(hire_is_clean())
    else:
        bound = df.filter(F.col(name).isNotNull()).select(
            "source_file",
            "line_no",
            F.col("id").cast("bigint").alias("id"),
            F.col(name).alias("name"),
            F.lit(None).cast("timestamp_ntz").alias("datetime"),
            F.lit(None).cast("bigint").alias("department_id"),
            F.lit(None).cast("bigint").alias("job_id"),
            *entry,
        )
    return bound.withColumn("table_name", F.lit(table))


def _entry_rows(lines: Lines, entries: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Cleaned rows of each ok entry, tagged with the entry's seq; lines of other files are not parsed."""
    keys = sized_broadcast(entries.filter(F.col("ok")).select("seq", "table_name", F.col("file").alias("source_file")))

    def wanted(table: str) -> DataFrame:
        return lines(table).withColumn("table_name", F.lit(table)).join(keys, ["table_name", "source_file"])

    return reduce(DataFrame.unionByName, [cleaned_rows(wanted, t) for t in tables])


def _to_target(rows: DataFrame, table: str) -> DataFrame:
    cols = {
        "departments": [F.col("id"), F.col("name").alias("department")],
        "jobs": [F.col("id"), F.col("name").alias("job")],
        "hired_employees": [F.col(c) for c in ("id", "name", "datetime", "department_id", "job_id")],
    }[table]
    return rows.filter(F.col("table_name") == table).select(*cols, F.col("seq").alias("load_seq"))


def run_entries(
    lines: Lines,
    entries: DataFrame,
    targets: Targets,
    stop_inside: int | None = None,
    tables: Sequence[str] = TABLES,
    facts: Callable[[DataFrame], dict] = lambda loaded: {},
) -> DataFrame:
    """Decide every entry, then write what the loaded ones add and record all of them.

    Entries already in the ledger are not run again; what they loaded counts as
    loaded before. With ``stop_inside`` the run
    stops (raising :class:`Interrupted`) inside the entry of that seq, after its
    rows were written and before it was recorded. ``facts`` gives values
    to store together with the loaded entries. Returns the whole ledger.
    """
    checkpoint_root(targets.spark)
    finished = targets.finished()
    todo = entries.join(sized_broadcast(finished.select("seq")), "seq", "left_anti")
    lo, hi = todo.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return finished
    if stop_inside is not None:  # no decision depends on later entries, and this run never gets to them
        todo = todo.filter(F.col("seq") <= stop_inside)
    rows = _entry_rows(lines, todo, tables)
    preloaded = {t: targets.read(t).select("id") for t in TABLES if targets.parts(t)}
    todo = todo.select("seq", "file").join(loads.resolve(todo, rows, preloaded, finished.filter(F.col("status") == loads.LOADED)), "seq").checkpoint()
    run = targets.fact("runs", 0) + 1
    for first, last in [(lo, hi)] if stop_inside is None else [(lo, stop_inside - 1), (stop_inside, stop_inside)]:
        if first > last:
            continue
        targets.publish({}, runs=run, started=targets.fact("started", []) + [[first, last]])
        chunk = todo.filter(F.col("seq").between(first, last))
        loaded = chunk.filter(F.col("status") == loads.LOADED)
        added = _entry_rows(lines, loaded.withColumn("ok", F.lit(True)), tables)
        tag = f"entries-{first}-{last}-{run}"
        staged = {t: targets.stage(t, _to_target(added, t), tag) for t in tables}
        if last == stop_inside:
            raise Interrupted(f"stopped inside entry {stop_inside}")
        staged["ledger"] = targets.stage("ledger", _recorded(chunk, targets, run), tag)
        targets.publish(staged, **facts(loaded))
    return targets.finished()


def _recorded(chunk: DataFrame, targets: Targets, run: int) -> DataFrame:
    """Ledger rows of decided entries: what each added, in which run, and how often it was started."""
    attempts = sum((F.col("seq").between(a, b).cast("int") for a, b in targets.fact("started", [])), F.lit(0))
    added = F.when(F.col("status") == loads.LOADED, F.col("rows")).otherwise(0)
    return chunk.select(
        "seq", "table_name", "file", "status", "message", added.alias("rows_loaded"),
        F.lit(run).alias("run"), attempts.alias("attempts"), F.current_timestamp().alias("finished_at"),
    )


def bulk_entries(lines: Lines, tables: Sequence[str] = TABLES) -> DataFrame:
    """Every landed file as an entry: departments, then jobs, then hires, by path."""
    parts = [
        lines(t).select(F.lit(rank).alias("rank"), F.lit(t).alias("table_name"), F.col("source_file").alias("file")).distinct()
        for rank, t in enumerate(tables)
    ]
    numbered = number_rows(reduce(DataFrame.unionByName, parts), ["rank", "file"], "seq")
    return numbered.select("seq", "table_name", "file", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("message"))


def quarantine_lines(lines: Lines, table: str, refused: DataFrame) -> DataFrame:
    """The unchanged lines of refused files (``file``, ``message``), with the reason."""
    files = sized_broadcast(refused.filter(F.col("table_name") == table).select(F.col("file").alias("source_file"), F.col("message").alias("reason")))
    found = lines(table).join(files, "source_file").withColumnRenamed(NAME_OF[table], "name")
    return found.select(*[
        F.col(c).alias(c) if c in found.columns else F.lit(None).alias(c) for c in QUARANTINE_SCHEMA.fieldNames()
    ])


def load_all(
    lines: Lines, targets: Targets, quarantine: bool = True, tables: Sequence[str] = TABLES, entries: DataFrame | None = None
) -> DataFrame:
    """Load every file of ``lines``, parents first; returns one ledger row per file.

    With ``quarantine`` the lines of refused files are kept, unchanged, in the
    quarantine tables.
    """
    checkpoint_root(targets.spark)
    entries = (bulk_entries(lines, tables) if entries is None else entries).checkpoint()
    ledger = run_entries(lines, entries, targets, tables=tables)
    status = entries.select("seq", "table_name", "file").join(ledger.drop("table_name", "file"), "seq")
    if quarantine:
        refused = status.filter(F.col("status") == loads.REFUSED)
        targets.commit({quarantine_of(t): quarantine_lines(lines, t, refused) for t in tables}, "refused-files")
    return status


def bulk_load_all(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Initial migration of every landed file, parents first, with one status row per file."""
    pin_utc(spark)
    lines = landed_lines(spark, data_dir)
    status = load_all(lines, Targets(spark, root or workspace(spark, "bulk-load")))
    read = reduce(DataFrame.unionByName, [
        lines(t).groupBy(F.lit(t).alias("table_name"), F.col("source_file").alias("file")).agg(F.count(F.lit(1)).alias("rows_read"))
        for t in TABLES
    ])
    return status.join(read, ["table_name", "file"]).select("table_name", "file", "status", "rows_read", "rows_loaded")


def bulk_targets(spark: SparkSession, data_dir: str, root: str | None = None, tables: Sequence[str] = TABLES) -> Targets:
    """Targets as the initial migration leaves them (or only some of the tables, parents included)."""
    pin_utc(spark)
    targets = Targets(spark, root or workspace(spark, "bulk-load"))
    load_all(landed_lines(spark, data_dir), targets, quarantine=False, tables=tables)
    return targets


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical-load manifest entries in (manifest_id, ord) order with their static checks."""
    req = landed.load_requests(spark, data_dir).dropDuplicates(["manifest_id", "ord"])
    numbered = number_rows(req, ["manifest_id", "ord"], "seq")
    files = None
    for t in TABLES:
        part = landed.read_table(spark, data_dir, LANDED_OF[t]).select(
            F.lit(t).alias("f_table"), F.col("source_file").alias("input_path")
        ).distinct()
        files = part if files is None else files.unionByName(part)
    files = files.withColumn("file_found", F.lit(True))
    desc = D.validate(landed.schema_descriptors(spark, data_dir)).drop("fields").join(
        landed.schema_descriptors(spark, data_dir), "schema_path"
    )
    expected = {t: [(c, k) for c, k in SPECS[t].fields] for t in TABLES}
    shape = F.transform(F.col("fields"), lambda f: F.struct(f["name"].alias("n"), f["type"].alias("k")))
    matches = F.lit(False)
    for t, cols in expected.items():
        want = F.array(*[F.struct(F.lit(c).alias("n"), F.lit(k).alias("k")) for c, k in cols])
        matches = F.when(F.col("table_name") == t, shape == want).otherwise(matches)
    joined = (
        numbered.join(files, (numbered.table_name == files.f_table) & (numbered.input_path == files.input_path), "left")
        .drop(files.input_path)
        .join(sized_broadcast(desc.select("schema_path", "valid", "error", "fields")), "schema_path", "left")
    )
    message = (
        F.when(~F.col("table_name").isin(*TABLES), F.concat(F.lit("unknown table "), F.coalesce(F.col("table_name"), F.lit("NULL"))))
        .when(F.col("process_date").isNull(), F.lit("process_date is missing"))
        .when(F.col("valid").isNull(), F.concat(F.lit("no descriptor at "), F.col("schema_path")))
        .when(~F.col("valid"), F.concat(F.lit("invalid descriptor: "), F.col("error")))
        .when(~matches, F.lit("descriptor columns differ from the table's"))
        .when(F.col("file_found").isNull(), F.concat(F.lit("file not found: "), F.col("input_path")))
    )
    return joined.select(
        "seq", "manifest_id", "ord", "table_name", F.col("input_path").alias("file"),
        message.isNull().alias("ok"), message.alias("message"),
    )


def load_historical_many(
    spark: SparkSession, data_dir: str, root: str | None = None, stop_inside: int | None = None
) -> DataFrame:
    """Run every historical-load manifest entry in order from empty targets; one status per entry."""
    pin_utc(spark)
    targets = Targets(spark, root or workspace(spark, "historical-load"))
    entries = manifest_entries(spark, data_dir).checkpoint()
    ledger = run_entries(landed_lines(spark, data_dir), entries, targets, stop_inside=stop_inside)
    return manifest_status(entries, ledger)


def manifest_status(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    ok = F.col("status") == loads.LOADED
    return entries.select("seq", "manifest_id", "ord", "file").join(ledger.select("seq", "status", "message"), "seq").select(
        "manifest_id",
        "ord",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "file",
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("message")).alias("message"),
    )


def resume_historical_load(spark: SparkSession, data_dir: str, root: str | None = None, stop_inside: int = 2) -> DataFrame:
    """A historical-load run stopped inside an entry and restarted to the end.

    The restart skips the entries that the ledger holds and loads the
    interrupted one and the rest; what the stopped run had written of it stays invisible.
    """
    root = root or workspace(spark, "resumed-load")
    try:
        load_historical_many(spark, data_dir, root, stop_inside)
    except Interrupted:
        pass
    return load_historical_many(spark, data_dir, root)


def load_run_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The record of a historical-load run that was stopped halfway and restarted: one row per entry.

    Departments and jobs are migrated first; the manifests then run against
    them. The first run stops inside the middle entry. Each row tells what the
    entry added, in which run it ended, how often it was started and when it was recorded.
    """
    pin_utc(spark)
    targets = bulk_targets(spark, data_dir, root or workspace(spark, "audited-load"), tables=("departments", "jobs"))
    done = targets.finished().agg(F.max("seq")).first()[0] or 0
    entries = manifest_entries(spark, data_dir).withColumn("seq", F.col("seq") + done).checkpoint()
    lines, middle = landed_lines(spark, data_dir), done + -(-entries.count() // 2)
    first_run = targets.fact("runs", 0)
    try:
        run_entries(lines, entries, targets, stop_inside=middle)
    except Interrupted:
        pass
    ledger = run_entries(lines, entries, targets)
    ok = F.col("status") == loads.LOADED
    return entries.select("seq", "manifest_id", "ord", "table_name", F.col("file").alias("input_path")).join(ledger.drop("table_name", "file"), "seq").select(
        "manifest_id", "ord", "table_name", "input_path", F.when(ok, "success").otherwise("error").alias("status"), "rows_loaded",
        (F.col("run") - first_run).alias("run"), "attempts", F.when(~ok, F.col("message")).alias("message"), "finished_at",
    )


def load_historical(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "hired_employees",
    input_path: str | None = None,
    schema_path: str = "schemas/employees_schema.json",
    root: str | None = None,
) -> DataFrame:
    """Load one landed file into its target and return the target's rows afterwards.

    The parents are the departments and jobs as the initial migration leaves
    them; the hires target starts empty. The default file is the first hires
    file by path. An unknown table, an unfit descriptor or a missing file is
    refused before anything is written.
    """
    pin_utc(spark)
    if table_name not in TABLES:
        raise ValueError(f"unknown table {table_name!r}")
    desc_fields = D.load(spark, landed.schema_descriptors(spark, data_dir), schema_path)
    if [(f.name, f.type) for f in desc_fields] != list(SPECS[table_name].fields):
        raise D.InvalidDescriptor(f"{schema_path}: columns differ from {table_name}")
    lines = landed.read_table(spark, data_dir, LANDED_OF[table_name]).select("source_file")
    if input_path is None:
        input_path = lines.agg(F.min("source_file")).first()[0]
    elif lines.filter(F.col("source_file") == input_path).isEmpty():
        raise FileNotFoundError(f"no landed file {input_path}")
    targets = Targets(spark, root or workspace(spark, "single-load"))
    parents = [t for t in ("departments", "jobs") if t != table_name]
    load_all(landed_lines(spark, data_dir), targets, quarantine=False, tables=parents)
    seq = (targets.finished().agg(F.max("seq")).first()[0] or 0) + 1
    entries = spark.createDataFrame([(seq, table_name, input_path, True, None)], ENTRIES)
    run_entries(landed_lines(spark, data_dir), entries, targets, tables=[table_name])
    return targets.read(table_name)


def incremental_load(
    spark: SparkSession, data_dir: str, watermark: str = "2023-12-31", root: str | None = None
) -> DataFrame:
    """Load hires files dated after the stored watermark and return the rows appended.

    The first call sets up targets holding every dimension file and every
    hires file dated up to ``watermark`` that loads cleanly, and stores the
    watermark; each call then loads newer files and advances it.
    """
    pin_utc(spark)
    targets = Targets(spark, root or workspace(spark, "incremental"))
    if targets.fact("watermark") is None:
        entries = _dated_hires_entries(spark, data_dir, None, watermark)
        run_entries(landed_lines(spark, data_dir), entries, targets, facts=lambda loaded: {"watermark": watermark})
    return incremental_step(spark, data_dir, targets)


def incremental_step(spark: SparkSession, data_dir: str, targets: Targets) -> DataFrame:
    """One incremental run against existing targets; returns the rows it appended.

    The rows, the ledger and the new watermark become visible together, so a
    run that stops before that is repeated from the old watermark.
    """
    before = targets.finished().agg(F.max("seq")).first()[0] or 0
    entries = _dated_hires_entries(spark, data_dir, targets.fact("watermark"), None, first_seq=before + 1, dims=False)
    known = {part["folder"] for part in targets.parts("hired_employees")}

    def newest(loaded: DataFrame) -> dict:
        dated = entries.join(loaded.select("seq"), "seq", "left_semi").agg(F.max(process_date_of(F.col("file"))))
        date = dated.first()[0]
        return {} if date is None else {"watermark": date.isoformat()}

    run_entries(landed_lines(spark, data_dir), entries, targets, tables=["hired_employees"], facts=newest)
    return targets.read_parts("hired_employees", [p for p in targets.parts("hired_employees") if p["folder"] not in known])


def _dated_hires_entries(
    spark: SparkSession, data_dir: str, after: str | None, until: str | None, first_seq: int = 1, dims: bool = True
) -> DataFrame:
    files = None
    ranks = (("departments", 0), ("jobs", 1)) if dims else ()
    for t, rank in ranks:
        part = landed.read_table(spark, data_dir, LANDED_OF[t]).select(
            F.lit(rank).alias("rank"), F.lit(t).alias("table_name"), F.col("source_file").alias("file")
        ).distinct()
        files = part if files is None else files.unionByName(part)
    hires = landed.landed_hires(spark, data_dir).select(
        F.lit(2).alias("rank"), F.lit("hired_employees").alias("table_name"), F.col("source_file").alias("file")
    ).distinct().checkpoint()  # else Spark takes the date from the path of every line
    d = process_date_of(F.col("file"))
    undated = [r.file for r in hires.filter(d.isNull()).limit(5).collect()]
    if undated:
        raise ValueError(f"hire files without a date folder: {', '.join(undated)}")
    if after is not None:
        hires = hires.filter(d > F.lit(after).cast("date"))
    if until is not None:
        hires = hires.filter(d <= F.lit(until).cast("date"))
    files = hires if files is None else files.unionByName(hires)
    numbered = number_rows(files, ["rank", "file"], "seq").withColumn("seq", F.col("seq") + first_seq - 1)
    return numbered.select(
        "seq", "table_name", "file", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("message")
    ).checkpoint()


def table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of departments, jobs and hires in one shape: columns that a table lacks are NULL."""
    parts = []
    for table, rows in tables.items():
        rows = rows.withColumnRenamed(NAME_OF[table], "name").withColumn("table_name", F.lit(table))
        columns = ("table_name", *TARGET_SCHEMAS["hired_employees"].fieldNames())
        parts.append(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def csv_lines(spark: SparkSession, files: dict[str, Sequence[str]]) -> Lines:
    """The lines of CSV files in the shape of landed tables; they have no line numbers."""

    def lines(table: str) -> DataFrame:
        columns = [c for c, _ in SPECS[table].fields]
        text = csv.read_lines(spark, files.get(table, []), columns)
        typed = [D.convert(F.col(c), k).alias(c) if k == "integer" else F.col(c) for c, k in SPECS[table].fields]
        return text.select(*typed, "source_file", F.lit(None).cast("int").alias("line_no"))

    return lines


def load_csv_files(
    spark: SparkSession, files: dict[str, Sequence[str]], descriptors: dict[str, str], root: str | None = None
) -> DataFrame:
    """Migrate CSV ``files`` into the three tables, parents first, and return the tables' rows.

    ``files`` and ``descriptors`` give the CSV paths and the JSON descriptor path
    by table. A missing file, and every file of a table whose descriptor is
    missing or differs from the table, is refused like one that breaks the load rules.
    """
    pin_utc(spark)
    targets = Targets(spark, root or workspace(spark, "load-files"))
    entries, present = [], {}
    for table in TABLES:
        problem = None
        try:
            fields = csv.read_descriptor(spark, descriptors.get(table, ""))
            if [(f.name, f.type) for f in fields] != list(SPECS[table].fields):
                problem = "descriptor columns differ from the table's"
        except D.InvalidDescriptor as exc:
            problem = f"invalid descriptor: {exc}"
        paths = sorted(set(files.get(table, [])))
        missing = set(csv.missing_files(spark, paths))
        present[table] = [p for p in paths if p not in missing]
        for path in paths:
            message = "file not found" if path in missing else problem
            entries.append((len(entries) + 1, table, path, message is None, message))
    load_all(csv_lines(spark, present), targets, entries=spark.createDataFrame(entries, ENTRIES))
    return table_rows({t: targets.read(t) for t in TABLES})


def salvaged(lines: DataFrame, table: str, targets: Targets, parents: dict[str, DataFrame]) -> DataFrame:
    """Quarantined lines with the first ``reason`` that keeps each out of its table; NULL for those that may enter.

    Of several lines that could take an id, the first by file and line number does.
    """
    once = lines.dropDuplicates(["source_file", "line_no"]).drop("reason").withColumn("instant", parse_instant("datetime"))
    hire = table == "hired_employees"
    clean = hire_is_clean("instant") if hire else F.col("name").isNotNull()
    reason = F.when(~clean, "dropped").when(F.col("id").isNull(), "id_missing").when(F.length("name") > MAX_NAME, "name_too_long")
    for column, parent in (("department_id", "departments"), ("job_id", "jobs")) if hire else ():
        known = parents[parent].select(F.col("id").alias(column)).distinct().withColumn(f"has_{column}", F.lit(True))
        once = once.join(sized_broadcast(known), column, "left")
        reason = reason.when(F.col(column).isNotNull() & F.col(f"has_{column}").isNull(), column.replace("_id", "_unknown"))
    judged = once.withColumn("reason", reason).checkpoint()
    place = F.struct("source_file", "line_no")
    able = judged.filter("reason IS NULL").groupBy("id").agg(F.min(place).alias("first"))
    able = able.join(targets.read(table).select("id"), "id", "left_anti")
    taken = F.when(F.col("first").isNull() | (F.col("first") != place), "id_taken")
    return judged.join(able, "id", "left").withColumn("reason", F.coalesce("reason", taken)).drop("first")


def salvage(targets: Targets) -> DataFrame:
    """Load the good lines of the quarantine and keep the others there with their reasons; one row per line.

    The three tables and the quarantine change together. A second call adds nothing.
    """
    checkpoint_root(targets.spark)
    added, kept, report = {}, {}, []
    parents = {}
    for table in TABLES:
        lines = salvaged(targets.read(quarantine_of(table)), table, targets, parents).checkpoint()
        good = lines.filter("reason IS NULL").drop("datetime").withColumnRenamed("instant", "datetime")
        rows = good.withColumnRenamed("name", NAME_OF[table]).select(TARGET_SCHEMAS[table].fieldNames())
        parents[table] = targets.read(table).select("id").unionByName(rows.select("id"))
        added[table] = targets.rows(table, rows)
        kept[quarantine_of(table)] = lines.filter("reason IS NOT NULL")
        report.append(lines.select(F.lit(table).alias("table_name"), "source_file", "line_no", "id", "reason"))
    targets.commit(added | kept, f"salvage-{uuid.uuid4().hex}", replace=list(kept))
    return reduce(DataFrame.unionByName, report)


def salvage_refused_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Migrate every landed file, then load the good lines of those that were refused whole."""
    pin_utc(spark)
    targets = Targets(spark, root or workspace(spark, "salvage"))
    load_all(landed_lines(spark, data_dir), targets)
    return salvage(targets)
