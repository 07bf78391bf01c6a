"""Batch-insert jobs: item checks, new names, upserts, id numbering and ordered application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import cleaning, requests
from staffline.plans.loading import TABLES, Targets, bulk_targets
from staffline.plans.sqltext import BASE_CTES, instant
from staffline.session import claim, pin_utc, workspace
from staffline.sources import landed

# Tag of the rows that one run over all insert requests adds.
INSERTED = "insert-requests"


def validate_dimension_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department and job item of the distinct requests, valid when its name has 2-255 characters."""
    items = requests.dimension_items(landed.insert_requests(spark, data_dir))
    return items.select("request_id", "kind", "pos", "name", requests.name_ok(F.col("name")).alias("valid"))


VALIDATE_DIMENSION_ITEMS_SQL = """WITH r AS (SELECT DISTINCT ON (request_id) * FROM insert_requests),
i AS (
  SELECT request_id, 'department' AS kind, CAST(generate_subscripts(departments, 1) AS INT) AS pos, unnest(departments).department AS name FROM r
  UNION ALL
  SELECT request_id, 'job', CAST(generate_subscripts(jobs, 1) AS INT), unnest(jobs).job FROM r)
SELECT request_id, kind, pos, name, COALESCE(name IS NOT NULL AND length(name) BETWEEN 2 AND 255, false) AS valid FROM i"""


def validate_hire_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert rules each hire item breaks: name, datetime, department_id, job_id."""
    pin_utc(spark)
    items = requests.hire_items(landed.insert_requests(spark, data_dir))
    return items.select("request_id", "pos", "violations")


HIRE_ITEMS_CTE = f"""r AS (SELECT DISTINCT ON (request_id) * FROM insert_requests),
h0 AS (SELECT request_id, received_at, CAST(generate_subscripts(hired_employees, 1) AS INT) AS pos, unnest(hired_employees) AS h FROM r),
h AS (SELECT request_id, received_at, pos, h.name AS name, h.datetime AS dt, {instant('h.datetime')} AS instant,
        h.department_id AS department_id, h.job_id AS job_id FROM h0),
hv AS (SELECT *, list_filter([
    CASE WHEN NOT COALESCE(name IS NOT NULL AND length(name) BETWEEN 2 AND 255, false) THEN 'name' END,
    CASE WHEN instant IS NULL THEN 'datetime' END,
    CASE WHEN NOT COALESCE(department_id > 0, false) THEN 'department_id' END,
    CASE WHEN NOT COALESCE(job_id > 0, false) THEN 'job_id' END], lambda v: v IS NOT NULL) AS violations FROM h)"""

VALIDATE_HIRE_ITEMS_SQL = "WITH " + HIRE_ITEMS_CTE + " SELECT request_id, pos, violations FROM hv"


def _new_names(spark: SparkSession, data_dir: str, kind: str, existing: DataFrame) -> DataFrame:
    items = requests.dimension_items(landed.insert_requests(spark, data_dir)).filter(F.col("kind") == kind)
    return requests.first_new_names(items, existing)


def new_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names in the requests that the departments table does not hold, first occurrence winning."""
    existing = landed.landed_departments(spark, data_dir).select(F.col("department").alias("name")).filter(F.col("name").isNotNull())
    return _new_names(spark, data_dir, "department", existing).select(
        F.col("name").alias("department"), "first_request_id", "first_pos"
    )


def new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names in the requests that the jobs table does not hold, first occurrence winning."""
    existing = landed.landed_jobs(spark, data_dir).select(F.col("job").alias("name")).filter(F.col("name").isNotNull())
    return _new_names(spark, data_dir, "job", existing).select(
        F.col("name").alias("job"), "first_request_id", "first_pos"
    )


def _new_names_sql(kind: str, field: str, table: str, column: str) -> str:
    return f"""WITH r AS (SELECT DISTINCT ON (request_id) * FROM insert_requests),
i AS (SELECT request_id, received_at, CAST(generate_subscripts({field}, 1) AS INT) AS pos, unnest({field}).{column} AS name FROM r),
v AS (SELECT * FROM i WHERE name IS NOT NULL AND length(name) BETWEEN 2 AND 255),
f AS (SELECT name, request_id, pos, row_number() OVER (PARTITION BY name ORDER BY received_at, request_id, pos) AS rn FROM v)
SELECT name AS {column}, request_id AS first_request_id, pos AS first_pos FROM f
WHERE rn = 1 AND name NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)"""


NEW_DEPARTMENTS_SQL = _new_names_sql("department", "departments", "landed_departments", "department")
NEW_JOBS_SQL = _new_names_sql("job", "jobs", "landed_jobs", "job")


def _merge(spark: SparkSession, data_dir: str, kind: str, column: str, landed_dim: DataFrame, out_dir: str | None) -> DataFrame:
    target = cleaning.first_names(landed_dim, column)
    merged = requests.merge_names(target, landed.insert_requests(spark, data_dir), kind, column)
    path = (out_dir or workspace(spark, "merge-" + kind)).rstrip("/") + "/" + kind + "s"
    merged.write.mode("overwrite").parquet(claim(path))
    return spark.read.parquet(path)


def merge_new_departments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Departments table upserted with the new names of all requests, new ids consecutive."""
    return _merge(spark, data_dir, "department", "department", landed.landed_departments(spark, data_dir), out_dir)


def merge_new_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Jobs table upserted with the new names of all requests, new ids consecutive."""
    return _merge(spark, data_dir, "job", "job", landed.landed_jobs(spark, data_dir), out_dir)


def _merge_sql(field: str, table: str, column: str) -> str:
    return f"""WITH t AS (SELECT id, {column} FROM (SELECT id, {column}, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) rn
  FROM {table} WHERE id IS NOT NULL AND {column} IS NOT NULL) WHERE rn = 1),
r AS (SELECT DISTINCT ON (request_id) * FROM insert_requests),
i AS (SELECT request_id, received_at, CAST(generate_subscripts({field}, 1) AS INT) AS pos, unnest({field}).{column} AS name FROM r),
v AS (SELECT * FROM i WHERE name IS NOT NULL AND length(name) BETWEEN 2 AND 255 AND name NOT IN (SELECT {column} FROM t)),
f AS (SELECT name, received_at, request_id, pos, row_number() OVER (PARTITION BY name ORDER BY received_at, request_id, pos) AS rn FROM v),
n AS (SELECT name, row_number() OVER (ORDER BY received_at, request_id, pos) AS k FROM f WHERE rn = 1)
SELECT id, {column} FROM t
UNION ALL SELECT CAST((SELECT COALESCE(max(id), 1) FROM t) + k AS INT), name FROM n"""


MERGE_NEW_DEPARTMENTS_SQL = _merge_sql("departments", "landed_departments", "department")
MERGE_NEW_JOBS_SQL = _merge_sql("jobs", "landed_jobs", "job")


def valid_requested_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hire items of all requests numbered after the clean hires' largest id, in arrival order."""
    pin_utc(spark)
    clean = cleaning.clean_hires(landed.landed_hires(spark, data_dir))
    base = requests.id_base(clean)
    items = requests.hire_items(landed.insert_requests(spark, data_dir)).filter(F.size("violations") == 0)
    return requests.number_after(items, ["received_at", "request_id", "pos"], base)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids for every valid requested hire after the hires table's largest id."""
    return valid_requested_hires(spark, data_dir).select("request_id", "pos", "id")


ASSIGN_IDS_SQL = (
    "WITH " + BASE_CTES + ", " + HIRE_ITEMS_CTE + """
SELECT request_id, pos, (SELECT COALESCE(max(id), 1) FROM clean) + row_number() OVER (ORDER BY received_at, request_id, pos) AS id
FROM hv WHERE len(violations) = 0"""
)


def append_hires(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean hires table with every valid requested hire appended, duplicates kept.

    The clean landed lines are written first; the requested hires are then
    appended to the same table, so existing rows are never rewritten.
    """
    pin_utc(spark)
    path = (out_dir or workspace(spark, "append-hires")).rstrip("/") + "/hired_employees"
    cols = ["id", "name", "datetime", "department_id", "job_id"]
    clean = cleaning.clean_hires(landed.landed_hires(spark, data_dir)).dropDuplicates(["source_file", "line_no"])
    clean.select(*cols).write.mode("overwrite").parquet(claim(path))
    added = valid_requested_hires(spark, data_dir).select(
        "id", "name", "datetime", F.col("department_id").cast("int"), F.col("job_id").cast("int")
    )
    added.write.mode("append").parquet(path)
    return spark.read.parquet(path)


APPEND_HIRES_SQL = (
    "WITH " + BASE_CTES + ", " + HIRE_ITEMS_CTE + """
SELECT id, name, datetime, department_id, job_id FROM (SELECT DISTINCT ON (source_file, line_no) * FROM clean)
UNION ALL
SELECT (SELECT COALESCE(max(id), 1) FROM clean) + row_number() OVER (ORDER BY received_at, request_id, pos), name, instant, department_id, job_id
FROM hv WHERE len(violations) = 0"""
)


def apply_to_targets(spark: SparkSession, reqs: DataFrame, targets: Targets, tag: str = INSERTED) -> dict[str, DataFrame]:
    """Apply requests against the targets; the added rows and the outcomes become visible together.

    The requests are evaluated against the tables without what was written
    under ``tag``, so running the same requests again under the same tag
    replaces their rows instead of adding them twice.
    """
    result = requests.apply_requests(
        reqs,
        targets.read("departments", without=tag),
        targets.read("jobs", without=tag),
        last_ids={t: targets.last_id(t, without=tag) for t in TABLES},
    )
    added = {"departments": result["departments"], "jobs": result["jobs"], "hired_employees": result["hires"]}
    targets.commit({t: targets.rows(t, rows) for t, rows in added.items()} | {"outcomes": result["outcomes"]}, tag)
    return result


def apply_insert_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply all insert requests in arrival order against the migrated tables; one outcome per request."""
    pin_utc(spark)
    targets = bulk_targets(spark, data_dir, root or workspace(spark, "apply-requests"))
    apply_to_targets(spark, landed.insert_requests(spark, data_dir), targets)
    return targets.read("outcomes")


def insert_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each insert request is rejected when all requests apply in arrival order.

    One row per distinct request with the rules it breaks, in this order:
    too_many_items, invalid_department_name, invalid_job_name, invalid_hire,
    unknown_department, unknown_job; accepted requests have none. A reference
    is unknown when no department or job has that id once the request's own
    additions (and those of earlier accepted requests) are in place.
    """
    pin_utc(spark)
    targets = bulk_targets(spark, data_dir, workspace(spark, "rejections"))
    result = requests.apply_requests(
        landed.insert_requests(spark, data_dir),
        targets.read("departments"),
        targets.read("jobs"),
        last_ids={t: targets.last_id(t) for t in TABLES},
    )
    outcomes = result["outcomes"].select("request_id", "outcome")
    return outcomes.join(result["reasons"].select("request_id", "reasons"), "request_id")


def insert_batch(spark: SparkSession, data_dir: str, request_id: int | None = None, root: str | None = None) -> DataFrame:
    """Insert one request all-or-nothing and return the rows it added, by kind.

    The default request is the first one in arrival order.
    """
    pin_utc(spark)
    reqs = landed.insert_requests(spark, data_dir)
    if request_id is None:
        request_id = reqs.agg(F.min_by("request_id", F.struct("received_at", "request_id"))).first()[0]
    one = requests.distinct_requests(reqs.filter(F.col("request_id") == request_id))
    targets = bulk_targets(spark, data_dir, root or workspace(spark, "insert-batch"))
    result = apply_to_targets(spark, one, targets)
    d = result["departments"].select(
        F.lit("department").alias("kind"), "id", F.col("department").alias("name"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"), F.lit(None).cast("int").alias("department_id"), F.lit(None).cast("int").alias("job_id"),
    )
    j = result["jobs"].select(
        F.lit("job").alias("kind"), "id", F.col("job").alias("name"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"), F.lit(None).cast("int").alias("department_id"), F.lit(None).cast("int").alias("job_id"),
    )
    h = result["hires"].select(F.lit("hire").alias("kind"), "id", "name", "datetime", "department_id", "job_id")
    return d.unionByName(j).unionByName(h)

