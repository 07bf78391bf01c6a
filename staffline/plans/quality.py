"""Data-quality jobs over the landed tables: cleaning, line analyses and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.instants import process_date_of
from staffline.operators import checks, cleaning, lines
from staffline.plans.sqltext import instant, with_base
from staffline.session import claim, pin_utc, workspace
from staffline.sources import landed


def _landed(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return (
        landed.landed_departments(spark, data_dir),
        landed.landed_jobs(spark, data_dir),
        landed.landed_hires(spark, data_dir),
    )


def clean_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed department lines that have a name, values unchanged."""
    return cleaning.clean_departments(landed.landed_departments(spark, data_dir))


CLEAN_DEPARTMENTS_SQL = "SELECT id, department, source_file, line_no FROM landed_departments WHERE department IS NOT NULL"


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed job lines that have a name, values unchanged."""
    return cleaning.clean_jobs(landed.landed_jobs(spark, data_dir))


CLEAN_JOBS_SQL = "SELECT id, job, source_file, line_no FROM landed_jobs WHERE job IS NOT NULL"


def clean_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed hire lines with a parsed instant and a name under 255 characters."""
    _, _, hires = _landed(spark, data_dir)
    return cleaning.clean_hires(hires)


CLEAN_HIRES_SQL = with_base("SELECT * FROM clean")


def parse_hire_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed hire line's datetime text with its UTC instant or NULL."""
    _, _, hires = _landed(spark, data_dir)
    return lines.parse_hire_instants(hires)


PARSE_HIRE_INSTANTS_SQL = f"SELECT source_file, line_no, datetime, {instant('datetime')} AS instant FROM landed_hires"


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed hire lines read more than once."""
    return lines.duplicate_lines(landed.landed_hires(spark, data_dir))


DUPLICATE_LINES_SQL = """SELECT source_file, line_no, count(*) AS copies FROM landed_hires
GROUP BY 1, 2 HAVING count(*) > 1"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of landed hire files with exactly the same lines."""
    return lines.resent_files(landed.landed_hires(spark, data_dir))


RESENT_FILES_SQL = """WITH t AS (SELECT DISTINCT source_file, line_no, id, name, datetime, department_id, job_id FROM landed_hires),
n AS (SELECT source_file, count(*) AS n, count(DISTINCT line_no) AS lines FROM t GROUP BY 1),
m AS (SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS matched
  FROM t a JOIN t b ON a.source_file < b.source_file AND a.line_no IS NOT DISTINCT FROM b.line_no
   AND a.id IS NOT DISTINCT FROM b.id AND a.name IS NOT DISTINCT FROM b.name
   AND a.datetime IS NOT DISTINCT FROM b.datetime AND a.department_id IS NOT DISTINCT FROM b.department_id
   AND a.job_id IS NOT DISTINCT FROM b.job_id GROUP BY 1, 2)
SELECT m.file_a, m.file_b, na.lines FROM m JOIN n na ON na.source_file = m.file_a JOIN n nb ON nb.source_file = m.file_b
WHERE m.matched = na.n AND m.matched = nb.n"""


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire ids carried by lines with different content."""
    return lines.id_conflicts(landed.landed_hires(spark, data_dir))


ID_CONFLICTS_SQL = """WITH l AS (SELECT DISTINCT source_file, line_no, id, name, datetime, department_id, job_id
  FROM landed_hires WHERE id IS NOT NULL),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, name, datetime, department_id, job_id FROM l) GROUP BY id)
SELECT v.id, v.versions, c.lines FROM v JOIN (SELECT id, count(*) AS lines FROM l GROUP BY id) c USING (id)
WHERE v.versions > 1"""


def dedupe_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean landed line per hire id, the earliest line winning."""
    _, _, hires = _landed(spark, data_dir)
    return lines.dedupe_hires(hires)


DEDUPE_HIRES_SQL = with_base(
    """SELECT id, name, datetime, department_id, job_id, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn FROM clean WHERE id IS NOT NULL)
WHERE rn = 1"""
)


LAG_CTE = f"""lag AS (
  SELECT source_file, line_no, id, instant,
    CAST(regexp_extract(source_file, '(^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})(/|$)', 2) AS DATE) AS process_date,
    CAST(floor(date_diff('microsecond', instant,
      CAST(CAST(regexp_extract(source_file, '(^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})(/|$)', 2) AS DATE) AS TIMESTAMP)) / 86400000000.0) AS INT) AS lag_days
  FROM (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, id, {instant('datetime')} AS instant FROM landed_hires)
)"""


def late_hires(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Hire lines whose instant lies more than ``max_lag_days`` before their file's date."""
    _, _, hires = _landed(spark, data_dir)
    return lines.late_hires(hires, max_lag_days)


LATE_HIRES_SQL = "WITH " + LAG_CTE + " SELECT source_file, line_no, id, instant, process_date, lag_days FROM lag WHERE lag_days > 30"


def arrival_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed hires file, how far its instants lie before its process date."""
    _, _, hires = _landed(spark, data_dir)
    return lines.arrival_lag_by_file(hires)


ARRIVAL_LAG_BY_FILE_SQL = "WITH " + LAG_CTE + """ SELECT source_file, any_value(process_date) AS process_date,
  count(*) AS lines, count(instant) AS parsed, min(lag_days) AS min_lag, max(lag_days) AS max_lag,
  count(*) FILTER (WHERE lag_days > 30) AS late,
  count(*) FILTER (WHERE instant > CAST(process_date AS TIMESTAMP)) AS future
FROM lag GROUP BY source_file"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of arrival lag in days."""
    _, _, hires = _landed(spark, data_dir)
    return lines.approx_lag_quantiles(hires)


def audit_columns(
    spark: SparkSession, data_dir: str, process_date: str = "2024-12-31", loaded_at=None
) -> DataFrame:
    """Every landed hire row with a constant process date and one load timestamp."""
    _, _, hires = _landed(spark, data_dir)
    return lines.with_audit(hires, process_date, loaded_at)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned landed lines that would break NOT NULL ids or the 255-character limit."""
    depts, jobs, hires = _landed(spark, data_dir)
    return (
        checks.column_violations(cleaning.clean_departments(depts), "departments", "department")
        .unionByName(checks.column_violations(cleaning.clean_jobs(jobs), "jobs", "job"))
        .unionByName(checks.column_violations(cleaning.clean_hires(hires), "hired_employees", "name"))
    )


CHECK_COLUMNS_SQL = with_base(
    """, c AS (
  SELECT 'departments' AS table_name, source_file, line_no, id, department AS nm FROM landed_departments WHERE department IS NOT NULL
  UNION ALL SELECT 'jobs', source_file, line_no, id, job FROM landed_jobs WHERE job IS NOT NULL
  UNION ALL SELECT 'hired_employees', source_file, line_no, id, name FROM clean)
SELECT DISTINCT table_name, source_file, line_no, 'id_null' AS rule FROM c WHERE id IS NULL
UNION SELECT DISTINCT table_name, source_file, line_no, 'name_too_long' FROM c WHERE length(nm) > 255"""
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire ids that are NULL or repeated among the cleaned landed hires."""
    _, _, hires = _landed(spark, data_dir)
    return checks.primary_key_problems(cleaning.clean_hires(hires))


CHECK_PRIMARY_KEY_SQL = with_base(
    """SELECT id, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS problem,
  count(*) AS rows, count(DISTINCT source_file) AS files
FROM clean GROUP BY id HAVING id IS NULL OR count(*) > 1"""
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of clean hires to departments or jobs that do not exist."""
    depts, jobs, hires = _landed(spark, data_dir)
    return checks.orphan_references_all(
        cleaning.clean_hires(hires),
        {"department_id": checks.parent_ids(depts, "department"), "job_id": checks.parent_ids(jobs, "job")},
    )


CHECK_FOREIGN_KEYS_SQL = with_base(
    """SELECT 'department_id' AS fk, department_id AS value, count(*) AS rows FROM clean
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM landed_departments WHERE id IS NOT NULL AND department IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'job_id', job_id, count(*) FROM clean
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM landed_jobs WHERE id IS NOT NULL AND job IS NOT NULL)
GROUP BY 2"""
)


def _reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    depts, jobs, hires = _landed(spark, data_dir)
    return checks.hire_line_reasons(
        hires, checks.parent_ids(depts, "department"), checks.parent_ids(jobs, "job")
    )


def quarantine_hires(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed hire lines a clean load would drop or refuse, with every reason.

    The quarantine (raw line values plus reasons) is written as Parquet under
    ``out_dir``; the result is read back from what was written.
    """
    target = (out_dir or workspace(spark, "quarantine")).rstrip("/") + "/quarantine_hires"
    flagged = _reasons(spark, data_dir).filter(F.size("reasons") > 0)
    flagged.write.mode("overwrite").parquet(claim(target))
    return spark.read.parquet(target).select("source_file", "line_no", "id", "reasons")


QUARANTINE_REASONS_CTE = f"""l AS (SELECT DISTINCT ON (source_file, line_no) * FROM landed_hires),
r AS (
  SELECT l.source_file, l.line_no, l.id, list_filter([
    CASE WHEN l.name IS NULL THEN 'name_missing' END,
    CASE WHEN length(l.name) >= 255 THEN 'name_too_long' END,
    CASE WHEN {instant('l.datetime')} IS NULL THEN 'datetime_invalid' END,
    CASE WHEN l.id IS NULL THEN 'id_missing' END,
    CASE WHEN l.id IN (SELECT id FROM l WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) THEN 'id_repeated' END,
    CASE WHEN l.department_id IS NOT NULL AND l.department_id NOT IN
      (SELECT id FROM landed_departments WHERE id IS NOT NULL AND department IS NOT NULL) THEN 'department_unknown' END,
    CASE WHEN l.job_id IS NOT NULL AND l.job_id NOT IN
      (SELECT id FROM landed_jobs WHERE id IS NOT NULL AND job IS NOT NULL) THEN 'job_unknown' END
  ], lambda x: x IS NOT NULL) AS reasons FROM l
)"""

QUARANTINE_HIRES_SQL = "WITH " + QUARANTINE_REASONS_CTE + " SELECT * FROM r WHERE len(reasons) > 0"


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed hires file and reason, how many distinct lines break that rule."""
    return checks.file_quality_summary(_reasons(spark, data_dir))


FILE_QUALITY_SUMMARY_SQL = "WITH " + QUARANTINE_REASONS_CTE + """
SELECT source_file, reason, count(*) AS lines FROM (SELECT source_file, unnest(reasons) AS reason FROM r) GROUP BY 1, 2"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its table, process date, line count and id range."""
    depts, jobs, hires = _landed(spark, data_dir)
    union = (
        depts.select(F.lit("departments").alias("table_name"), "source_file", "line_no", F.col("id").cast("bigint").alias("id"))
        .unionByName(jobs.select(F.lit("jobs").alias("table_name"), "source_file", "line_no", F.col("id").cast("bigint").alias("id")))
        .unionByName(hires.select(F.lit("hired_employees").alias("table_name"), "source_file", "line_no", F.col("id").cast("bigint").alias("id")))
    )
    # Line numbers are told apart as bits of 64-line blocks: a task keeps a group for each block, not for each line.
    line = F.expr("shiftleft(1L, line_no & 63)")
    blocks = union.groupBy("source_file", "table_name", F.shiftright("line_no", 6).alias("block")).agg(
        F.bit_or(line).alias("seen"),
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )
    return blocks.groupBy("source_file", "table_name").agg(
        F.coalesce(F.sum(F.bit_count("seen")), F.lit(0)).alias("lines"),
        F.sum("rows").alias("rows"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.sum("null_ids").alias("null_ids"),
    ).select(
        "source_file", "table_name", process_date_of(F.col("source_file")).alias("process_date"),
        "lines", "rows", "min_id", "max_id", "null_ids",
    )


FILE_INVENTORY_SQL = """WITH u AS (
  SELECT 'departments' AS table_name, source_file, line_no, CAST(id AS BIGINT) AS id FROM landed_departments
  UNION ALL SELECT 'jobs', source_file, line_no, CAST(id AS BIGINT) FROM landed_jobs
  UNION ALL SELECT 'hired_employees', source_file, line_no, id FROM landed_hires)
SELECT source_file, table_name,
  CAST(regexp_extract(source_file, '(^|/)(\\d{4}-\\d{2}-\\d{2})(/|$)', 2) AS DATE) AS process_date,
  count(DISTINCT line_no) AS lines, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
  count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM u GROUP BY source_file, table_name"""


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base from which each target table numbers new ids."""
    depts, jobs, hires = _landed(spark, data_dir)
    return checks.id_bases(
        {
            "departments": cleaning.clean_departments(depts),
            "jobs": cleaning.clean_jobs(jobs),
            "hired_employees": cleaning.clean_hires(hires),
        }
    )


NEXT_IDS_SQL = with_base(
    """, m AS (
  SELECT 'departments' AS table_name, CAST(max(id) AS BIGINT) AS max_id FROM landed_departments WHERE department IS NOT NULL
  UNION ALL SELECT 'jobs', CAST(max(id) AS BIGINT) FROM landed_jobs WHERE job IS NOT NULL
  UNION ALL SELECT 'hired_employees', max(id) FROM clean)
SELECT table_name, max_id, COALESCE(max_id, 1) AS base, COALESCE(max_id, 1) + 1 AS next_id FROM m"""
)


def check_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per insert request and whether the request exceeds 1,000 items."""
    return checks.batch_sizes(landed.insert_requests(spark, data_dir))


CHECK_BATCH_SIZE_SQL = """SELECT request_id, CAST(len(departments) + len(jobs) + len(hired_employees) AS INT) AS items,
  len(departments) + len(jobs) + len(hired_employees) > 1000 AS over_limit
FROM (SELECT DISTINCT ON (request_id) * FROM insert_requests)"""


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct insert request with list sizes and its number of copies."""
    req = landed.insert_requests(spark, data_dir)
    return req.groupBy("request_id").agg(
        F.first("received_at").alias("received_at"),
        F.first(F.size("departments")).cast("int").alias("departments"),
        F.first(F.size("jobs")).cast("int").alias("jobs"),
        F.first(F.size("hired_employees")).cast("int").alias("hires"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )


DEDUPE_REQUESTS_SQL = """SELECT request_id, any_value(received_at) AS received_at,
  CAST(any_value(len(departments)) AS INT) AS departments, CAST(any_value(len(jobs)) AS INT) AS jobs,
  CAST(any_value(len(hired_employees)) AS INT) AS hires, CAST(count(*) AS INT) AS copies
FROM insert_requests GROUP BY request_id"""


def frequent_names(spark: SparkSession, data_dir: str, share: float = 0.0001) -> DataFrame:
    """Names on more than ``share`` of all landed hire lines with a name, counted exactly."""
    names = landed.landed_hires(spark, data_dir).filter(F.col("name").isNotNull())
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    total = names.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("lines") > total * F.lit(share))


FREQUENT_NAMES_SQL = """SELECT name, count(*) AS lines FROM landed_hires WHERE name IS NOT NULL GROUP BY name
HAVING count(*) > 0.0001 * (SELECT count(*) FROM landed_hires WHERE name IS NOT NULL)"""


def approx_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct exact names per department id (HyperLogLog++, relative error ``rsd``)."""
    hires = landed.landed_hires(spark, data_dir)
    return (
        hires.filter(F.col("department_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("department_id")
        .agg(F.approx_count_distinct("name", rsd).alias("distinct_names"))
    )

