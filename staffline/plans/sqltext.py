"""Shared text of the expected-result SQL (DuckDB dialect) that tests compare jobs with.

The SQL restates each job's result over the raw tables registered as views
under their own names, independently of the Spark code.
"""

# UTC wall time of an ISO-8601 hire instant text, NULL when it does not parse.
INSTANT = r"""(CASE WHEN regexp_full_match({c}, '(\d{{4}})-(\d{{2}})-(\d{{2}})[T ](\d{{2}}):(\d{{2}}):(\d{{2}})(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
     AND CAST(substr({c}, 12, 2) AS INT) < 24 AND CAST(substr({c}, 15, 2) AS INT) < 60
     AND CAST(substr({c}, 18, 2) AS INT) < 60
     AND (regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', 2) = '' OR CAST(regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', 2) AS INT) <= 18)
THEN try_cast(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) AS TIMESTAMP)
     + to_microseconds(CAST(rpad(regexp_extract({c}, '\.(\d{{1,6}})', 1), 6, '0') || '0' AS BIGINT) // 10)
     - to_minutes(CASE regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', 1)
                 WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
              * (COALESCE(try_cast(regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', 2) AS INT), 0) * 60
                 + COALESCE(try_cast(regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', 3) AS INT), 0)))
END)"""


def instant(column: str) -> str:
    return INSTANT.format(c=column)


# Clean hires, distinct hires and first names per dimension id, as CTEs.
BASE_CTES = f"""
parsed AS (
  SELECT *, {instant('datetime')} AS instant FROM landed_hires
),
clean AS (
  SELECT id, name, instant AS datetime, department_id, job_id, source_file, line_no
  FROM parsed
  WHERE instant IS NOT NULL AND name IS NOT NULL AND length(name) < 255
),
hires AS (
  SELECT DISTINCT id, name, datetime, department_id, job_id FROM clean
),
dept_names AS (
  SELECT id, department FROM (
    SELECT id, department, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn
    FROM landed_departments WHERE id IS NOT NULL AND department IS NOT NULL) WHERE rn = 1
),
job_names AS (
  SELECT id, job FROM (
    SELECT id, job, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn
    FROM landed_jobs WHERE id IS NOT NULL AND job IS NOT NULL) WHERE rn = 1
)"""


def with_base(body: str) -> str:
    return "WITH " + BASE_CTES + "\n" + body
