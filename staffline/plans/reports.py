"""Report jobs over the landed tables.

Each job cleans the landed hires, counts each hire once, names departments
and jobs by the first name their id carries, and aggregates. The SQL
constants restate the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.operators import cleaning, reports
from staffline.plans.sqltext import with_base
from staffline.session import pin_utc
from staffline.sources import landed

DEFAULT_YEAR = 2021


def _hires(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return cleaning.distinct_hires(landed.landed_hires(spark, data_dir))


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_names(landed.landed_departments(spark, data_dir), "department")


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_names(landed.landed_jobs(spark, data_dir), "job")


def hires_in_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Clean distinct hires whose UTC instant falls in ``year``."""
    return reports.hires_in_year(_hires(spark, data_dir), year)


HIRES_IN_YEAR_SQL = with_base(
    "SELECT * FROM hires WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'"
)


def quarter_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Quarter counts of a year's hires per (department_id, job_id), ids as landed."""
    hires = reports.hires_in_year(_hires(spark, data_dir), year)
    return reports.quarter_counts(hires, ["department_id", "job_id"])


QUARTER_COUNTS_SQL = with_base(
    """SELECT department_id, job_id,
  count(*) FILTER (WHERE quarter(datetime) = 1) AS q1,
  count(*) FILTER (WHERE quarter(datetime) = 2) AS q2,
  count(*) FILTER (WHERE quarter(datetime) = 3) AS q3,
  count(*) FILTER (WHERE quarter(datetime) = 4) AS q4
FROM hires WHERE year(datetime) = 2021 GROUP BY department_id, job_id"""
)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean distinct hire with its department and job names."""
    return reports.star_join(
        _hires(spark, data_dir), _departments(spark, data_dir), _jobs(spark, data_dir)
    )


STAR_JOIN_SQL = with_base(
    """SELECT h.id, h.name, h.datetime, h.department_id, d.department, h.job_id, j.job
FROM hires h JOIN dept_names d ON h.department_id = d.id JOIN job_names j ON h.job_id = j.id"""
)


def hires_by_quarter(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, collation: str | None = None
) -> DataFrame:
    """Hires of ``year`` per department and job name, split by quarter, sorted by names."""
    return reports.hires_by_quarter(
        _hires(spark, data_dir), _departments(spark, data_dir), _jobs(spark, data_dir), year, collation
    )


HIRES_BY_QUARTER_SQL = with_base(
    """SELECT d.department, j.job,
  count(*) FILTER (WHERE quarter(h.datetime) = 1) AS q1,
  count(*) FILTER (WHERE quarter(h.datetime) = 2) AS q2,
  count(*) FILTER (WHERE quarter(h.datetime) = 3) AS q3,
  count(*) FILTER (WHERE quarter(h.datetime) = 4) AS q4
FROM hires h JOIN dept_names d ON h.department_id = d.id JOIN job_names j ON h.job_id = j.id
WHERE year(h.datetime) = 2021
GROUP BY d.department, j.job ORDER BY d.department, j.job"""
)


def hires_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly hires per department and job name for every UTC year."""
    return reports.hires_by_quarter_all_years(
        _hires(spark, data_dir), _departments(spark, data_dir), _jobs(spark, data_dir)
    )


HIRES_BY_QUARTER_ALL_YEARS_SQL = with_base(
    """SELECT CAST(year(h.datetime) AS INT) AS year, d.department, j.job,
  count(*) FILTER (WHERE quarter(h.datetime) = 1) AS q1,
  count(*) FILTER (WHERE quarter(h.datetime) = 2) AS q2,
  count(*) FILTER (WHERE quarter(h.datetime) = 3) AS q3,
  count(*) FILTER (WHERE quarter(h.datetime) = 4) AS q4
FROM hires h JOIN dept_names d ON h.department_id = d.id JOIN job_names j ON h.job_id = j.id
GROUP BY 1, 2, 3"""
)


def hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """A year's hires per department id and name."""
    return reports.hires_per_department(
        _hires(spark, data_dir), _departments(spark, data_dir), year
    )


PER_DEPARTMENT_2021 = """per_dept AS (
  SELECT d.id, d.department, count(*) AS hired
  FROM hires h JOIN dept_names d ON h.department_id = d.id
  WHERE year(h.datetime) = 2021 GROUP BY d.id, d.department
)"""

HIRES_PER_DEPARTMENT_SQL = with_base(
    ", " + PER_DEPARTMENT_2021 + " SELECT id, department, hired FROM per_dept"
)


def mean_hires(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean of a year's per-department hires over departments that hired."""
    return reports.mean_hires(hires_per_department(spark, data_dir, year))


MEAN_HIRES_SQL = with_base(
    ", " + PER_DEPARTMENT_2021
    + """ SELECT count(*) AS departments, CAST(sum(hired) AS BIGINT) AS hires,
  CAST(sum(hired) AS DOUBLE) / nullif(count(*), 0) AS mean_hired FROM per_dept"""
)


def departments_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments that hired strictly more than the mean department in ``year``."""
    return reports.departments_above_mean(hires_per_department(spark, data_dir, year))


DEPARTMENTS_ABOVE_MEAN_SQL = with_base(
    ", " + PER_DEPARTMENT_2021
    + """ SELECT id, department, hired FROM per_dept
WHERE hired > (SELECT avg(hired) FROM per_dept) ORDER BY hired DESC, id"""
)


def department_share(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each department's share of a year's hires."""
    return reports.department_share(hires_per_department(spark, data_dir, year))


DEPARTMENT_SHARE_SQL = with_base(
    ", " + PER_DEPARTMENT_2021
    + """ SELECT id, department, hired, hired / (SELECT sum(hired) FROM per_dept) AS share FROM per_dept"""
)


def hires_per_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """A year's hires per job id and name, most hired first."""
    return reports.hires_per_job(_hires(spark, data_dir), _jobs(spark, data_dir), year)


HIRES_PER_JOB_SQL = with_base(
    """SELECT j.id, j.job, count(*) AS hired FROM hires h JOIN job_names j ON h.job_id = j.id
WHERE year(h.datetime) = 2021 GROUP BY j.id, j.job ORDER BY hired DESC, j.id"""
)


def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hires per department id over the whole history."""
    return reports.hires_by_month(_hires(spark, data_dir))


HIRES_BY_MONTH_SQL = with_base(
    """SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, department_id, count(*) AS hired
FROM hires GROUP BY 1, 2"""
)


def running_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly hires per department id."""
    return reports.running_hires(_hires(spark, data_dir))


RUNNING_HIRES_SQL = with_base(
    """, m AS (SELECT department_id, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS hired
FROM hires WHERE department_id IS NOT NULL GROUP BY 1, 2)
SELECT department_id, month, hired,
  CAST(sum(hired) OVER (PARTITION BY department_id ORDER BY month) AS BIGINT) AS cumulative FROM m"""
)


def hires_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per department id and UTC year, with the department name."""
    return reports.hires_by_department_year(_hires(spark, data_dir), _departments(spark, data_dir))


DEPT_YEAR = """dy AS (
  SELECT CAST(year(h.datetime) AS INT) AS year, d.id, d.department, count(*) AS hired
  FROM hires h JOIN dept_names d ON h.department_id = d.id GROUP BY 1, 2, 3
)"""

HIRES_BY_DEPARTMENT_YEAR_SQL = with_base(", " + DEPT_YEAR + " SELECT * FROM dy")


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known department's hires per year 2019-2024 against the year before."""
    return reports.year_over_year_growth(_hires(spark, data_dir), _departments(spark, data_dir))


YEAR_OVER_YEAR_GROWTH_SQL = with_base(
    ", " + DEPT_YEAR
    + """, grid AS (SELECT d.id, CAST(y.year AS INT) AS year FROM dept_names d, range(2018, 2025) y(year)),
f AS (SELECT g.id, g.year, COALESCE(dy.hired, 0) AS hired FROM grid g LEFT JOIN dy ON g.id = dy.id AND g.year = dy.year),
l AS (SELECT id, year, hired, lag(hired) OVER (PARTITION BY id ORDER BY year) AS prev_hired FROM f)
SELECT id, year, hired, prev_hired, hired - prev_hired AS change,
  CASE WHEN prev_hired <> 0 THEN (hired - prev_hired) / prev_hired END AS growth
FROM l WHERE year > 2018"""
)


def department_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by hires within each year, ties sharing a rank."""
    return reports.department_rank_per_year(_hires(spark, data_dir), _departments(spark, data_dir))


DEPARTMENT_RANK_PER_YEAR_SQL = with_base(
    ", " + DEPT_YEAR
    + """ SELECT year, id, hired,
  CAST(rank() OVER (PARTITION BY year ORDER BY hired DESC) AS INT) AS rank,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY hired DESC) AS INT) AS dense_rank FROM dy"""
)


def top_jobs_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    """The ``k`` most hired jobs per department name in ``year``, ties kept."""
    return reports.top_jobs_per_department(
        _hires(spark, data_dir), _departments(spark, data_dir), _jobs(spark, data_dir), year, k
    )


TOP_JOBS_PER_DEPARTMENT_SQL = with_base(
    """, c AS (SELECT d.department, j.job, count(*) AS hired
FROM hires h JOIN dept_names d ON h.department_id = d.id JOIN job_names j ON h.job_id = j.id
WHERE year(h.datetime) = 2021 GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY department ORDER BY hired DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""
)


def departments_without_hires(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Known departments with no hire in ``year``."""
    return reports.departments_without_hires(
        _hires(spark, data_dir), _departments(spark, data_dir), year
    )


DEPARTMENTS_WITHOUT_HIRES_SQL = with_base(
    """SELECT id, department FROM dept_names d WHERE NOT EXISTS (
  SELECT 1 FROM hires h WHERE h.department_id = d.id AND year(h.datetime) = 2021)"""
)


def hiring_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a department hired more than its mean plus three deviations."""
    return reports.hiring_spike_days(_hires(spark, data_dir))


HIRING_SPIKE_DAYS_SQL = with_base(
    """, d AS (SELECT department_id, CAST(datetime AS DATE) AS day, count(*) AS hired
FROM hires WHERE department_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT department_id, avg(hired) AS mean, stddev_pop(hired) AS std FROM d GROUP BY 1)
SELECT d.department_id, d.day, d.hired, (d.hired - s.mean) / s.std AS z
FROM d JOIN s USING (department_id) WHERE s.std > 0 AND d.hired > s.mean + 3 * s.std"""
)


def forecast_department_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast of each named department's hires in 2025Q1."""
    return reports.forecast_department_hires(_hires(spark, data_dir), _departments(spark, data_dir))


FORECAST_DEPARTMENT_HIRES_SQL = with_base(
    """, q AS (SELECT department_id AS id, (year(datetime) - 2018) * 4 + quarter(datetime) - 1 AS t, count(*) AS c
FROM hires WHERE department_id IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT d.id, t.t FROM dept_names d, range(0, 28) t(t)),
f AS (SELECT g.id, g.t, COALESCE(q.c, 0) AS c FROM grid g LEFT JOIN q ON g.id = q.id AND g.t = q.t)
SELECT id, regr_slope(c, t) AS slope, regr_intercept(c, t) AS intercept,
  regr_intercept(c, t) + regr_slope(c, t) * 28 AS forecast FROM f GROUP BY id"""
)
