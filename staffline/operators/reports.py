"""Hiring reports over clean, distinct hires.

All reports group after the year filter and the joins to the two small name
tables, so the only wide shuffle is the partial-then-final aggregation of hire
rows; the name tables are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.instants import in_year
from staffline.operators.joins import sized_broadcast

QUARTERS = (1, 2, 3, 4)

# Quarters the department forecast is fitted on: 2018Q1 .. 2024Q4, t = 0 .. 27.
FORECAST_FIRST_YEAR = 2018
FORECAST_QUARTERS = 28


def hires_in_year(hires: DataFrame, year: int) -> DataFrame:
    """Hires whose UTC instant lies in ``year``."""
    return hires.filter(in_year(F.col("datetime"), year))


def quarter_counts(hires: DataFrame, keys: list[str], instant: str = "datetime") -> DataFrame:
    """Four zero-filled calendar-quarter counts per group of ``keys``."""
    q = F.quarter(F.col(instant))
    return hires.groupBy(*keys).agg(
        *[F.count_if(q == n).cast("bigint").alias(f"q{n}") for n in QUARTERS]
    )


def with_names(hires: DataFrame, departments: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Inner-join hires to department (and job) names by id."""
    out = hires.join(
        sized_broadcast(departments.withColumnRenamed("id", "department_id")),
        "department_id",
        "inner",
    )
    if jobs is not None:
        out = out.join(
            sized_broadcast(jobs.withColumnRenamed("id", "job_id")), "job_id", "inner"
        )
    return out


def star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return with_names(hires, departments, jobs).select(
        "id", "name", "datetime", "department_id", "department", "job_id", "job"
    )


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int, collation: str | None = None
) -> DataFrame:
    """Per (department, job) name pair, hires of ``year`` in each quarter, sorted by names.

    Names sort by code point unless a Spark collation (for example
    ``UNICODE`` or ``UTF8_LCASE``) is given; grouping stays exact either way.
    """
    named = with_names(hires_in_year(hires, year), departments, jobs)
    counts = quarter_counts(named, ["department", "job"])
    if collation is None:
        return counts.orderBy("department", "job")
    return counts.orderBy(F.collate("department", collation), F.collate("job", collation))


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    named = with_names(hires, departments, jobs).withColumn("year", F.year("datetime"))
    return quarter_counts(named, ["year", "department", "job"]).orderBy(
        "year", "department", "job"
    )


def hires_per_department(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    named = with_names(hires_in_year(hires, year), departments)
    return (
        named.groupBy(F.col("department_id").alias("id"), "department")
        .agg(F.count(F.lit(1)).alias("hired"))
    )


def mean_hires(per_department: DataFrame) -> DataFrame:
    """Mean of per-department counts; departments without hires are not zeros."""
    return per_department.agg(
        F.count(F.lit(1)).alias("departments"),
        F.sum("hired").cast("bigint").alias("hires"),
    ).withColumn(
        "mean_hired",
        F.when(F.col("departments") > 0, F.col("hires") / F.col("departments")).cast("double"),
    )


def departments_above_mean(per_department: DataFrame) -> DataFrame:
    """Departments with strictly more hires than the mean, most hires first, then id."""
    mean = per_department.select(F.avg("hired")).scalar()
    return (
        per_department.filter(F.col("hired") > mean)
        .select("id", "department", "hired")
        .orderBy(F.desc("hired"), "id")
    )


def department_share(per_department: DataFrame) -> DataFrame:
    total = per_department.select(F.sum("hired")).scalar()
    return per_department.select(
        "id", "department", "hired", (F.col("hired") / total).cast("double").alias("share")
    )


def hires_per_job(hires: DataFrame, jobs: DataFrame, year: int) -> DataFrame:
    named = hires_in_year(hires, year).join(
        sized_broadcast(jobs.withColumnRenamed("id", "job_id")), "job_id", "inner"
    )
    return (
        named.groupBy(F.col("job_id").alias("id"), "job")
        .agg(F.count(F.lit(1)).alias("hired"))
        .orderBy(F.desc("hired"), "id")
    )


def hires_by_month(hires: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("datetime"), "month").alias("month")
    return hires.groupBy(month, "department_id").agg(F.count(F.lit(1)).alias("hired"))


def running_hires(hires: DataFrame) -> DataFrame:
    monthly = hires_by_month(hires.filter(F.col("department_id").isNotNull()))
    w = Window.partitionBy("department_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "department_id", "month", "hired", F.sum("hired").over(w).cast("bigint").alias("cumulative")
    )


def hires_by_department_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    named = with_names(hires, departments)
    return named.groupBy(
        F.year("datetime").alias("year"), F.col("department_id").alias("id"), "department"
    ).agg(F.count(F.lit(1)).alias("hired"))


def year_over_year_growth(
    hires: DataFrame, departments: DataFrame, first_year: int = 2018, last_year: int = 2024
) -> DataFrame:
    """Per known department and year, hires against the year before (zero-filled)."""
    counts = hires_by_department_year(hires, departments).select("id", "year", "hired")
    grid = departments.select(
        "id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    filled = grid.join(counts, ["id", "year"], "left").select(
        "id", "year", F.coalesce("hired", F.lit(0)).cast("bigint").alias("hired")
    )
    w = Window.partitionBy("id").orderBy("year")
    prev = F.lag("hired").over(w)
    out = filled.select("id", "year", "hired", prev.alias("prev_hired")).filter(
        F.col("year") > first_year
    )
    change = F.col("hired") - F.col("prev_hired")
    return out.select(
        "id",
        "year",
        "hired",
        "prev_hired",
        change.alias("change"),
        F.when(F.col("prev_hired") != 0, change / F.col("prev_hired")).cast("double").alias("growth"),
    )


def department_rank_per_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    counts = hires_by_department_year(hires, departments)
    w = Window.partitionBy("year").orderBy(F.desc("hired"))
    return counts.select(
        "year",
        "id",
        "hired",
        F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
    )


def top_jobs_per_department(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int, k: int = 3
) -> DataFrame:
    named = with_names(hires_in_year(hires, year), departments, jobs)
    counts = named.groupBy("department", "job").agg(F.count(F.lit(1)).alias("hired"))
    w = Window.partitionBy("department").orderBy(F.desc("hired"))
    return counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def departments_without_hires(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    hired = hires_in_year(hires, year).select(F.col("department_id").alias("id")).distinct()
    return departments.join(hired, "id", "left_anti").select("id", "department")


def hiring_spike_days(hires: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose count exceeds the department's mean daily count by ``threshold`` deviations."""
    daily = (
        hires.filter(F.col("department_id").isNotNull())
        .groupBy("department_id", F.to_date("datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    stats = daily.groupBy("department_id").agg(
        F.avg("hired").alias("mean"), F.stddev_pop("hired").alias("std")
    )
    z = (F.col("hired") - F.col("mean")) / F.col("std")
    return (
        daily.join(stats, "department_id")
        .filter((F.col("std") > 0) & (F.col("hired") > F.col("mean") + threshold * F.col("std")))
        .select("department_id", "day", "hired", z.cast("double").alias("z"))
    )


def forecast_department_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Least-squares line through 28 zero-filled quarterly counts, evaluated at t = 28.

    Zero quarters add nothing to the sums of y and t*y, so only quarters with
    hires are aggregated; the sums over t are constants of the fixed grid.
    """
    n = FORECAST_QUARTERS
    t = (F.year("datetime") - FORECAST_FIRST_YEAR) * 4 + F.quarter("datetime") - 1
    sums = (
        hires.filter(F.col("department_id").isNotNull())
        .withColumn("t", t)
        .filter((F.col("t") >= 0) & (F.col("t") < n))
        .groupBy(F.col("department_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("sy"), F.sum("t").alias("sty"))
    )
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    joined = departments.select("id").join(sums, "id", "left")
    sy = F.coalesce(F.col("sy"), F.lit(0)).cast("double")
    sty = F.coalesce(F.col("sty"), F.lit(0)).cast("double")
    slope = (F.lit(n) * sty - F.lit(st) * sy) / F.lit(n * stt - st * st)
    intercept = (sy - slope * F.lit(st)) / F.lit(n)
    return joined.select(
        "id",
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * F.lit(float(n))).alias("forecast"),
    )
