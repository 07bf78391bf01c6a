"""Cleaning rules of the historical load and the views every report starts from.

* departments and jobs keep lines with a name;
* hires keep lines with a parsed instant and a non-NULL name under 255
  characters; NULL ids and NULL or unknown references stay.

Reports count a hire once per distinct (id, name, instant, department_id,
job_id), so repeated lines and resent files do not inflate counts, and they
name a department or job by the first non-NULL name its id carries in
(source_file, line_no) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.instants import parse_instant
from staffline.tables import MAX_NAME

HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]


def clean_dimension(landed: DataFrame, name_column: str) -> DataFrame:
    """Drop dimension lines without a name; every other value stays as landed."""
    return landed.filter(F.col(name_column).isNotNull())


def clean_departments(landed: DataFrame) -> DataFrame:
    return clean_dimension(landed, "department")


def clean_jobs(landed: DataFrame) -> DataFrame:
    return clean_dimension(landed, "job")


def hire_is_clean(instant: str = "datetime", name: str = "name"):
    """The hires cleaning rule as a Column, over a parsed instant column."""
    return (
        F.col(instant).isNotNull()
        & F.col(name).isNotNull()
        & (F.length(F.col(name)) < MAX_NAME)
    )


def with_instant(landed: DataFrame, source: str = "datetime", target: str = "datetime") -> DataFrame:
    """Replace or add the parsed UTC instant of the datetime text."""
    return landed.withColumn(target, parse_instant(F.col(source)))


def clean_hires(landed: DataFrame) -> DataFrame:
    """Landed hire lines that a historical load keeps, with instants parsed."""
    extra = [c for c in ("source_file", "line_no") if c in landed.columns]
    parsed = with_instant(landed)
    return parsed.filter(hire_is_clean()).select(*HIRE_COLUMNS, *extra)


def distinct_hires(landed: DataFrame) -> DataFrame:
    """Clean hires counted once per (id, name, instant, department_id, job_id)."""
    return clean_hires(landed).select(*HIRE_COLUMNS).distinct()


def first_names(landed: DataFrame, name_column: str) -> DataFrame:
    """Per non-NULL id, the non-NULL name on its first line by (source_file, line_no)."""
    order = F.struct(F.col("source_file"), F.col("line_no"))
    return (
        landed.filter(F.col("id").isNotNull() & F.col(name_column).isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.col(name_column), order).alias(name_column))
    )
