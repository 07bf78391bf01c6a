"""Report jobs against their expected-result SQL on the small test tables."""

from __future__ import annotations

import pytest

from staffline.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.hires_in_year, R.HIRES_IN_YEAR_SQL, False),
    (R.quarter_counts, R.QUARTER_COUNTS_SQL, False),
    (R.star_join, R.STAR_JOIN_SQL, False),
    (R.hires_by_quarter, R.HIRES_BY_QUARTER_SQL, True),
    (R.hires_by_quarter_all_years, R.HIRES_BY_QUARTER_ALL_YEARS_SQL, False),
    (R.hires_per_department, R.HIRES_PER_DEPARTMENT_SQL, False),
    (R.mean_hires, R.MEAN_HIRES_SQL, False),
    (R.departments_above_mean, R.DEPARTMENTS_ABOVE_MEAN_SQL, True),
    (R.department_share, R.DEPARTMENT_SHARE_SQL, False),
    (R.hires_per_job, R.HIRES_PER_JOB_SQL, True),
    (R.hires_by_month, R.HIRES_BY_MONTH_SQL, False),
    (R.running_hires, R.RUNNING_HIRES_SQL, False),
    (R.hires_by_department_year, R.HIRES_BY_DEPARTMENT_YEAR_SQL, False),
    (R.year_over_year_growth, R.YEAR_OVER_YEAR_GROWTH_SQL, False),
    (R.department_rank_per_year, R.DEPARTMENT_RANK_PER_YEAR_SQL, False),
    (R.top_jobs_per_department, R.TOP_JOBS_PER_DEPARTMENT_SQL, False),
    (R.departments_without_hires, R.DEPARTMENTS_WITHOUT_HIRES_SQL, False),
    (R.hiring_spike_days, R.HIRING_SPIKE_DAYS_SQL, False),
    (R.forecast_department_hires, R.FORECAST_DEPARTMENT_HIRES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)
