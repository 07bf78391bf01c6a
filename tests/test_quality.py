"""Quality jobs against their expected-result SQL, and approximate jobs against exact counts."""

from __future__ import annotations

import re

import pytest
from staffline.plans import quality as Q
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (Q.clean_departments, Q.CLEAN_DEPARTMENTS_SQL),
    (Q.clean_jobs, Q.CLEAN_JOBS_SQL),
    (Q.clean_hires, Q.CLEAN_HIRES_SQL),
    (Q.parse_hire_instants, Q.PARSE_HIRE_INSTANTS_SQL),
    (Q.duplicate_lines, Q.DUPLICATE_LINES_SQL),
    (Q.resent_files, Q.RESENT_FILES_SQL),
    (Q.id_conflicts, Q.ID_CONFLICTS_SQL),
    (Q.dedupe_hires, Q.DEDUPE_HIRES_SQL),
    (Q.late_hires, Q.LATE_HIRES_SQL),
    (Q.arrival_lag_by_file, Q.ARRIVAL_LAG_BY_FILE_SQL),
    (Q.check_columns, Q.CHECK_COLUMNS_SQL),
    (Q.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    (Q.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.quarantine_hires, Q.QUARANTINE_HIRES_SQL),
    (Q.file_quality_summary, Q.FILE_QUALITY_SUMMARY_SQL),
    (Q.file_inventory, Q.FILE_INVENTORY_SQL),
    (Q.next_ids, Q.NEXT_IDS_SQL),
    (Q.check_batch_size, Q.CHECK_BATCH_SIZE_SQL),
    (Q.dedupe_requests, Q.DEDUPE_REQUESTS_SQL),
    (Q.frequent_names, Q.FREQUENT_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_approx_distinct_names_within_tolerance(spark, sf01):
    got = {r.department_id: r.distinct_names for r in Q.approx_distinct_names(spark, sf01).collect()}
    _, exact = duckdb_rows(
        sf01,
        "SELECT department_id, count(DISTINCT name) FROM landed_hires "
        "WHERE department_id IS NOT NULL AND name IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {d for d, _ in exact}
    for dept, n in exact:
        assert abs(got[dept] - n) <= max(0.05 * n, 10)


def test_approx_lag_quantiles_bracket_ranks(spark, sf01):
    got = Q.approx_lag_quantiles(spark, sf01).collect()
    _, lags = duckdb_rows(sf01, "WITH " + Q.LAG_CTE + " SELECT lag_days FROM lag WHERE instant IS NOT NULL")
    values = [v for (v,) in lags]
    n = len(values)
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        at_most = sum(1 for v in values if v <= r.lag_days)
        below = sum(1 for v in values if v < r.lag_days)
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n


def test_file_inventory_keeps_no_group_per_line(spark, scratch):
    # Made-up lines: scattered numbers, copies, and ids that are missing.
    columns = "id bigint, name string, datetime string, department_id int, job_id int, source_file string, line_no int"
    numbers = {"in/2021-01-01/a.csv": [*range(1, 5000), 63, 64, 65, 2**31 - 1], "in/b.csv": [0, 0, 64, 128, 7_000_000]}
    rows = [(None if n == 64 else n * 3, "x", None, 1, 1, f, n) for f, held in numbers.items() for n in held]
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(scratch + "/landed_hires.parquet")
    for table, name in (("departments", "department"), ("jobs", "job")):
        spark.createDataFrame([], f"id int, {name} string, source_file string, line_no int").write.parquet(f"{scratch}/landed_{table}.parquet")
    out = Q.file_inventory(spark, scratch)
    got = {r.source_file: (r.lines, r.rows, r.min_id, r.max_id, r.null_ids) for r in out.collect()}
    assert got == {
        f: (len(set(held)), len(held), min(n * 3 for n in held if n != 64), max(held) * 3, held.count(64)) for f, held in numbers.items()
    }
    assert "line_no" not in {key.strip().split("#")[0] for keys in re.findall(r"keys=\[(.*?)\]", out._jdf.queryExecution().toString()) for key in keys.split(",")}
