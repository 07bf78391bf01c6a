"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from staffline import session
from staffline.plans import loading, quality, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(plan: str, table: str) -> int:
    return len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*/" + table + r"\.parquet\]", plan))


def test_reports_broadcast_names_and_stay_in_the_jvm(spark, sf001):
    plan = _plan(reports.hires_by_quarter(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    hires_schema = re.findall(r"ReadSchema: struct<(id:bigint,name:string,datetime:string[^>]*)>", plan)
    assert hires_schema and all("source_file" not in s for s in hires_schema)


def test_year_filter_runs_before_the_distinct(spark, sf001):
    plan = _plan(reports.hires_in_year(spark, sf001))
    details = plan[plan.index("(1) Scan"):]
    nodes = [(int(n), op, details.index(m)) for m in re.findall(r"^\(\d+\) \w+", details, re.M) for n, op in [m[1:].split(") ")]]
    year_condition = re.search(r"Condition : .*2021-01-01 00:00:00.*2022-01-01 00:00:00", details)
    assert year_condition is not None
    filter_id = max(n for n, op, pos in nodes if op == "Filter" and pos < year_condition.start())
    first_aggregate = min(n for n, op, _ in nodes if op == "HashAggregate")
    assert filter_id < first_aggregate
    assert _scans(plan, "landed_hires") == 1


def test_checks_read_the_hires_once(spark, sf001):
    assert _scans(_plan(quality.check_foreign_keys(spark, sf001)), "landed_hires") == 1
    assert _scans(_plan(quality.id_conflicts(spark, sf001)), "landed_hires") == 1
    assert _scans(_plan(quality.dedupe_hires(spark, sf001)), "landed_hires") == 1


def test_deduplication_sends_each_column_once(spark, sf001):
    """The file path is the longest column of a line, so a sort key beside the row would nearly double the shuffle."""
    plan = quality.dedupe_hires(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert len(re.findall(r"\bsource_file#\d+", aggregate)) == 1


def test_scalar_mean_reuses_the_department_counts(spark, sf001):
    df = reports.departments_above_mean(spark, sf001)
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_loads_give_tasks_few_rows_unless_the_session_sets_the_size(spark):
    before = {key: spark.conf.get(key, None) for key in session.TASK_BYTES}
    try:
        for key in before:
            spark.conf.unset(key)
        loading.Targets(spark, "/unused")
        assert {key: spark.conf.get(key) for key in before} == session.TASK_BYTES
        for key in before:
            spark.conf.set(key, "1m")
        loading.Targets(spark, "/unused")
        assert {spark.conf.get(key) for key in before} == {"1m"}
    finally:
        for key, size in before.items():
            spark.conf.unset(key) if size is None else spark.conf.set(key, size)


def test_a_load_parses_each_instant_once(spark, sf001):
    rows = loading.cleaned_rows(loading.landed_lines(spark, sf001), "hired_employees")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
