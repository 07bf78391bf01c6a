"""Insert-request jobs against expected-result SQL and a plain request-by-request application."""

from __future__ import annotations

import pytest

from staffline.operators import requests as RQ
from staffline.plans import inserts as I
from staffline.plans import loading as L
from tests.brute import sequential_apply
from tests.oracle import assert_same, duckdb_rows
from tests.test_loading import _bulk_expected

CASES = [
    (I.validate_dimension_items, I.VALIDATE_DIMENSION_ITEMS_SQL),
    (I.validate_hire_items, I.VALIDATE_HIRE_ITEMS_SQL),
    (I.new_departments, I.NEW_DEPARTMENTS_SQL),
    (I.new_jobs, I.NEW_JOBS_SQL),
    (I.merge_new_departments, I.MERGE_NEW_DEPARTMENTS_SQL),
    (I.merge_new_jobs, I.MERGE_NEW_JOBS_SQL),
    (I.assign_ids, I.ASSIGN_IDS_SQL),
    (I.append_hires, I.APPEND_HIRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insert_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _requests(data_dir):
    _, reqs = duckdb_rows(
        data_dir,
        "SELECT received_at, request_id, [d.department FOR d IN departments], [j.job FOR j IN jobs] "
        "FROM (SELECT DISTINCT ON (request_id) * FROM insert_requests)",
    )
    _, items = duckdb_rows(
        data_dir,
        "WITH " + I.HIRE_ITEMS_CTE + " SELECT request_id, pos, len(violations) > 0, department_id, job_id FROM hv ORDER BY request_id, pos",
    )
    hires = {}
    for rid, pos, bad, d, j in items:
        hires.setdefault(rid, []).append((pos, bad, d, j))
    return [(r[0].replace(tzinfo=None), r[1], r[2], r[3]) for r in reqs], hires


def test_apply_insert_requests_matches_sequential(spark, sf01, scratch):
    got = {r.request_id: (r.outcome, r.added_departments, r.added_jobs, r.added_hires, r.first_hire_id)
           for r in I.apply_insert_requests(spark, sf01, scratch).collect()}
    _, tables = _bulk_expected(sf01)
    deps = {r[0]: r[1] for r in tables["departments"]}
    jobs = {r[0]: r[1] for r in tables["jobs"]}
    hire_ids = {r[0] for r in tables["hired_employees"]}
    reqs, items = _requests(sf01)
    want, final_d, final_j = sequential_apply(reqs, items, deps, jobs, hire_ids)
    assert got == want
    assert any(v[0] == "accepted" for v in want.values()) and any(v[0] == "rejected" for v in want.values())
    targets = L.Targets(spark, scratch)
    assert {r.id: r.department for r in targets.read("departments").collect()} == final_d
    assert {r.id: r.job for r in targets.read("jobs").collect()} == final_j


def test_requests_that_need_new_ids(spark):
    # Made-up requests: r2's hire needs department id 4, created only by r1 (accepted) and r3's by r2's own addition.
    schema = (
        "request_id bigint, received_at timestamp, departments array<struct<id int, department string>>, "
        "jobs array<struct<id int, job string>>, hired_employees array<struct<id bigint, name string, datetime string, department_id int, job_id int>>"
    )
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, t, [(None, "IT")], [], []),
        (2, t + dt.timedelta(seconds=1), [(None, "HR")], [], [(None, "Ana", "2024-01-01T00:00:00Z", 4, 1)]),
        (3, t + dt.timedelta(seconds=2), [], [], [(None, "Bo", "2024-01-01T00:00:00Z", 6, 1)]),
        (4, t + dt.timedelta(seconds=3), [(None, "X1"), (None, "X2")], [], [(None, "Cy", "2024-01-01T00:00:00Z", 6, 1)]),
        (5, t + dt.timedelta(seconds=4), [(None, "IT")], [], [(None, "Di", "2024-01-01T00:00:00Z", 7, 1)]),
    ]
    reqs = spark.createDataFrame(rows, schema)
    deps = spark.createDataFrame([(1, "Sales"), (2, "Legal")], "id bigint, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id bigint, job string")
    hires = spark.createDataFrame([], "id bigint")
    out = RQ.apply_requests(reqs, deps, jobs, hires)
    got = {r.request_id: (r.outcome, r.added_departments, r.first_hire_id) for r in out["outcomes"].collect()}
    assert got == {
        1: ("accepted", 1, None),
        2: ("accepted", 1, 2),
        3: ("rejected", 0, None),
        4: ("accepted", 2, 3),
        5: ("rejected", 0, None),
    }
    assert sorted((r.id, r.department) for r in out["departments"].collect()) == [(3, "IT"), (4, "HR"), (5, "X1"), (6, "X2")]


def test_insert_batch_returns_added_rows(spark, sf001, scratch):
    for table in ("landed_departments", "landed_jobs", "landed_hires"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{scratch}/in/{table}.parquet")
    targets = I.bulk_targets(spark, sf001, scratch + "/before")
    last = {t: targets.read(t).agg({"id": "max"}).first()[0] for t in ("departments", "jobs", "hired_employees")}
    known, job = targets.read("departments").first(), targets.read("jobs").first().id
    # Made-up requests: a known and a new department, a new job and two hires; the second one breaks a rule.
    hires = [(None, "Ana Diaz", "2024-05-01T10:00:00Z", known.id, job), (None, "Bo Lee", "2024-05-02 11:00:00", last["departments"] + 1, job)]
    rows = [
        (1, "2024-05-03 00:00:00", [(None, known.department), (None, "Brand New Unit")], [(None, "Brand New Job")], hires),
        (2, "2024-05-04 00:00:00", [(None, "x")], [], hires),
    ]
    schema = spark.read.parquet(f"{sf001}/insert_requests.parquet").schema
    text = spark.createDataFrame(rows, "request_id bigint, received_at string, departments array<struct<id int, department string>>, jobs array<struct<id int, job string>>, hired_employees array<struct<id bigint, name string, datetime string, department_id bigint, job_id bigint>>")
    text.select(*[text[f.name].cast(f.dataType) for f in schema]).write.parquet(scratch + "/in/insert_requests.parquet")
    out = I.insert_batch(spark, scratch + "/in", root=scratch + "/a").collect()
    assert sorted((r.kind, r.id, r.name, str(r.datetime), r.department_id, r.job_id) for r in out) == [
        ("department", last["departments"] + 1, "Brand New Unit", "None", None, None),
        ("hire", last["hired_employees"] + 1, "Ana Diaz", "2024-05-01 10:00:00", known.id, job),
        ("hire", last["hired_employees"] + 2, "Bo Lee", "2024-05-02 11:00:00", last["departments"] + 1, job),
        ("job", last["jobs"] + 1, "Brand New Job", "None", None, None),
    ]
    assert I.insert_batch(spark, scratch + "/in", request_id=2, root=scratch + "/b").count() == 0



def test_rejection_reasons_agree_with_outcomes(spark, sf01):
    rows = I.insert_rejection_reasons(spark, sf01).collect()
    assert rows
    for r in rows:
        assert (r.outcome == "accepted") == (len(r.reasons) == 0)
    seen = {x for r in rows for x in r.reasons}
    assert seen <= {"too_many_items", "invalid_department_name", "invalid_job_name", "invalid_hire", "unknown_department", "unknown_job"}
    assert "too_many_items" in seen and "invalid_hire" in seen


def test_rejection_reason_for_late_reference(spark):
    import datetime as dt

    from staffline.operators import requests as RQ2

    # Made-up requests: the second references department 5, which only a later request would create.
    schema = (
        "request_id bigint, received_at timestamp, departments array<struct<id int, department string>>, "
        "jobs array<struct<id int, job string>>, hired_employees array<struct<id bigint, name string, datetime string, department_id int, job_id int>>"
    )
    t = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame(
        [
            (1, t, [(None, "IT")], [], []),
            (2, t + dt.timedelta(seconds=1), [], [], [(None, "Ana", "2024-01-01T00:00:00Z", 5, 1)]),
            (3, t + dt.timedelta(seconds=2), [(None, "HR")], [], []),
        ],
        schema,
    )
    deps = spark.createDataFrame([(1, "Sales"), (2, "Legal"), (3, "Ops")], "id bigint, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id bigint, job string")
    out = RQ2.apply_requests(reqs, deps, jobs, spark.createDataFrame([], "id bigint"))
    got = {r.request_id: list(r.reasons) for r in out["reasons"].collect()}
    assert got == {1: [], 2: ["unknown_department"], 3: []}


def test_numbering_does_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from staffline.operators.sequence import number_rows, prefix_sum

    # Made-up keys with ties broken by a second column, spread over many input partitions.
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(13)
    want = [(a, b) for a, b in sorted((i % 97, i) for i in range(5000))]
    for parts in (None, 1, 7, 64):
        got = number_rows(df, ["a", "b"], "k", partitions=parts).orderBy("k").collect()
        assert [(r.a, r.b) for r in got] == want
        assert [r.k for r in got] == list(range(1, 5001))
    sums = prefix_sum(spark.range(1, 1001).withColumnRenamed("id", "s"), "s", "s", block=37).orderBy("s").collect()
    assert [r.cum for r in sums] == [n * (n + 1) // 2 for n in range(1, 1001)]


def test_merge_is_idempotent(spark, sf001):
    from staffline.operators import cleaning
    from staffline.operators import requests as RQ3
    from staffline.sources import landed

    target = cleaning.first_names(landed.landed_departments(spark, sf001), "department")
    reqs = landed.insert_requests(spark, sf001)
    once = RQ3.merge_names(target, reqs, "department", "department").cache()
    twice = RQ3.merge_names(once, reqs, "department", "department")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() > target.count()
    added = once.join(target.select("id"), "id", "left_anti")
    assert added.select("department").distinct().count() == added.count()
    assert added.join(target.select("department"), "department", "left_semi").count() == 0


def test_apply_insert_requests_on_odd_tables(spark, odd, scratch):
    test_apply_insert_requests_matches_sequential(spark, odd, scratch)
