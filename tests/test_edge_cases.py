"""Hand-made edge cases of the load, report and insert rules."""

from __future__ import annotations

import datetime as dt

import pytest

from staffline.operators import cleaning
from staffline.operators import requests as RQ
from staffline.sources import descriptors as D
from staffline.sources.jdbc import _chain_mentions

# Made-up people and departments for the tests below.
HIRES_CSV = """1,Ana,2021-01-01T00:00:00Z,1,1
2,Bo,2021-03-31T23:59:59Z,1,1
3,Cy,2021-04-01T00:00:00Z,1,2
4,Di,2021-07-01T00:00:00Z,1,
5,Ed,2021-12-31T23:59:59Z,2,1
6,Fi,2020-12-31T23:30:00-05:00,2,1
7,Gu,2021-12-31T23:30:00-05:00,2,1
8,Ha,2021-08-15T09:00:00,4,1
9,Iñigo,2021-10-01T00:00:00Z,3,2
10,Jo,2021-05-05T00:00:00Z,,1
11,,2021-05-05T00:00:00Z,1,1
12,Lu,nope,1,1
"""

HIRE_FIELDS = D.from_json(
    {
        "fields": [
            {"name": "id", "type": "integer", "nullable": False},
            {"name": "name", "type": "string", "nullable": False},
            {"name": "datetime", "type": "timestamp", "nullable": False},
            {"name": "department_id", "type": "integer", "nullable": False},
            {"name": "job_id", "type": "integer", "nullable": False},
        ]
    }
)


def _clean(hires):
    return hires.filter(cleaning.hire_is_clean())


def _requests(spark, items):
    schema = (
        "request_id bigint, received_at timestamp, departments array<struct<id int, department string>>, "
        "jobs array<struct<id int, job string>>, hired_employees array<struct<id bigint, name string, datetime string, department_id int, job_id int>>"
    )
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i + 1, t + dt.timedelta(minutes=i), d, j, h) for i, (d, j, h) in enumerate(items)], schema
    )


def _apply(spark, reqs, depts, jobs, hires=None):
    hires = hires if hires is not None else spark.createDataFrame([], "id bigint")
    return RQ.apply_requests(reqs, depts, jobs, hires)


def test_insert_into_empty_table_starts_at_two(spark):
    empty_d = spark.createDataFrame([], "id bigint, department string")
    empty_j = spark.createDataFrame([], "id bigint, job string")
    reqs = _requests(spark, [([(99, "IT")], [], [])])
    out = _apply(spark, reqs, empty_d, empty_j)
    assert [(r.id, r.department) for r in out["departments"].collect()] == [(2, "IT")]


def test_duplicate_key_detected_in_error_chain():
    # Made-up driver errors: the SQLSTATE sits in the cause of the raised error.
    inner = RuntimeError("ERROR: duplicate key value violates unique constraint; SQLSTATE 23505")
    try:
        try:
            raise inner
        except RuntimeError as exc:
            raise ValueError("batch insert failed") from exc
    except ValueError as outer:
        assert _chain_mentions(outer, "23505")
    assert not _chain_mentions(ValueError("connection refused"), "23505")
