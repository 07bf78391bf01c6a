"""Instant parsing: accepted forms, offsets, impossible values, session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.functions.instants import lag_days, parse_instant, process_date_of

CASES = [
    ("2021-01-01T00:00:00Z", dt.datetime(2021, 1, 1)),
    ("2021-01-01 00:00:00", dt.datetime(2021, 1, 1)),
    ("2021-12-31T23:30:00-05:00", dt.datetime(2022, 1, 1, 4, 30)),
    ("2020-12-31T23:30:00-05:00", dt.datetime(2021, 1, 1, 4, 30)),
    ("2021-01-01T01:00:00+02:00", dt.datetime(2020, 12, 31, 23, 0)),
    ("2021-01-01 01:00:00.25+02:00", dt.datetime(2020, 12, 31, 23, 0, 0, 250000)),
    ("2021-01-01 00:00:00Z", dt.datetime(2021, 1, 1)),
    ("2021-01-01T10:00:00+25:00", None),
    ("2021-01-01  10:00:00", None),
    ("2021-01-01T10:00:00Z\n", None),
    ("2021-03-04T05:06:07.5Z", dt.datetime(2021, 3, 4, 5, 6, 7, 500000)),
    ("2021-03-04T05:06:07.123456", dt.datetime(2021, 3, 4, 5, 6, 7, 123456)),
    ("2020-02-29T10:00:00Z", dt.datetime(2020, 2, 29, 10)),
    ("2021-02-30T10:00:00Z", None),
    ("2021-02-29T10:00:00Z", None),
    ("2021-01-01T24:00:00Z", None),
    ("2021-01-01T23:59:60Z", None),
    ("2021-01-01T10:00:00.1234567Z", None),
    ("31/12/2021 10:00", None),
    (" 2021-01-01T10:00:00Z", None),
    ("2021-01-01T10:00:00Z ", None),
    ("2021-01-01", None),
    ("nope", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_instant(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r.x for r in df.select(parse_instant(F.col("t")).alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in CASES]


def test_process_date_and_lag(spark):
    df = spark.createDataFrame(
        [("landing/hired_employees/2021-04-17/batch_1.csv", "2021-04-16T23:00:00Z"),
         ("landing/hired_employees/2021-04-17/batch_1.csv", "2021-04-17T01:00:00Z"),
         ("no/date/here.csv", "2021-04-16T23:00:00Z")],
        "p string, t string",
    )
    rows = df.select(process_date_of("p").alias("d"), lag_days(parse_instant("t"), process_date_of("p")).alias("lag")).collect()
    assert [(r.d, r.lag) for r in rows] == [(dt.date(2021, 4, 17), 0), (dt.date(2021, 4, 17), -1), (None, None)]
