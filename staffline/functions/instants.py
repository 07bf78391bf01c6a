"""Parsing of hire instants and dates taken from landing paths.

Accepted instant text is ``YYYY-MM-DD``, then ``T`` or one space, then
``HH:MM:SS``, an optional fraction of 1-6 digits and an optional ``Z`` or
``+HH:MM`` / ``-HH:MM`` offset. Text without an offset is UTC. The result is
the UTC wall time as ``timestamp_ntz``; anything else, impossible dates and
times included, is NULL. The parse uses built-in expressions only, so it
stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant syntax: date, T or space, time, optional fraction, optional offset.
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)

# A landing path names its process date as one YYYY-MM-DD folder.
PATH_DATE_PATTERN = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)"

_MICROS_PER_DAY = 86_400_000_000


_EPOCH = "1970-01-01 00:00:00"


def parse_instant(text: Column | str) -> Column:
    """UTC wall time of an ISO-8601 instant text, or NULL when it does not parse.

    The text must match the accepted syntax exactly. It is then cast to a
    timestamp (with ``Z`` appended when no offset is given), which takes both
    separators and rejects impossible dates, times and offsets. The instant
    becomes UTC wall time through epoch microseconds, so the result does not
    depend on the session time zone.
    """
    if isinstance(text, str):
        text = F.col(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    instant = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.when(text.rlike(INSTANT_PATTERN), wall).cast("timestamp_ntz")


def process_date_of(path: Column | str) -> Column:
    """The YYYY-MM-DD folder of a landing path as a date, NULL if absent or impossible."""
    if isinstance(path, str):
        path = F.col(path)
    text = F.regexp_extract(path, PATH_DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def lag_days(instant: Column, day: Column) -> Column:
    """Whole days (floor) from a UTC instant to midnight UTC of ``day``."""
    micros = F.timestamp_diff("MICROSECOND", instant, day.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def year_start(year: int) -> _dt.datetime:
    """Midnight of 1 January of ``year`` as a naive (UTC wall time) datetime."""
    return _dt.datetime(year, 1, 1)


def in_year(instant: Column, year: int) -> Column:
    """``year-01-01 <= instant < (year+1)-01-01``, a range that Parquet can push down."""
    lo = F.lit(year_start(year)).cast("timestamp_ntz")
    hi = F.lit(year_start(year + 1)).cast("timestamp_ntz")
    return (instant >= lo) & (instant < hi)
