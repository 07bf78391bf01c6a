"""Proposed descriptors against a plain count over each file's values."""

from __future__ import annotations

import re

import pytest
from staffline.sources import descriptors as D
from staffline.sources import landed


def fits_integer(text):
    return re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")) is not None and -(2**63) <= int(text) < 2**63


def test_one_value_in_twenty_may_fail(spark):
    """Made-up values around the share that a type may lose."""
    columns = {
        "a": ["1"] * 19 + ["x"], "b": ["1"] * 18 + ["x", None], "c": [None] * 20, "d": ["2024-01-01T00:00:00Z"] * 20,
        "e": [""] * 20, "f": [str(2**63)] * 20,
    }
    rows = spark.createDataFrame([("file", *values) for values in zip(*columns.values())], "source_file string, " + ", ".join(f"{c} string" for c in columns))
    found = {r.name: (r.type, r.nullable, r.missing, r.lost) for r in D.propose(rows, list(columns)).collect()}
    assert found == {
        "a": ("integer", True, 0, 1), "b": ("string", True, 1, 0), "c": ("string", True, 20, 0), "d": ("timestamp", False, 0, 0),
        "e": ("string", False, 0, 0), "f": ("string", False, 0, 0),
    }
    assert D.propose(rows.limit(0), list(columns)).isEmpty()
