"""The three target tables and the rules that guard them.

A :class:`TableSpec` holds a table's columns, its key, its foreign keys and
its name column, so that cleaning and checking code is written once and
driven by the spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    name_column: str
    fields: tuple[tuple[str, str], ...]
    landed: str
    foreign_keys: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]

    @property
    def descriptor_types(self) -> list[tuple[str, str]]:
        return list(self.fields)

    def struct(self) -> T.StructType:
        kinds = {
            "integer": T.LongType(),
            "string": T.StringType(),
            "timestamp": T.TimestampNTZType(),
        }
        return T.StructType([T.StructField(c, kinds[k], True) for c, k in self.fields])


DEPARTMENTS = TableSpec(
    name="departments",
    name_column="department",
    fields=(("id", "integer"), ("department", "string")),
    landed="landed_departments",
)

JOBS = TableSpec(
    name="jobs",
    name_column="job",
    fields=(("id", "integer"), ("job", "string")),
    landed="landed_jobs",
)

HIRES = TableSpec(
    name="hired_employees",
    name_column="name",
    fields=(
        ("id", "integer"),
        ("name", "string"),
        ("datetime", "timestamp"),
        ("department_id", "integer"),
        ("job_id", "integer"),
    ),
    landed="landed_hires",
    foreign_keys=(("department_id", "departments"), ("job_id", "jobs")),
)

SPECS = {spec.name: spec for spec in (DEPARTMENTS, JOBS, HIRES)}

# Longest name a target table stores (VARCHAR(255)).
MAX_NAME = 255

# Largest number of items one insert request may carry over its three lists.
MAX_BATCH_ITEMS = 1000


def spec_for(table_name: str) -> TableSpec:
    """The spec of a known table; unknown or mis-cased names are refused."""
    try:
        return SPECS[table_name]
    except KeyError:
        raise UnknownTable(table_name) from None


class UnknownTable(ValueError):
    """A table name other than departments, jobs or hired_employees."""
