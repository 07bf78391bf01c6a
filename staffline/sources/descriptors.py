"""Schema descriptors: validation and binding of file fields by position.

A descriptor is a list of fields ``{name, type, nullable, description}``.
It is valid when it has at least one field and every field has a non-empty
name, a type of exactly ``integer``, ``string`` or ``timestamp`` and a
non-NULL ``nullable``. File field *i* binds to descriptor field *i* and takes
its name: integers become ``bigint`` (NULL unless a whole number in range),
strings stay exact, timestamps are parsed to UTC wall time. Extra descriptor
fields are NULL; file fields beyond the descriptor are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.instants import parse_instant

# Field types a descriptor may declare.
FIELD_TYPES = ("integer", "string", "timestamp")


class InvalidDescriptor(ValueError):
    """A descriptor that is missing or does not yield a usable schema."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool


def field_problem(f: Column) -> Column:
    """Why one descriptor field (a struct column) is unusable, or NULL."""
    return (
        F.when(f.isNull(), F.lit("field is NULL"))
        .when(f["name"].isNull() | (f["name"] == ""), F.lit("name is missing"))
        .when(f["type"].isNull(), F.lit("type is missing"))
        .when(~f["type"].isin(*FIELD_TYPES), F.concat(F.lit("unknown type '"), f["type"], F.lit("'")))
        .when(f["nullable"].isNull(), F.lit("nullable is missing"))
    )


def validate(descriptors: DataFrame) -> DataFrame:
    """Per descriptor: ``schema_path, valid, fields, error`` (first failing field)."""
    problems = F.transform(
        F.coalesce(F.col("fields"), F.array()),
        lambda f, i: F.when(
            field_problem(f).isNotNull(),
            F.concat(F.lit("field "), (i + 1).cast("string"), F.lit(": "), field_problem(f)),
        ),
    )
    first = F.get(F.filter(problems, lambda p: p.isNotNull()), 0)
    n = F.coalesce(F.size("fields"), F.lit(0))
    error = F.when(n == 0, F.lit("descriptor has no fields")).otherwise(first)
    return descriptors.select(
        "schema_path",
        error.isNull().alias("valid"),
        n.cast("int").alias("fields"),
        error.alias("error"),
    )


def load(spark: SparkSession, descriptors: DataFrame, schema_path: str) -> list[Field]:
    """Fetch one descriptor (a few rows of metadata) and check it, or raise."""
    if not schema_path:
        raise InvalidDescriptor("schema_path is empty")
    rows = descriptors.filter(F.col("schema_path") == schema_path).select("fields").collect()
    if not rows:
        raise InvalidDescriptor(f"no descriptor at {schema_path}")
    fields = rows[0]["fields"] or []
    if not fields:
        raise InvalidDescriptor(f"{schema_path}: descriptor has no fields")
    out = []
    for pos, f in enumerate(fields, start=1):
        if f is None or not f["name"]:
            raise InvalidDescriptor(f"{schema_path}: field {pos}: name is missing")
        if f["type"] not in FIELD_TYPES:
            raise InvalidDescriptor(f"{schema_path}: field {pos}: unknown type '{f['type']}'")
        if f["nullable"] is None:
            raise InvalidDescriptor(f"{schema_path}: field {pos}: nullable is missing")
        out.append(Field(f["name"], f["type"], bool(f["nullable"])))
    return out


def from_json(doc: dict) -> list[Field]:
    """Check a descriptor given as parsed JSON (``{"fields": [...]}``), or raise."""
    fields = doc.get("fields") if isinstance(doc, dict) else None
    if not fields:
        raise InvalidDescriptor("descriptor has no fields")
    out = []
    for pos, f in enumerate(fields, start=1):
        if not isinstance(f, dict) or not f.get("name"):
            raise InvalidDescriptor(f"field {pos}: name is missing")
        if f.get("type") not in FIELD_TYPES:
            raise InvalidDescriptor(f"field {pos}: unknown type '{f.get('type')}'")
        if f.get("nullable") is None:
            raise InvalidDescriptor(f"field {pos}: nullable is missing")
        out.append(Field(f["name"], f["type"], bool(f["nullable"])))
    return out


def convert(text: Column, kind: str) -> Column:
    """Convert one field's text by its declared type."""
    if kind == "integer":
        return _integer(text)
    if kind == "string":
        return text.cast("string")
    return parse_instant(text.cast("string"))


def _integer(text: Column) -> Column:
    """Whole numbers in 64-bit range; anything else is NULL."""
    t = F.trim(text.cast("string"))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(T.LongType())).cast("bigint")


def propose(lines: DataFrame, file_fields: list[str]) -> DataFrame:
    """A type for every field of every file, judged by the field's values.

    A field gets the first of integer, timestamp and string that at most one
    value in 20 fails to convert to; without values it is a string. Columns:
    source_file, position, name, type, nullable, missing, lost. ``lost`` counts
    the values that the type turns into NULL. Files are only counted over,
    so their number and size do not matter.
    """
    counts = []
    for position, name in enumerate(file_fields, start=1):
        text = F.col(name).cast("string")
        failing = {kind: F.count_if(text.isNotNull() & convert(text, kind).isNull()).alias(kind) for kind in ("integer", "timestamp")}
        counts.append(F.struct(
            F.lit(position).alias("position"), F.lit(name).alias("name"), F.count(text).alias("held"),
            F.count_if(text.isNull()).alias("missing"), *failing.values(),
        ))
    each = lines.groupBy("source_file").agg(F.array(*counts).alias("fields")).select("source_file", F.explode("fields").alias("f")).select("source_file", "f.*")
    fits = {kind: (F.col("held") > 0) & (F.col(kind) * 20 <= F.col("held")) for kind in ("integer", "timestamp")}
    kind = F.when(fits["integer"], "integer").when(fits["timestamp"], "timestamp").otherwise("string")
    lost = F.when(fits["integer"], F.col("integer")).when(fits["timestamp"], F.col("timestamp")).otherwise(F.lit(0))
    return each.select("source_file", "position", "name", kind.alias("type"), (F.col("missing") + lost > 0).alias("nullable"), "missing", lost.alias("lost"))


def from_proposals(proposed: DataFrame) -> DataFrame:
    """One descriptor per file, named after it: ``schema_path`` and ``fields`` in order."""
    note = F.concat(F.lit("proposed; "), F.col("missing"), F.lit(" missing, "), F.col("lost"), F.lit(" lost")).alias("description")
    fields = F.array_sort(F.collect_list(F.struct("position", F.struct("name", "type", "nullable", note).alias("field"))))
    path = F.concat("source_file", F.lit(".json")).alias("schema_path")
    return proposed.groupBy("source_file").agg(fields.alias("fields")).select(path, F.col("fields.field").alias("fields"))


def bind(df: DataFrame, file_fields: list[str], fields: list[Field], keep: list[str] = ()) -> DataFrame:
    """Bind the file's fields (columns ``file_fields``, in order) to descriptor fields by position."""
    cols = []
    for i, f in enumerate(fields):
        if i < len(file_fields):
            value = convert(F.col(file_fields[i]).cast("string"), f.type)
        else:
            value = F.lit(None)
        target = {"integer": "bigint", "string": "string", "timestamp": "timestamp_ntz"}[f.type]
        cols.append(value.cast(target).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def struct_of(fields: list[Field]) -> T.StructType:
    """All-text schema with the descriptor's names, for reading CSV before conversion."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields])
