"""Checks that guard the target tables: NOT NULL, length, keys and references.

Every check is a set operation over the whole input: rule columns, one
aggregation per key and anti joins against the (small, broadcast) parent ids.
A rule that evaluates to NULL counts as broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.instants import parse_instant
from staffline.operators.joins import sized_broadcast
from staffline.tables import MAX_BATCH_ITEMS, MAX_NAME

# Reasons a landed hire line is set aside, in the order they are reported.
QUARANTINE_REASONS = (
    "name_missing",
    "name_too_long",
    "datetime_invalid",
    "id_missing",
    "id_repeated",
    "department_unknown",
    "job_unknown",
)


def rule_list(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in the given order; a NULL rule result is broken."""
    return F.filter(
        F.array(*[F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for name, ok in rules]),
        lambda x: x.isNotNull(),
    )


def parent_ids(landed_dimension: DataFrame, name_column: str) -> DataFrame:
    """Ids that have a line with a non-NULL id and non-NULL name."""
    return (
        landed_dimension.filter(F.col("id").isNotNull() & F.col(name_column).isNotNull())
        .select("id")
        .distinct()
    )


def column_violations(clean: DataFrame, table_name: str, name_column: str) -> DataFrame:
    """(table_name, source_file, line_no, rule) for NULL ids and names over 255 characters."""
    rules = F.array(
        F.when(F.col("id").isNull(), F.lit("id_null")),
        F.when(F.length(F.col(name_column)) > MAX_NAME, F.lit("name_too_long")),
    )
    return (
        clean.select(
            F.lit(table_name).alias("table_name"),
            "source_file",
            "line_no",
            F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"),
        )
        .distinct()
    )


def primary_key_problems(clean: DataFrame) -> DataFrame:
    """Ids that are NULL (one row for all) or on more than one row."""
    per_id = clean.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )
    problem = F.when(F.col("id").isNull(), F.lit("null")).otherwise(F.lit("repeated"))
    return per_id.filter(F.col("id").isNull() | (F.col("rows") > 1)).select(
        "id", problem.alias("problem"), "rows", "files"
    )


def orphan_references(children: DataFrame, fk: str, parents: DataFrame) -> DataFrame:
    """(fk, value, rows) for non-NULL references without a parent id."""
    refs = children.filter(F.col(fk).isNotNull())
    orphans = refs.join(
        sized_broadcast(parents.select(F.col("id").alias(fk))), fk, "left_anti"
    )
    return orphans.groupBy(F.col(fk).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(fk).alias("fk"), F.col("value").cast("int"), "rows")


def orphan_references_all(children: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """(fk, value, rows) for every foreign key at once, reading the children once.

    ``parents`` maps each foreign-key column to its parent table (column id).
    Each child row is expanded into one (fk, value) pair per key, and one
    anti join against the (broadcast) union of parent ids finds the orphans.
    """
    pairs = F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).cast("int").alias("value")) for fk in parents])
    refs = children.select(F.explode(pairs).alias("r")).select("r.fk", "r.value").filter(F.col("value").isNotNull())
    known = None
    for fk, df in parents.items():
        part = df.select(F.lit(fk).alias("fk"), F.col("id").cast("int").alias("value"))
        known = part if known is None else known.unionByName(part)
    return (
        refs.join(sized_broadcast(known), ["fk", "value"], "left_anti")
        .groupBy("fk", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hire_line_reasons(
    landed_hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Per distinct landed hire line, its raw values and the load rules it breaks."""
    lines = landed_hires.dropDuplicates(["source_file", "line_no"])
    id_lines = (
        lines.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("id_lines"))
        .filter(F.col("id_lines") > 1)
    )
    dept_ids = sized_broadcast(
        departments.select(F.col("id").alias("department_id"), F.lit(True).alias("dept_known"))
    )
    job_ids = sized_broadcast(jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("job_known")))
    joined = (
        lines.join(id_lines, "id", "left")
        .join(dept_ids, "department_id", "left")
        .join(job_ids, "job_id", "left")
    )
    reasons = rule_list(
        [
            ("name_missing", F.col("name").isNotNull()),
            ("name_too_long", F.col("name").isNull() | (F.length("name") < MAX_NAME)),
            ("datetime_invalid", parse_instant(F.col("datetime")).isNotNull()),
            ("id_missing", F.col("id").isNotNull()),
            ("id_repeated", F.col("id_lines").isNull()),
            ("department_unknown", F.col("department_id").isNull() | F.col("dept_known").isNotNull()),
            ("job_unknown", F.col("job_id").isNull() | F.col("job_known").isNotNull()),
        ]
    )
    return joined.select(
        "id", "name", "datetime", "department_id", "job_id", "source_file", "line_no",
        reasons.alias("reasons"),
    )


def file_quality_summary(reasons: DataFrame) -> DataFrame:
    """Per (source_file, reason), the number of distinct lines breaking it."""
    return (
        reasons.select("source_file", F.explode("reasons").alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def batch_sizes(requests: DataFrame) -> DataFrame:
    """Items per distinct request and whether they exceed the 1,000-item limit."""
    items = F.size("departments") + F.size("jobs") + F.size("hired_employees")
    return (
        requests.dropDuplicates(["request_id"])
        .select("request_id", items.cast("int").alias("items"))
        .withColumn("over_limit", F.col("items") > MAX_BATCH_ITEMS)
    )


def id_bases(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, its largest id, the numbering base (1 when empty) and the next id."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.max(F.col("id").cast("bigint")).alias("max_id")).select(
            F.lit(name).alias("table_name"),
            "max_id",
            F.coalesce("max_id", F.lit(1).cast("bigint")).alias("base"),
        ).withColumn("next_id", F.col("base") + 1)
        out = row if out is None else out.unionByName(row)
    return out
