"""Batch-insert requests: item rules, new names, id numbering and ordered application.

A request carries three lists (departments, jobs, hires). Copies of a request
share its request_id and are identical, so requests are deduplicated first.
Requests apply in (received_at, request_id) order.

Applying them one by one is inherently sequential: a hire may reference a
department id that only exists once an earlier request added enough new
departments. The set-based form below uses two facts. A request's own rules
(sizes, names, instants, references to existing ids) do not depend on other
requests. And the departments (or jobs) that exist after request r are the
initial ids plus base+1 .. base+N(r), where N(r) counts distinct new names of
accepted requests up to r. Only requests that reference an id above the
current maximum depend on N, and acceptance only grows N, so iterating
"accept what the current N allows" from the independent requests reaches the
one consistent outcome, which is the sequential one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.instants import parse_instant
from staffline.operators.joins import sized_broadcast
from staffline.operators.sequence import number_rows, prefix_sum
from staffline.session import checkpoint_root
from staffline.tables import MAX_BATCH_ITEMS, MAX_NAME

ORDER = ["received_at", "request_id"]
# Where numbering starts on a table without ids: the first new id is one more.
FIRST_BASE = 1


def name_ok(name: Column) -> Column:
    """Insert rule for any name: not NULL and 2 to 255 characters."""
    return F.coalesce(name.isNotNull() & F.length(name).between(2, MAX_NAME), F.lit(False))


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def dimension_items(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, kind, pos, name) for department and job items, pos 1-based."""
    reqs = distinct_requests(requests)
    d = reqs.select(
        "request_id", "received_at", F.lit("department").alias("kind"),
        F.posexplode("departments").alias("p", "item"),
    ).select("request_id", "received_at", "kind", (F.col("p") + 1).cast("int").alias("pos"), F.col("item.department").alias("name"))
    j = reqs.select(
        "request_id", "received_at", F.lit("job").alias("kind"),
        F.posexplode("jobs").alias("p", "item"),
    ).select("request_id", "received_at", "kind", (F.col("p") + 1).cast("int").alias("pos"), F.col("item.job").alias("name"))
    return d.unionByName(j)


def hire_items(requests: DataFrame) -> DataFrame:
    """One row per hire item with its parsed instant and the rules it breaks."""
    reqs = distinct_requests(requests)
    items = reqs.select(
        "request_id", "received_at", F.posexplode("hired_employees").alias("p", "item")
    ).select(
        "request_id",
        "received_at",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("item.name").alias("name"),
        F.col("item.datetime").alias("datetime_text"),
        F.col("item.department_id").alias("department_id"),
        F.col("item.job_id").alias("job_id"),
    ).withColumn("datetime", parse_instant(F.col("datetime_text")))
    violations = F.filter(
        F.array(
            F.when(~name_ok(F.col("name")), F.lit("name")),
            F.when(F.col("datetime").isNull(), F.lit("datetime")),
            F.when(~F.coalesce(F.col("department_id") > 0, F.lit(False)), F.lit("department_id")),
            F.when(~F.coalesce(F.col("job_id") > 0, F.lit(False)), F.lit("job_id")),
        ),
        lambda v: v.isNotNull(),
    )
    return items.withColumn("violations", violations)


def first_new_names(items: DataFrame, existing: DataFrame) -> DataFrame:
    """Valid names not in ``existing`` (column name), with their first (request, position)."""
    valid = items.filter(name_ok(F.col("name")))
    order = F.struct("received_at", "request_id", "pos")
    firsts = valid.groupBy("name").agg(F.min_by(F.struct("request_id", "pos"), order).alias("f"), F.min(order).alias("o"))
    return firsts.join(existing.select("name").distinct(), "name", "left_anti").select(
        "name", F.col("f.request_id").alias("first_request_id"), F.col("f.pos").alias("first_pos"), F.col("o").alias("first_order")
    )


def number_after(df: DataFrame, order: list[str], base: int, name: str = "id") -> DataFrame:
    """Ids base+1, base+2, ... in ``order``, with no gaps."""
    return number_rows(df, order, "_k").withColumn(name, (F.col("_k") + F.lit(base)).cast("bigint")).drop("_k")


def merge_names(target: DataFrame, requests: DataFrame, kind: str, column: str) -> DataFrame:
    """Upsert the new names of all requests into a dimension table (id, ``column``).

    Known names keep their rows; each new valid name, in first-occurrence
    order, gets the next id after the table's largest. Merging the result
    again adds nothing.
    """
    base = id_base(target)
    items = dimension_items(requests).filter(F.col("kind") == kind)
    new = first_new_names(items, target.select(F.col(column).alias("name")))
    order = new.select(
        "name",
        F.col("first_order.received_at").alias("_o1"),
        F.col("first_order.request_id").alias("_o2"),
        F.col("first_order.pos").alias("_o3"),
    )
    numbered = number_after(order, ["_o1", "_o2", "_o3"], base)
    return target.select(F.col("id").cast("int").alias("id"), column).unionByName(
        numbered.select(F.col("id").cast("int").alias("id"), F.col("name").alias(column))
    )


def id_base(table: DataFrame) -> int:
    """Largest id of a table, or 1 when it has none (so the first new id is 2)."""
    top = table.agg(F.max(F.col("id").cast("bigint"))).first()[0]
    return int(top) if top is not None else FIRST_BASE


def apply_requests(
    requests: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    hires: DataFrame | None = None,
    last_ids: dict[str, int | None] | None = None,
) -> dict[str, DataFrame]:
    """Apply requests in arrival order, each all-or-nothing.

    ``departments`` (id, department), ``jobs`` (id, job) and ``hires`` (id)
    are the tables before the first request. Callers that know the largest id of
    a table pass it by name in ``last_ids`` (None: empty); hires are only read for theirs. Returns ``outcomes`` (one row per
    request), ``reasons`` (the rules each request breaks) and the rows to
    add: ``departments``, ``jobs``, ``hires``.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    known, tables = last_ids or {}, {"departments": departments, "jobs": jobs, "hired_employees": hires}
    base_d, base_j, base_h = (
        id_base(rows) if table not in known else FIRST_BASE if known[table] is None else known[table] for table, rows in tables.items()
    )

    reqs = number_rows(
        distinct_requests(requests).select(
            "request_id", "received_at",
            F.size("departments").alias("n_dep"), F.size("jobs").alias("n_job"), F.size("hired_employees").alias("n_hire"),
        ),
        ORDER,
        "rseq",
    )
    keys = reqs.select("request_id", "rseq")

    # Rules a request breaks on its own, and how far past the current largest
    # department or job id its hires reach.
    dims = dimension_items(requests).join(keys, "request_id")
    hire = hire_items(requests).join(keys, "request_id")

    dep_ids = sized_broadcast(departments.select(F.col("id").cast("bigint").alias("d"), F.lit(True).alias("d_known")))
    job_ids = sized_broadcast(jobs.select(F.col("id").cast("bigint").alias("j"), F.lit(True).alias("j_known")))
    fk = hire.select("rseq", F.col("department_id").cast("bigint").alias("d"), F.col("job_id").cast("bigint").alias("j"), "violations")
    fk = fk.join(dep_ids, "d", "left").join(job_ids, "j", "left")
    per_hire = fk.groupBy("rseq").agg(
        F.max((F.size("violations") > 0).cast("int")).alias("bad_hire"),
        F.max(F.when(F.col("d_known").isNull() & (F.col("d") > base_d), F.col("d") - base_d)).alias("need_d"),
        F.max(F.when(F.col("j_known").isNull() & (F.col("j") > base_j), F.col("j") - base_j)).alias("need_j"),
        F.max((F.col("d_known").isNull() & (F.col("d") <= base_d)).cast("int")).alias("gap_d"),
        F.max((F.col("j_known").isNull() & (F.col("j") <= base_j)).cast("int")).alias("gap_j"),
    )
    per_dim = dims.groupBy("rseq").agg(
        F.max(((F.col("kind") == "department") & ~name_ok(F.col("name"))).cast("int")).alias("bad_dep"),
        F.max(((F.col("kind") == "job") & ~name_ok(F.col("name"))).cast("int")).alias("bad_job"),
    )

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) == 1

    static_reasons = F.filter(
        F.array(
            F.when(F.col("n_dep") + F.col("n_job") + F.col("n_hire") > MAX_BATCH_ITEMS, F.lit("too_many_items")),
            F.when(flag("bad_dep"), F.lit("invalid_department_name")),
            F.when(flag("bad_job"), F.lit("invalid_job_name")),
            F.when(flag("bad_hire"), F.lit("invalid_hire")),
            F.when(flag("gap_d"), F.lit("unknown_department")),
            F.when(flag("gap_j"), F.lit("unknown_job")),
        ),
        lambda r: r.isNotNull(),
    )
    status = (
        reqs.join(per_hire, "rseq", "left")
        .join(per_dim, "rseq", "left")
        .select(
            "rseq", "request_id", "n_hire",
            static_reasons.alias("static_reasons"),
            F.coalesce(F.col("need_d"), F.lit(0)).alias("need_d"),
            F.coalesce(F.col("need_j"), F.lit(0)).alias("need_j"),
        )
        .withColumn("static_ok", F.size("static_reasons") == 0)
        .checkpoint()
    )

    # Names that a request would add if accepted (not yet in the tables).
    existing = (
        departments.select(F.lit("department").alias("kind"), F.col("department").alias("name"))
        .unionByName(jobs.select(F.lit("job").alias("kind"), F.col("job").alias("name")))
        .distinct()
    )
    cand = (
        dims.join(status.filter("static_ok").select("rseq"), "rseq", "left_semi")
        .join(existing, ["kind", "name"], "left_anti")
        .groupBy("kind", "rseq", "name").agg(F.min("pos").alias("pos"))
        .checkpoint()
    )

    # Requests whose hires need ids that earlier requests may create: accept
    # what the names added so far allow, and repeat until nothing changes.
    dependent = status.filter(F.col("static_ok") & ((F.col("need_d") > 0) | (F.col("need_j") > 0))).select(
        "rseq", "need_d", "need_j"
    ).checkpoint()
    accepted = status.filter(F.col("static_ok") & (F.col("need_d") == 0) & (F.col("need_j") == 0)).select("rseq")
    if dependent.limit(1).count() > 0:
        accepted = accepted.checkpoint()
        count = accepted.count()
        while True:
            ok = (
                dependent.join(_names_before(cand, accepted, dependent), "rseq", "left")
                .filter(
                    (F.coalesce(F.col("n_d"), F.lit(0)) >= F.col("need_d"))
                    & (F.coalesce(F.col("n_j"), F.lit(0)) >= F.col("need_j"))
                )
                .select("rseq")
            )
            nxt = status.filter(F.col("static_ok") & (F.col("need_d") == 0) & (F.col("need_j") == 0)).select("rseq").unionByName(ok).checkpoint()
            new_count = nxt.count()
            accepted = nxt
            if new_count == count:
                break
            count = new_count

    # Ids of added rows: new names in first-occurrence order, hires by prefix sums.
    accepted = accepted.withColumn("accepted", F.lit(True)).checkpoint()
    firsts_all = _first_accepted(cand, accepted)
    new_d = firsts_all.filter(F.col("kind") == "department")
    new_j = firsts_all.filter(F.col("kind") == "job")
    added_d = number_after(new_d, ["rseq", "pos"], base_d).select(
        F.col("id"), F.col("name").alias("department"), "rseq", "pos"
    ).checkpoint()
    added_j = number_after(new_j, ["rseq", "pos"], base_j).select(
        F.col("id"), F.col("name").alias("job"), "rseq", "pos"
    ).checkpoint()

    hires_per = status.join(accepted, "rseq").select("rseq", F.col("n_hire").cast("bigint").alias("n"))
    firsts = prefix_sum(hires_per, "rseq", "n", "cum").select(
        "rseq", "n", (F.lit(base_h) + F.col("cum") - F.col("n") + 1).alias("first_hire_id")
    )
    added_h = hire.join(firsts, "rseq").select(
        (F.col("first_hire_id") + F.col("pos") - 1).cast("bigint").alias("id"),
        "name",
        "datetime",
        F.col("department_id").cast("int").alias("department_id"),
        F.col("job_id").cast("int").alias("job_id"),
        "request_id",
        "pos",
        "rseq",
    )

    count_d = added_d.groupBy("rseq").agg(F.count(F.lit(1)).cast("int").alias("added_departments"))
    count_j = added_j.groupBy("rseq").agg(F.count(F.lit(1)).cast("int").alias("added_jobs"))
    is_acc = F.coalesce(F.col("accepted"), F.lit(False))
    outcomes = (
        status.join(accepted, "rseq", "left")
        .join(count_d, "rseq", "left")
        .join(count_j, "rseq", "left")
        .join(firsts.select("rseq", "first_hire_id"), "rseq", "left")
        .select(
            "request_id",
            "rseq",
            F.when(is_acc, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            F.when(is_acc, F.coalesce("added_departments", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("added_departments"),
            F.when(is_acc, F.coalesce("added_jobs", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("added_jobs"),
            F.when(is_acc, F.col("n_hire")).otherwise(F.lit(0)).cast("int").alias("added_hires"),
            F.when(is_acc & (F.col("n_hire") > 0), F.col("first_hire_id")).cast("bigint").alias("first_hire_id"),
        )
    )
    late = (
        dependent.join(accepted.select("rseq"), "rseq", "left_anti")
        .join(_names_before(cand, accepted, dependent), "rseq", "left")
        .select(
            "rseq",
            F.filter(
                F.array(
                    F.when(F.coalesce(F.col("n_d"), F.lit(0)) < F.col("need_d"), F.lit("unknown_department")),
                    F.when(F.coalesce(F.col("n_j"), F.lit(0)) < F.col("need_j"), F.lit("unknown_job")),
                ),
                lambda r: r.isNotNull(),
            ).alias("late_reasons"),
        )
    )
    reasons = status.join(late, "rseq", "left").select(
        "request_id",
        "rseq",
        F.when(F.col("static_ok"), F.coalesce(F.col("late_reasons"), F.array().cast("array<string>")))
        .otherwise(F.col("static_reasons"))
        .alias("reasons"),
    )
    return {"outcomes": outcomes, "departments": added_d, "jobs": added_j, "hires": added_h, "reasons": reasons}


def _first_accepted(cand: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per (kind, new name), its first (request, position) among accepted requests."""
    return (
        cand.join(accepted.select("rseq"), "rseq", "left_semi")
        .groupBy("kind", "name")
        .agg(F.min(F.struct("rseq", "pos")).alias("f"))
        .select("kind", "name", F.col("f.rseq").alias("rseq"), F.col("f.pos").alias("pos"))
    )


def _names_before(cand: DataFrame, accepted: DataFrame, dependent: DataFrame) -> DataFrame:
    """(rseq, n_d, n_j) for each dependent request r.

    N(r) per kind: distinct new names whose first accepted occurrence is
    before r, plus r's own new names not added earlier. Both kinds are
    counted in one pass, with prefix sums kept apart by kind.
    """
    kinds = F.explode(F.array(F.lit("department"), F.lit("job"))).alias("kind")
    first = _first_accepted(cand, accepted).select("kind", "name", F.col("rseq").alias("g"))
    per_g = first.groupBy("kind", F.col("g").alias("rseq")).agg(F.count(F.lit(1)).alias("c"))
    points = per_g.unionByName(dependent.select("rseq", kinds).withColumn("c", F.lit(0).cast("bigint"))).groupBy(
        "kind", "rseq"
    ).agg(F.sum("c").alias("c"))
    before = prefix_sum(points, "rseq", "c", "cum", by=("kind",)).select(
        "kind", "rseq", (F.col("cum") - F.col("c")).alias("a")
    )
    own = cand.join(dependent.select("rseq"), "rseq", "left_semi").join(first, ["kind", "name"], "left")
    own_new = own.filter(F.col("g").isNull() | (F.col("g") >= F.col("rseq"))).groupBy("kind", "rseq").agg(
        F.count(F.lit(1)).alias("b")
    )
    n = (
        dependent.select("rseq", kinds)
        .join(before, ["kind", "rseq"], "left")
        .join(own_new, ["kind", "rseq"], "left")
        .select("kind", "rseq", (F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))).alias("n"))
    )
    return n.groupBy("rseq").agg(
        F.sum(F.when(F.col("kind") == "department", F.col("n")).otherwise(0)).alias("n_d"),
        F.sum(F.when(F.col("kind") == "job", F.col("n")).otherwise(0)).alias("n_j"),
    )
