"""Plain sequential versions of the load and insert rules, for comparison in tests."""

from __future__ import annotations

from staffline.plans.sqltext import instant
from tests.oracle import duckdb_rows

LANDED_OF = {"departments": "landed_departments", "jobs": "landed_jobs", "hired_employees": "landed_hires"}
NAME_OF = {"departments": "department", "jobs": "job", "hired_employees": "name"}


def cleaned_rows(data_dir: str) -> dict[tuple[str, str], list[tuple]]:
    """(table, file) -> cleaned rows (id, name, datetime, department_id, job_id)."""
    out: dict[tuple[str, str], list[tuple]] = {}
    for t in ("departments", "jobs"):
        _, rows = duckdb_rows(
            data_dir,
            f"SELECT source_file, id, {NAME_OF[t]} FROM {LANDED_OF[t]} WHERE {NAME_OF[t]} IS NOT NULL",
        )
        for f, i, n in rows:
            out.setdefault((t, f), []).append((i, n, None, None, None))
    _, rows = duckdb_rows(
        data_dir,
        f"SELECT source_file, id, name, {instant('datetime')} AS dt, department_id, job_id FROM landed_hires",
    )
    for f, i, n, dt, d, j in rows:
        if dt is not None and n is not None and len(n) < 255:
            out.setdefault(("hired_employees", f), []).append((i, n, dt, d, j))
    return out


def sequential_load(entries, rows_by_file, preloaded=None):
    """entries: (seq, table, file, ok) in any order -> ({seq: loaded?}, {table: [rows]})."""
    ids = {t: set((preloaded or {}).get(t, ())) for t in LANDED_OF}
    tables = {t: [] for t in LANDED_OF}
    status = {}
    for seq, table, file, ok in sorted(entries):
        rows = rows_by_file.get((table, file), [])
        good = ok
        if good:
            kept = [r[0] for r in rows]
            good = all(i is not None for i in kept) and len(kept) == len(set(kept))
            good = good and all(len(r[1]) <= 255 for r in rows)
            good = good and not (set(kept) & ids[table])
            if table == "hired_employees":
                good = good and all(r[3] is None or r[3] in ids["departments"] for r in rows)
                good = good and all(r[4] is None or r[4] in ids["jobs"] for r in rows)
        status[seq] = good
        if good:
            ids[table] |= {r[0] for r in rows}
            tables[table].extend(rows)
    return status, tables


def name_ok(n):
    return n is not None and 2 <= len(n) <= 255


def sequential_apply(requests, hire_items, departments, jobs, hire_ids):
    """requests: (received_at, request_id, dept_names, job_names) sorted or not;
    hire_items: request_id -> [(pos, violations, department_id, job_id)];
    departments/jobs: {id: name}; hire_ids: set of ids. Returns {request_id: outcome row}."""
    dep = dict(departments)
    job = dict(jobs)
    top_h = max(hire_ids) if hire_ids else 1
    out = {}
    for received, rid, dnames, jnames in sorted(requests):
        hires = hire_items.get(rid, [])
        ok = len(dnames) + len(jnames) + len(hires) <= 1000
        ok = ok and all(name_ok(n) for n in dnames) and all(name_ok(n) for n in jnames)
        ok = ok and all(not v for _, v, _, _ in hires)
        new_d, new_j = [], []
        if ok:
            known = set(dep.values())
            for n in dnames:
                if n not in known and n not in new_d:
                    new_d.append(n)
            known = set(job.values())
            for n in jnames:
                if n not in known and n not in new_j:
                    new_j.append(n)
            base_d = max(dep) if dep else 1
            base_j = max(job) if job else 1
            d_after = set(dep) | {base_d + k for k in range(1, len(new_d) + 1)}
            j_after = set(job) | {base_j + k for k in range(1, len(new_j) + 1)}
            ok = all(d in d_after and j in j_after for _, _, d, j in hires)
        if ok:
            base_d = max(dep) if dep else 1
            base_j = max(job) if job else 1
            for k, n in enumerate(new_d, start=1):
                dep[base_d + k] = n
            for k, n in enumerate(new_j, start=1):
                job[base_j + k] = n
            first = top_h + 1 if hires else None
            top_h += len(hires)
            out[rid] = ("accepted", len(new_d), len(new_j), len(hires), first)
        else:
            out[rid] = ("rejected", 0, 0, 0, None)
    return out, dep, job
