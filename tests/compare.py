"""Multiset comparison of query results, tolerant of last-bit float differences."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "selections", "course_modules", "enrolments", "activity_settings", "quiz_attempt_log", "assign_submissions",
    "assign_grades", "h5p_attempt_log", "h5p_results", "forum_post_log", "data_entries", "api_responses",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=0)
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((0, str(x)) if not isinstance(x, float) else (1, "") for x in row)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    problems = []
    if len(expected) != len(actual):
        problems.append(f"row count: expected {len(expected)}, got {len(actual)}")
    e = sorted(expected, key=lambda r: (_sort_key(r), [_norm(x) for x in r if isinstance(x, float)]))
    a = sorted(actual, key=lambda r: (_sort_key(r), [_norm(x) for x in r if isinstance(x, float)]))
    for x, y in zip(e, a):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"expected {x}\n   got      {y}")
            if len(problems) >= limit:
                break
    return problems
