"""Courses known only through landed calls: facts built by Spark equal a plain-Python reading of the bodies."""

from __future__ import annotations

import json
import os

import duckdb

from coursepulse import jobs


def _brute_force_quiz_attempts(tables: str) -> dict[tuple[int, int], int]:
    rows = duckdb.connect().execute(
        f"SELECT course_id, function, params, seq, body, error FROM read_parquet('{os.path.join(tables, 'api_responses.parquet')}')"
    ).fetchall()
    calls = {}
    for course, fn, params, seq, body, error in rows:
        calls[(course, fn, seq)] = (dict(params) if not isinstance(params, dict) else params, body, error)

    def usable(body, error):
        if error is not None or body is None:
            return None
        try:
            data = json.loads(body)
        except ValueError:
            return None
        if isinstance(data, dict) and data.get("exception"):
            return None
        return data

    modules, enrolled, attempts = {}, set(), {}
    for (course, fn, seq), (params, body, error) in sorted(calls.items(), key=lambda kv: kv[0][2]):
        data = usable(body, error)
        if data is None:
            continue
        if fn == "core_course_get_contents" and isinstance(data, list):
            for section in data:
                for m in section.get("modules") or []:
                    if m.get("id"):
                        modules[(course, m["id"])] = (m.get("modname"), m.get("instance"))
        elif fn == "core_enrol_get_enrolled_users" and isinstance(data, list):
            enrolled |= {(course, u["id"]) for u in data if isinstance(u.get("id"), int)}
    quizzes = {(c, inst): cmid for (c, cmid), (mod, inst) in modules.items() if mod == "quiz"}
    for (course, fn, seq), (params, body, error) in calls.items():
        data = usable(body, error)
        if fn != "mod_quiz_get_user_attempts" or data is None:
            continue
        records = data if isinstance(data, list) else data.get("attempts") or []
        quiz, user = int(params["quizid"]), int(params["userid"])
        for a in records:
            if (course, quiz) in quizzes and (course, user) in enrolled:
                attempts[a["id"]] = (course, quizzes[(course, quiz)])
    counts: dict[tuple[int, int], int] = {}
    for key in attempts.values():
        counts[key] = counts.get(key, 0) + 1
    return counts


def test_landed_quiz_attempts_match_a_plain_reading(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    expected = _brute_force_quiz_attempts(tables)
    facts = jobs.landed_export(spark, tables).quiz_attempts()
    got = {(r.course_id, r.cmid): r["count"] for r in facts.groupBy("course_id", "cmid").count().collect()}
    assert got == expected and got
    overview = {(r.course_id, r.kind, r.cmid): r.rows for r in jobs.landed_course_analysis(spark, tables).collect()}
    assert all(overview[(c, "quiz", m)] == n for (c, m), n in expected.items())


PARAMS = {
    "mod_quiz_get_user_attempts": ("quiz", "quizid"),
    "mod_assign_get_submissions": ("assign", "assignmentids[0]"),
    "mod_assign_get_grades": ("assign", "assignmentids[0]"),
    "mod_h5pactivity_get_user_attempts": ("h5pactivity", "h5pactivityid"),
    "mod_h5pactivity_get_results": ("h5pactivity", "h5pactivityid"),
    "mod_forum_get_forum_discussions": ("forum", "forumid"),
    "mod_data_get_entries": ("data", "databaseid"),
}


def test_landed_audit_counts_failed_calls(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT course_id, function, seq, params, body, error FROM read_parquet('{os.path.join(tables, 'api_responses.parquet')}')"
    ).fetchall()
    failed: dict[tuple[int, str, int], int] = {}
    for course, fn, _seq, params, body, error in rows:
        if fn not in PARAMS:
            continue
        params = dict(params) if not isinstance(params, dict) else params
        bad = error is not None or body is None
        if not bad:
            try:
                data = json.loads(body)
                bad = isinstance(data, dict) and bool(data.get("exception"))
            except ValueError:
                bad = True
        if bad:
            kind, key = PARAMS[fn]
            k = (course, kind, int(params[key]))
            failed[k] = failed.get(k, 0) + 1
    export = jobs.landed_export(spark, tables)
    instance = {(r.course_id, r.kind, r.cmid): r.instance for r in export.activities.collect()}
    audit = jobs.landed_export_audit(spark, tables).collect()
    for r in audit:
        if r.kind != "forum":
            assert r.failed_calls == failed.get((r.course_id, r.kind, instance[(r.course_id, r.kind, r.cmid)]), 0), r
        assert r.status == ("saved" if r.rows > 0 else "failed" if r.failed_calls > 0 else "empty")
    assert sum(r.failed_calls for r in audit if r.kind != "forum") > 0
