"""Distributed fetch with retries, against an in-process stand-in service (no sockets)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.sources import fetch

LANDED = dt.datetime(2026, 2, 1)


def flaky_service():
    """Made-up service: fails twice for quiz 1, always for quiz 2, raises an API error for quiz 3."""
    seen: dict[str, int] = {}

    def transport(function, params):
        key = params.get("quizid", "")
        seen[key] = seen.get(key, 0) + 1
        if key == "1" and seen[key] <= 2:
            raise ConnectionError("reset")
        if key == "2":
            raise TimeoutError("timed out")
        if key == "3":
            return json.dumps({"exception": "e", "message": "denied"})
        return json.dumps({"attempts": [], "echo": params})

    return transport


def test_call_with_retries():
    t = flaky_service()
    assert fetch.call_with_retries(t, "f", {"quizid": "1"}, 3, 0)[1:] == (None, 3)
    body, error, attempts = fetch.call_with_retries(t, "f", {"quizid": "2"}, 3, 0)
    assert body is None and error == "TimeoutError: timed out" and attempts == 3
    body, error, attempts = fetch.call_with_retries(t, "f", {"quizid": "3"}, 3, 0)
    assert json.loads(body)["message"] == "denied" and error is None and attempts == 3


def test_fetch_lands_one_row_per_request(spark):
    requests = spark.range(40).select(
        F.lit(1).cast("long").alias("course_id"),
        F.lit("mod_quiz_get_user_attempts").alias("function"),
        F.create_map(F.lit("quizid"), (F.col("id") % 5).cast("string"), F.lit("userid"), F.col("id").cast("string")).alias("params"),
        F.col("id").alias("seq"),
    )
    landing = os.path.join(tempfile.mkdtemp(prefix="fetch-"), "landed")
    landed = fetch.land_calls(requests, flaky_service, landing, calls_in_flight=4, pause_seconds=0)
    rows = landed.collect()
    assert len(rows) == 40 and len({r.seq for r in rows}) == 40
    by_quiz = {}
    for r in rows:
        by_quiz.setdefault(r.params["quizid"], set()).add((r.error is None, r.body is None))
    assert by_quiz["2"] == {(False, True)}
    assert by_quiz["0"] == {(True, False)}


ANSWERS = {
    # A made-up course with one activity of each kind.
    "core_course_get_contents": [{"modules": [{"id": 10 + i, "modname": kind, "instance": i, "name": kind} for i, kind in enumerate(("quiz", "assign", "h5pactivity", "forum", "data"), 1)]}],
    "core_enrol_get_enrolled_users": [{"id": 7}, {"id": 8}],
    "mod_quiz_get_quizzes_by_courses": {"quizzes": [{"id": 1, "name": "Q", "sumgrades": 10, "grade": 100}]},
    "mod_assign_get_assignments": {"courses": [{"assignments": [{"id": 2, "name": "A"}, {"id": 9, "name": "not chosen"}]}]},
    "mod_h5pactivity_get_h5pactivities_by_courses": {"h5pactivities": [{"id": 3, "name": "H"}]},
    "mod_forum_get_forums_by_courses": [{"id": 4, "name": "F"}],
    "mod_data_get_databases_by_courses": {"databases": [{"id": 5, "name": "D"}]},
    "mod_assign_get_submissions": {"assignments": [{"assignmentid": 2, "submissions": [{"id": 20, "userid": 7, "status": "submitted", "timemodified": 900, "timecreated": 800}]}]},
    "mod_assign_get_grades": {"assignments": [{"assignmentid": 2, "grades": [{"userid": 7, "grade": "73.50000"}]}]},
    "mod_h5pactivity_get_user_attempts": {"attempts": [{"id": 30, "userid": 7, "timecreated": 5, "timemodified": 65}]},
    "mod_h5pactivity_get_results": {"results": [{"id": 31, "attemptid": 30, "score": 3, "maxscore": 4}]},
    "mod_forum_get_forum_discussions": {"discussions": [{"discussion": 0, "id": 40}]},
    "mod_forum_get_discussion_posts": {"posts": [{"id": 41, "parent": 0, "userid": 8, "timecreated": 70, "subject": "Hi"}]},
    "mod_data_get_entries": {"entries": [{"id": 50, "userid": 8, "timecreated": 80, "approved": True}]},
}


def course_service(log):
    """A service with that course; it notes every call in the folder ``log``."""

    def transport(function, params):
        with open(os.path.join(log, uuid.uuid4().hex), "w") as f:
            f.write(json.dumps([function, sorted(params.items())]))
        if function == "mod_quiz_get_user_attempts":
            user = int(params["userid"])
            return json.dumps({"attempts": [{"id": user * 10, "attempt": 1, "state": "finished", "timestart": 60, "timefinish": 120, "sumgrades": user}]})
        return json.dumps(ANSWERS[function])

    return lambda: transport


class Stopped(Exception):
    pass


def test_a_stopped_fetch_of_all_kinds_ends_without_repeating_a_call(spark, tmp_path):
    selections = spark.createDataFrame([(1, "11", "12", "13", "14", "15")], "course_id long, quiz string, assign string, h5pactivity string, forum string, data string")
    log, landing = tmp_path / "log", str(tmp_path / "landing")
    log.mkdir()
    batches = []

    def stop(batch):
        batches.append(batch)
        if len(batches) in (2, 4):
            raise Stopped

    fetch_all = lambda: jobs.fetch_courses(selections, course_service(str(log)), landing, calls_in_flight=2, pause_seconds=0, calls_per_batch=4, after_batch=stop)
    for _ in range(2):
        with pytest.raises(Stopped):
            fetch_all()
    landed = fetch_all()
    calls = [f.read_text() for f in log.iterdir()]
    assert len(calls) == len(set(calls)) == landed.count() == 16
    assert json.dumps(["mod_assign_get_grades", [["assignmentids[0]", "2"], ["assignmentids[1]", "9"]]]) in calls
    facts = {(r.kind, r.cmid, r.record_id): (r.event_unix, r.score_pct, r.grade) for r in jobs.export_calls(landed, selections).collect()}
    assert facts == {
        ("quiz", 11, 70): (60, 70.0, None),
        ("quiz", 11, 80): (60, 80.0, None),
        ("assign", 12, 20): (900, None, "73.50000"),
        ("h5pactivity", 13, 30): (5, 75.0, None),
        ("forum", 14, 41): (70, None, None),
        ("data", 15, 50): (80, None, None),
    }


def test_open_calls_are_those_that_no_sound_answer_covers(spark):
    selections = spark.createDataFrame([(1, "11", "12", None, "14", None)], "course_id long, quiz string, assign string, h5pactivity string, forum string, data string")
    call = lambda seq, function, params, body=None: (1, function, params, seq, json.dumps(ANSWERS[function] if body is None else body), None, 1, LANDED)
    rows = [
        call(0, "core_course_get_contents", {"courseid": "1"}),
        call(1, "core_enrol_get_enrolled_users", {"courseid": "1", "options": "x"}),
        call(2, "mod_quiz_get_quizzes_by_courses", {"courseids[0]": "2"}),  # of another course
        call(3, "mod_quiz_get_user_attempts", {"quizid": "1", "userid": "7", "status": "all"}, []),
        call(4, "mod_quiz_get_user_attempts", {"quizid": "1", "userid": "8", "status": "finished"}, []),
        call(5, "mod_assign_get_assignments", {"courseids[0]": "1"}),
        call(6, "mod_assign_get_grades", {"assignmentids[0]": "9"}),
        call(7, "mod_assign_get_submissions", {"assignmentids[0]": "9", "assignmentids[1]": "2"}),
        call(8, "mod_forum_get_forums_by_courses", {"courseids[0]": "1"}),
        call(9, "mod_forum_get_forum_discussions", {"forumid": "4"}),
        call(10, "mod_forum_get_discussion_posts", {"discussionid": "40"}, {"exception": "e", "message": "m"}),
    ]
    missing = jobs.calls_to_make(spark.createDataFrame(rows, fetch.RESPONSE_SCHEMA), selections)
    assert {(r.function, tuple(a["value"] for a in r.arguments)) for r in missing.collect()} == {
        ("mod_quiz_get_quizzes_by_courses", ("1",)),
        ("mod_quiz_get_user_attempts", ("1", "8", "all")),
        ("mod_assign_get_grades", ("2", "9")),
        ("mod_forum_get_discussion_posts", ("40",)),
    }
