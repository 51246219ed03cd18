"""Landed raw calls: validation, record counts and unwrapping (made-up bodies)."""

from __future__ import annotations

import datetime as dt
import json

from raw_tables import schema

from coursepulse.sources import api

LANDED = dt.datetime(2026, 2, 1)


def _calls(spark, rows):
    return spark.createDataFrame(
        [(1, fn, {"courseid": "1"}, seq, body, err, 1, LANDED) for seq, (fn, body, err) in enumerate(rows)],
        schema("api_responses"),
    )


def test_classification_and_counts(spark):
    rows = [
        ("mod_quiz_get_user_attempts", json.dumps({"attempts": [{"id": 1}, {"id": 2.0}, {"id": "3"}, {"id": 4.5}]}), None),
        ("mod_quiz_get_user_attempts", None, "ReadTimeout: timed out"),
        ("mod_quiz_get_user_attempts", '{"attempts": [', None),
        ("mod_quiz_get_user_attempts", json.dumps({"exception": "x", "message": "no"}), None),
        ("mod_quiz_get_user_attempts", json.dumps({"exception": False, "attempts": []}), None),
        ("mod_quiz_get_user_attempts", json.dumps({"exception": 0, "attempts": [{"id": 9}]}), None),
        ("mod_quiz_get_user_attempts", json.dumps({"exception": "", "warnings": []}), None),
        ("mod_quiz_get_quizzes_by_courses", json.dumps([{"id": 5}, {"id": 6}]), None),
        ("mod_h5pactivity_get_results", json.dumps([{"id": 7}]), None),
        ("mod_quiz_get_user_attempts", json.dumps({"exception": {"a": 1}, "message": "nested"}), None),
    ]
    calls = _calls(spark, rows)
    dup = calls.unionByName(calls)
    report = {r.seq: r for r in api.ingest_report(api.classify_calls(dup)).collect()}
    assert len(report) == len(rows)
    assert (report[0].status, report[0].records) == ("ok", 4)
    assert (report[1].status, report[1].message, report[1].records) == ("transport_error", "ReadTimeout: timed out", None)
    assert report[2].status == "invalid_json"
    assert (report[3].status, report[3].message) == ("api_exception", "no")
    assert [report[i].status for i in (4, 5, 6)] == ["ok", "ok", "ok"]
    assert (report[5].records, report[6].records) == (1, 0)
    assert (report[7].records, report[8].records) == (2, 1)
    assert report[9].status == "api_exception"
    unwrapped = api.unwrap_report(api.unwrap_records(api.usable_calls(calls))).collect()
    ids = {(r.seq, r.pos): r.record_id for r in unwrapped}
    assert ids[(0, 0)] == 1 and ids[(0, 1)] == 2 and ids[(0, 2)] == 3 and ids[(0, 3)] is None
    assert (7, 1) in ids and not any(seq == 8 for seq, _ in ids)


def test_catalog_roster_and_grades(spark):
    contents = [
        {"modules": [{"id": 10, "modname": "quiz", "instance": 1, "name": "A"}, {"id": 0, "modname": "page", "instance": 2, "name": "x"}]},
        {"modules": [{"id": 10, "modname": "quiz", "instance": 1, "name": "A renamed"}, {"id": None, "modname": "url"}]},
    ]
    grades = {"assignments": [{"assignmentid": 3, "grades": [{"userid": 1, "grade": "50.0"}, {"userid": "2", "grade": 7.5},
                                                             {"userid": "x", "grade": "1"}, {"userid": 1, "grade": None}]}]}
    rows = [
        ("core_course_get_contents", json.dumps(contents), None),
        ("core_enrol_get_enrolled_users", json.dumps([{"id": 5}, {"id": 5}, {"id": "6"}, {"id": 1.5}, {}]), None),
        ("mod_assign_get_grades", json.dumps(grades), None),
    ]
    calls = api.usable_calls(_calls(spark, rows))
    modules = api.course_module_catalog(calls).collect()
    assert [(m.cmid, m.name) for m in modules] == [(10, "A renamed")]
    assert sorted(r.userid for r in api.enrolled_roster(calls).collect()) == [5, 6]
    got = {(r.assignid, r.userid): r.grade for r in api.latest_assignment_grades(calls).collect()}
    assert got == {(3, 1): None, (3, 2): "7.5"}


def test_landed_tables_expand_forums_and_nested_listings(spark):
    from coursepulse.sources.api_tables import LandedTables

    def call(seq, fn, params, body):
        return (2, fn, params, seq, json.dumps(body), None, 1, LANDED)

    # Made-up landed answers of one course.
    rows = [
        call(0, "core_course_get_contents", {"courseid": "2"}, [
            {"modules": [{"id": 20, "modname": "forum", "instance": 5, "name": "F"},
                         {"id": 21, "modname": "assign", "instance": 6, "name": "A"}]},
        ]),
        call(1, "core_enrol_get_enrolled_users", {"courseid": "2"}, [{"id": 7}, {"id": 8}]),
        call(2, "mod_forum_get_forums_by_courses", {"courseids[0]": "2"}, [{"id": 5, "name": "Forum five"}]),
        call(3, "mod_forum_get_forum_discussions", {"forumid": "5"}, {"discussions": [{"discussion": 50, "id": 1}, {"id": 51}]}),
        call(4, "mod_forum_get_discussion_posts", {"discussionid": "50"}, {"posts": [
            {"id": 500, "parent": 0, "userid": 7, "author": {"id": 7}, "timecreated": 1704067200, "subject": "Hi"},
            {"id": 501, "parent": 500, "userid": None, "author": {"id": 8}, "timecreated": 1704067300, "subject": "Re: Hi"},
        ]}),
        call(5, "mod_forum_get_discussion_posts", {"discussionid": "51"}, [
            {"id": 510, "parent": 0, "userid": 8, "author": None, "timecreated": 1704067400, "subject": "Q"},
        ]),
        call(6, "mod_assign_get_assignments", {"courseids[0]": "2"}, {"courses": [{"id": 2, "assignments": [
            {"id": 6, "name": "A", "allowsubmissionsfromdate": 100, "duedate": 1000, "cutoffdate": 0}]}]}),
        call(7, "mod_assign_get_submissions", {"assignmentids[0]": "6"}, {"assignments": [{"assignmentid": 6, "submissions": [
            {"id": 60, "userid": 7, "status": "submitted", "timemodified": 900, "timecreated": 800}]}]}),
    ]
    landed = LandedTables(spark.createDataFrame(rows, schema("api_responses")))
    posts = {r.postid: (r.forumid, r.discussionid, r.userid, r.author) for r in landed.forum_post_log.collect()}
    assert posts[500][:3] == (5, 50, 7) and posts[501][2] is None and posts[501][3]["id"] == 8
    assert posts[510][:3] == (5, 51, 8) and posts[510][3] is None
    settings = {(r.kind, r.instance): r for r in landed.activity_settings.collect()}
    assert settings[("forum", 5)].name == "Forum five" and settings[("assign", 6)].duedate == 1000
    selection = landed.selections.first()
    assert (selection.forum, selection.assign, selection.quiz) == ("20", "21", "")
    subs = landed.assign_submissions.collect()
    assert [(s.assignid, s.userid, s.timemodified) for s in subs] == [(6, "7", 900)]


def test_read_responses_filters_one_endpoint_in_the_scan(spark):
    import os
    import tempfile

    from coursepulse.sources.api_tables import read_responses

    path = os.path.join(tempfile.mkdtemp(prefix="landed-"), "calls")
    rows = [("core_enrol_get_enrolled_users", "[]", None), ("mod_quiz_get_user_attempts", '{"attempts": []}', None)]
    _calls(spark, rows).write.parquet(path)
    df = read_responses(spark, path, "mod_quiz_get_user_attempts")
    assert [r.function for r in df.collect()] == ["mod_quiz_get_user_attempts"]
    df.createOrReplaceTempView("landed_calls_under_test")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM landed_calls_under_test").first()[0]
    assert "PushedFilters" in plan and "EqualTo(function,mod_quiz_get_user_attempts)" in plan
