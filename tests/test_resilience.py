"""Odd records, missing settings and unreadable inputs leave everything else whole."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from raw_tables import FETCHED, schema

from coursepulse import jobs
from coursepulse.functions import to_number
from coursepulse.session import job_salt
from coursepulse.sources import api, fetch
from coursepulse.sources.tables import CourseTables

QUIZ = "mod_quiz_get_user_attempts"


def calls(spark, bodies, function=QUIZ):
    rows = [(1, function, {"quizid": "1", "userid": "2"}, i, b, None, 1, FETCHED) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schema("api_responses"))


def test_a_body_must_be_exactly_one_json_value(spark):
    bodies = ['{"attempts":[]} trailing', "[] []", '{"attempts":[{"id":1}],"attempts":[{"id":2},{"id":3}]}', " [1] ", "", '{"a":']
    got = {r.seq: (r.status, r.records) for r in api.classify_calls(calls(spark, bodies)).collect()}
    bad = ("invalid_json", None)
    assert got == {0: bad, 1: bad, 2: ("ok", 2), 3: ("ok", 1), 4: bad, 5: bad}


def test_a_stray_bracket_does_not_end_a_body(spark):
    bodies = ['{"attempts":[{"id":1}]}] junk', '{"attempts":[]}]', '[1],"end of body"', "null", '{"attempts":[{"id":1}]}\n', "1, 2", "<html></html>"]
    got = {r.seq: (r.status, r.records) for r in api.classify_calls(calls(spark, bodies)).collect()}
    bad = ("invalid_json", None)
    assert got == {0: bad, 1: bad, 2: bad, 3: ("ok", 0), 4: ("ok", 1), 5: bad, 6: bad}


def test_only_decimal_numbers_are_grades(spark):
    texts = ["90", " 7.5 ", "1e2", "-1.00000", ".5", "90d", "1f", "0x1p3", "abc", "", "NaN", None]
    got = [r.n for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(to_number(F.col("t")).alias("n")).collect()]
    assert got == [90.0, 7.5, 100.0, -1.0, 0.5, *[None] * 7]


def test_an_impossible_time_spoils_only_itself(spark, raw):
    raw.add("selections", course_id=1, forum="5")
    raw.add("course_modules", course_id=1, section=1, seq=1, cmid=5, modname="forum", instance=1, name="F")
    raw.add("activity_settings", course_id=1, kind="forum", seq=0, instance=1, name="F")
    for post, created in ((1, 10**15), (2, 1_760_000_000), (3, -(2**62))):
        raw.add("forum_post_log", course_id=1, forumid=1, discussionid=1, postid=post, parent=0, userid=7, timecreated=created, subject="s", fetched_at=FETCHED)
    folder = raw.write()
    posts = {r.postid: r.created_at for r in jobs.export_forum_posts(spark, folder).collect()}
    assert posts == {1: None, 2: "2025-10-09 08:53:20", 3: None}
    assert {r.kind for r in jobs.run_course_export(spark, folder).collect()} >= {"forum"}


def test_an_unreadable_table_costs_only_its_kind(spark, raw):
    raw.add("selections", course_id=1, forum="5", data="6")
    raw.add("course_modules", course_id=1, section=1, seq=1, cmid=5, modname="forum", instance=1, name="F")
    raw.add("course_modules", course_id=1, section=1, seq=2, cmid=6, modname="data", instance=1, name="D")
    for kind in ("forum", "data"):
        raw.add("activity_settings", course_id=1, kind=kind, seq=0, instance=1, name=kind)
    raw.add("data_entries", course_id=1, databaseid=1, entryid=1, userid=7, timecreated=5, approved=1)
    folder = raw.write()
    with open(f"{folder}/forum_post_log.parquet/part-broken.parquet", "w") as part:
        part.write("deliberately no Parquet file, made up for this test")
    report = {r.kind: (r.selected, r.exported, r.rows) for r in jobs.run_course_export(spark, folder).collect()}
    assert report == {"forum": (1, 0, 0), "data": (1, 1, 1)}


def test_requests_cover_each_kind_once(spark, raw):
    raw.add("selections", course_id=1, quiz="1", assign="2", h5pactivity="3", forum="4", data="5")
    raw.add("selections", course_id=2, quiz="x,-1")
    for cmid, kind in enumerate(("quiz", "assign", "h5pactivity", "forum", "data"), 1):
        raw.add("course_modules", course_id=1, section=1, seq=cmid, cmid=cmid, modname=kind, instance=10 + cmid, name=kind)
        raw.add("activity_settings", course_id=1, kind=kind, seq=0, instance=10 + cmid, name=kind)
    raw.add("enrolments", course_id=1, userid=7, seq=0).add("enrolments", course_id=1, userid=8, seq=1)
    for post in (1, 2):
        raw.add("forum_post_log", course_id=1, forumid=14, discussionid=90, postid=post, parent=0, userid=7, timecreated=1, subject="s", fetched_at=FETCHED)
    got = [(r.course_id, r.function.split("_", 1)[1], r.target, r.userid) for r in jobs.course_fetch_requests(spark, raw.write()).collect()]
    course = ["course_get_contents", "enrol_get_enrolled_users", "quiz_get_quizzes_by_courses", "assign_get_assignments", "assign_get_grades"]
    course += [f"{k}_by_courses" for k in ("forum_get_forums", "h5pactivity_get_h5pactivities", "data_get_databases")]
    expected = [(1, f, 1, None) for f in course] + [(2, "course_get_contents", 2, None)]
    expected += [(1, "quiz_get_user_attempts", 11, u) for u in (7, 8)] + [(1, "assign_get_submissions", 12, None)]
    expected += [(1, f"h5pactivity_get_{f}", 13, None) for f in ("user_attempts", "results")]
    expected += [(1, "forum_get_forum_discussions", 14, None), (1, "data_get_entries", 15, None), (1, "forum_get_discussion_posts", 90, None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_landed_courses_export_their_selection(spark, raw):
    raw.add("api_responses", course_id=1, function="core_course_get_contents", params={}, seq=0, attempts=1, landed_at=FETCHED,
            body=json.dumps([{"modules": [{"id": c, "modname": "quiz", "instance": c + 10, "name": "Q"} for c in (1, 2)]}]))
    raw.add("api_responses", course_id=1, function="core_enrol_get_enrolled_users", params={}, seq=1, attempts=1, landed_at=FETCHED, body='[{"id":7}]')
    for seq, state in ((3, "finished"), (2, "inprogress")):  # the later call lands first
        for quiz in ("11", "12"):
            raw.add("api_responses", course_id=1, function=QUIZ, params={"quizid": quiz, "userid": "7"}, seq=seq * 10 + int(quiz), attempts=1, landed_at=FETCHED,
                    body=json.dumps({"attempts": [{"id": int(quiz), "attempt": 1, "state": state, "timestart": seq, "timefinish": 9, "sumgrades": 1.0}]}))
    raw.add("api_responses", course_id=1, function="mod_assign_get_assignments", params={}, seq=99, attempts=3, landed_at=FETCHED, error="timed out")
    folder = raw.write()
    spark.createDataFrame([(1, "1", None, None, None, None)], schema("selections")).write.parquet(folder + "/landed_selections.parquet")
    rows = jobs.export_landed_courses(spark, folder).collect()
    assert [(r.kind, r.cmid, r.record_id, r.event_unix) for r in rows] == [("quiz", 1, 11, 3)]
    with pytest.raises(RuntimeError, match="timed out"):
        jobs.export_landed_courses(spark, folder, strict=True)


def test_cut_off_answers_are_tried_again():
    assert fetch.call_with_retries(lambda f, p: '{"attempts": [', "f", {}, 3, 0) == ('{"attempts": [', None, 3)


def test_missing_salt_and_tables_raise(spark, monkeypatch, tmp_path):
    monkeypatch.delenv("COURSEPULSE_SALT", raising=False)
    salt = spark.conf.get("coursepulse.salt")
    spark.conf.unset("coursepulse.salt")
    try:
        with pytest.raises(ValueError, match="salt"):
            job_salt(spark)
    finally:
        spark.conf.set("coursepulse.salt", salt)
    (tmp_path / "selections.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        CourseTables(spark, str(tmp_path)).read("selections").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        CourseTables(spark, str(tmp_path)).read("enrolments")
