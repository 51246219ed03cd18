"""Edge cases of the exports and analyses on a small hand-made course (made-up rows)."""

from __future__ import annotations

import hashlib

import pytest
from raw_tables import FETCHED

from coursepulse import jobs

SALT = "test-salt"


def anon(user: int) -> str:
    return "u_" + hashlib.sha256((SALT + str(user)).encode()).hexdigest()[:12]


@pytest.fixture()
def course(raw):
    r = raw
    r.add("selections", course_id=1, quiz="10, 11,x,-3,,4.0,009, 16, 99", assign="12,17", h5pactivity="13", forum="14", data="15")
    for seq, (cmid, mod, inst, name) in enumerate(
        [(9, "quiz", 3, "Quiz Zero"), (10, "quiz", 1, "Quiz A module"), (11, "quiz", 2, "Quiz B"), (12, "assign", 1, "Essay"),
         (13, "h5pactivity", 1, "Exercise module"), (14, "forum", 1, "Forum module"), (15, "data", 1, "DB module"),
         (16, "page", 1, "Page"), (17, "assign", 2, "Graded"), (0, "label", 5, "no id")]
    ):
        r.add("course_modules", course_id=1, section=1, seq=seq, cmid=cmid, modname=mod, instance=inst, name=name)
    for u in (0, 1, 2, 3, 4):
        r.add("enrolments", course_id=1, userid=u, seq=u)
    r.add("activity_settings", course_id=1, kind="quiz", seq=0, instance=1, name="", sumgrades=9.0, grade=10.0, timeopen=1, timeclose=2, timelimit=60, attempts=0)
    r.add("activity_settings", course_id=1, kind="quiz", seq=1, instance=3, name="Zero max", sumgrades=0.0, grade=10.0)
    r.add("activity_settings", course_id=1, kind="assign", seq=0, instance=1, name="Essay", allowsubmissionsfromdate=100, duedate=2000, cutoffdate=0)
    r.add("activity_settings", course_id=1, kind="assign", seq=1, instance=2, name="Graded", allowsubmissionsfromdate=0, duedate=0, cutoffdate=0)
    r.add("activity_settings", course_id=1, kind="h5pactivity", seq=0, instance=1, name="Exercise")
    r.add("activity_settings", course_id=1, kind="forum", seq=0, instance=1, name="Old forum name")
    r.add("activity_settings", course_id=1, kind="forum", seq=1, instance=1, name="Forum")
    r.add("activity_settings", course_id=1, kind="data", seq=0, instance=1, name="DB")
    r.add("activity_settings", course_id=1, kind="data", seq=2, instance=None, name="no id")
    later = FETCHED.replace(day=20)
    qa = dict(course_id=1, quizid=1, attempt=1, fetched_at=FETCHED)
    r.add("quiz_attempt_log", **qa, userid=1, attemptid=1, state="finished", timestart=1000, timefinish=1060, sumgrades=3.0)
    r.add("quiz_attempt_log", **qa, userid=2, attemptid=2, state="finished", timestart=1000, timefinish=1120, sumgrades=4.5)
    r.add("quiz_attempt_log", **qa, userid=3, attemptid=3, state="inprogress", timestart=1000, timefinish=0, sumgrades=None)
    r.add("quiz_attempt_log", **qa, userid=9, attemptid=4, state="finished", timestart=1000, timefinish=1100, sumgrades=9.0)
    r.add("quiz_attempt_log", **{**qa, "fetched_at": later}, userid=4, attemptid=5, state="finished", timestart=1000, timefinish=1180, sumgrades=9.0)
    r.add("quiz_attempt_log", **qa, userid=4, attemptid=5, state="inprogress", timestart=1000, timefinish=0, sumgrades=None)
    r.add("quiz_attempt_log", **qa, userid=4, attemptid=5, state="inprogress", timestart=1000, timefinish=0, sumgrades=None)
    r.add("quiz_attempt_log", course_id=1, quizid=2, attempt=1, fetched_at=FETCHED, userid=1, attemptid=6, state="finished", timestart=10, timefinish=20, sumgrades=5.0)
    r.add("quiz_attempt_log", course_id=1, quizid=3, attempt=1, fetched_at=FETCHED, userid=1, attemptid=7, state="finished", timestart=10, timefinish=20, sumgrades=5.0)
    sub = dict(course_id=1, assignid=1, status="new", fetched_at=FETCHED)
    r.add("assign_submissions", **sub, seq=0, submissionid=1, userid=" 1", timemodified=0, timecreated=500)
    r.add("assign_submissions", **sub, seq=1, submissionid=2, userid="2", timemodified=2000, timecreated=1)
    r.add("assign_submissions", **sub, seq=2, submissionid=3, userid="x", timemodified=2500, timecreated=1)
    r.add("assign_submissions", **sub, seq=3, submissionid=4, userid="0", timemodified=2500, timecreated=1)
    r.add("assign_grades", course_id=1, assignid=1, seq=0, userid="1", grade="80.00000")
    r.add("assign_grades", course_id=1, assignid=1, seq=1, userid="1", grade=None)
    r.add("assign_grades", course_id=1, assignid=1, seq=2, userid="0", grade="55.00000")
    r.add("assign_grades", course_id=1, assignid=1, seq=3, userid="2", grade="-1.00000")
    for i, g in enumerate(["-1.00000", "0", "80", "abc"]):
        r.add("assign_submissions", course_id=1, assignid=2, seq=i, submissionid=10 + i, userid=str(i + 1), status="submitted",
              timemodified=100, timecreated=100, fetched_at=FETCHED)
        r.add("assign_grades", course_id=1, assignid=2, seq=i, userid=str(i + 1), grade=g)
    r.add("assign_grades", course_id=1, assignid=2, seq=9, userid="x", grade="99")
    h5 = dict(course_id=1, h5pactivityid=1, userid=1, timefinished=0, fetched_at=FETCHED)
    r.add("h5p_attempt_log", **h5, attemptid=100, timecreated=0, timestarted=50, timemodified=80)
    r.add("h5p_attempt_log", **h5, attemptid=100, timecreated=0, timestarted=50, timemodified=80)
    r.add("h5p_attempt_log", **h5, attemptid=101, timecreated=60, timestarted=1, timemodified=0)
    r.add("h5p_attempt_log", **h5, attemptid=102, timecreated=60, timestarted=1, timemodified=90)
    r.add("h5p_results", course_id=1, h5pactivityid=1, seq=1, id=900, attemptid=100, score=5.0, maxscore=10.0)
    r.add("h5p_results", course_id=1, h5pactivityid=1, seq=2, id=901, attemptid=100, score=6.0, maxscore=10.0)
    r.add("h5p_results", course_id=1, h5pactivityid=1, seq=3, id=101, attemptid=None, score=1.0, maxscore=4.0)
    fp = dict(course_id=1, forumid=1, discussionid=50, timecreated=1704067200, subject="Re: hello, \"world\"", fetched_at=FETCHED)
    r.add("forum_post_log", **fp, postid=1, parent=0, userid=1, author={"id": 1})
    r.add("forum_post_log", **fp, postid=1, parent=0, userid=1, author={"id": 1})
    r.add("forum_post_log", **fp, postid=2, parent=1, userid=None, author={"id": 2})
    r.add("forum_post_log", **fp, postid=3, parent=2, userid=None, author=None)
    r.add("forum_post_log", **fp, postid=None, parent=1, userid=1, author={"id": 1})
    de = dict(course_id=1, databaseid=1, timecreated=1704067200)
    r.add("data_entries", **de, entryid=1, userid=1, approved=1)
    r.add("data_entries", **de, entryid=1, userid=1, approved=1)
    r.add("data_entries", **de, entryid=2, userid=2, approved=0)
    r.add("data_entries", **de, entryid=3, userid=None, approved=None)
    return r.write()


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_selection_tokens(spark, course):
    got = sorted((r.kind, r.cmid) for r in jobs.parse_selection(spark, course).collect())
    assert ("quiz", 9) in got and ("quiz", 10) in got and ("quiz", 11) in got
    assert not any(c in (3, 4) for _, c in got)
    audit = {(r.kind, r.cmid): (r.status, r.rows) for r in jobs.export_audit(spark, course).collect()}
    assert audit[("quiz", 16)] == ("wrong_kind", 0)
    assert audit[("quiz", 99)] == ("unknown", 0)
    assert audit[("quiz", 10)] == ("saved", 4)


def test_quiz_export_rules(spark, course):
    facts = rows_by(jobs.export_quiz_attempts(spark, course), "attemptid")
    assert 4 not in facts  # user 9 is not enrolled
    assert facts[1].score_pct == 33.333 and facts[1].scaled_grade == 3.333 and facts[1].quiz_name == "Quiz A module"
    assert facts[2].score_pct == 50.0
    assert facts[3].duration_seconds == -1000 and facts[3].timefinish is None and facts[3].score_pct is None
    assert facts[5].state == "finished" and facts[5].score_pct == 100.0
    assert facts[6].score_pct is None and facts[6].raw_max is None and facts[6].quiz_name == "Quiz B"
    assert facts[7].score_pct is None and facts[7].scaled_grade is None
    assert facts[1].anon_user == anon(1)


def test_quiz_summary_rules(spark, course):
    s = rows_by(jobs.analyse_quizzes(spark, course), "cmid")
    a = s[10]
    assert (a.attempts, a.unique_students) == (4, 4)
    assert a.pass_rate_pct == round(100 * 2 / 3, 1)
    assert a.mean_score_pct == 61.11 and a.median_score_pct == 50.0
    assert a.mean_duration_min == -2.67
    assert a.score_label == "performing_well" and a.pass_label == "needs_practice"
    assert a.time_label in ("positive", "negative", "unrelated")
    assert s[11].score_label is None and s[11].pass_rate_pct is None and s[11].time_label is None


def test_assignment_rules(spark, course):
    facts = rows_by(jobs.export_assignment_submissions(spark, course), "submissionid")
    assert facts[1].submitted_unix == 500 and facts[1].grade is None and facts[1].time_to_submit_seconds == 400
    assert facts[2].grade == "-1.00000"
    assert facts[3].anon_user is None and facts[3].grade is None
    assert facts[4].anon_user == anon(0) and facts[4].grade is None
    s = rows_by(jobs.analyse_assignments(spark, course), "cmid")
    essay = s[12]
    assert (essay.n_ontime, essay.n_late, essay.ontime_pct) == (2, 2, 50.0)
    assert essay.timing_label == "low_ontime" and essay.mean_grade is None and essay.band_label is None
    graded = s[17]
    assert (graded.mean_grade, graded.median_grade) == (40.0, 40.0)
    assert graded.ontime_pct is None and graded.timing_label is None
    assert graded.band_label == "struggling" and graded.skew_label == "clustered"


def test_h5p_rules(spark, course):
    facts = rows_by(jobs.export_h5p_attempts(spark, course), "attemptid")
    assert len(facts) == 3
    assert (facts[100].started_unix, facts[100].finished_unix, facts[100].score_pct) == (50, 80, 60.0)
    assert facts[101].finished_unix == 0 and facts[101].timefinish is None and facts[101].score_pct == 25.0
    assert facts[102].score is None and facts[102].score_pct is None
    assert facts[100].h5p_name == "Exercise"
    s = jobs.analyse_h5p(spark, course).first()
    assert (s.passed, s.failed, s.pass_rate_pct, s.label) == (1, 1, 50.0, "engaged")


def test_forum_rules(spark, course):
    facts = jobs.export_forum_posts(spark, course).collect()
    assert len(facts) == 4
    by_post = {r.postid: r for r in facts}
    assert by_post[2].anon_user == anon(2) and by_post[3].anon_user is None
    assert by_post[1].forum_name == "Forum" and by_post[1].subject == "Re: hello, \"world\""
    per_user = {r.anon_user: r.posts for r in jobs.forum_posts_per_user(spark, course).collect()}
    assert per_user == {anon(1): 1, anon(2): 1}
    s = jobs.analyse_forums(spark, course).first()
    assert (s.posts, s.active_users, s.single_post_users, s.total_users, s.active_pct, s.label) == (4, 1, 1, 2, 50.0, "discussion")


def test_database_rules(spark, course):
    facts = rows_by(jobs.export_database_entries(spark, course), "entryid")
    assert [facts[i].approved for i in (1, 2, 3)] == [True, False, None]
    s = jobs.analyse_databases(spark, course).first()
    assert (s.database_name, s.entries) == ("DB", 3)


def test_quarantine(spark, course):
    got = sorted((r.source, r.reason, r.record) for r in jobs.quarantine_bad_records(spark, course).collect())
    assert ("course_modules", "module_no_id", "0") in got
    assert ("activity_settings", "listing_no_id", None) in got
    assert ("assign_grades", "grade_bad_user", "2") in got
    assert ("quiz_attempt_log", "not_enrolled", "4") in got


def test_run_course_analysis_is_repeatable(spark, course):
    first = sorted(tuple(r) for r in jobs.run_course_analysis(spark, course).collect())
    second = sorted(tuple(r) for r in jobs.run_course_analysis(spark, course).collect())
    assert first == second
    assert {r[1] for r in first} == {"quiz", "assign", "h5pactivity", "forum", "data"}
