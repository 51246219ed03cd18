"""Plan shape: no Cartesian products or nested-loop joins, no per-row Python, pushed-down scans."""

from __future__ import annotations

import os

import pytest

from coursepulse import jobs

LAZY_JOBS = [
    "parse_selection", "select_activities", "quiz_attempt_requests", "resolve_listing_instances", "latest_activity_settings",
    "export_audit", "forum_posts_per_user", "quiz_score_histogram", "assignment_grade_histogram", "h5p_score_histogram",
    "histogram_markers", "two_way_splits", "time_score_trend", "trend_line_points", "scatter_points", "activity_participation",
    "approx_unique_students", "approx_score_quantiles", "course_activity_overview", "student_activity_profile",
    "daily_activity_volume", "quiz_attempt_progression", "activity_reach", "unwrap_response_records", "course_module_catalog",
    "enrolled_roster", "latest_assignment_grades",
]


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = physical_plan(spark, df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_attempt_calls_are_not_compared_with_each_other(spark, raw):
    """Two modules of one quiz need each user's attempts once; no table of all calls is kept for that."""
    raw.add("selections", course_id=1, quiz="5,6")
    for cmid in (5, 6):
        raw.add("course_modules", course_id=1, section=1, seq=cmid, cmid=cmid, modname="quiz", instance=9, name="Q")
    raw.add("enrolments", course_id=1, userid=7, seq=0).add("enrolments", course_id=1, userid=7, seq=1)
    calls = jobs.course_fetch_requests(spark, raw.write())
    assert [(r.target, r.userid) for r in calls.where("userid IS NOT NULL").collect()] == [(9, 7)]
    calls.createOrReplaceTempView("calls")
    logical = spark.sql("EXPLAIN EXTENDED SELECT * FROM calls").first()[0].split("== Optimized Logical Plan ==")[1]
    assert logical.split()[0].startswith("Union")


def test_scans_prune_columns(spark, data_root):
    df = jobs.quiz_attempt_progression(spark, os.path.join(data_root, "sf0.001"))
    plan = physical_plan(spark, df)
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:")]
    assert schemas and all("fetched_at" in line or "attemptid" not in line for line in schemas)
    assert not any("subject" in line for line in schemas)


def test_roster_is_not_broadcast(spark, raw):
    """The roster grows with the students, so joining attempts to it must not pass it through Spark's driver."""
    raw.add("selections", course_id=1, quiz="5")
    raw.add("course_modules", course_id=1, section=1, seq=1, cmid=5, modname="quiz", instance=9, name="Q")
    raw.add("enrolments", course_id=1, userid=7, seq=0)
    plan = physical_plan(spark, jobs.course_export(spark, raw.write()).quiz_attempts())
    assert "HashJoin LeftSemi" in plan and "BroadcastHashJoin LeftSemi" not in plan
