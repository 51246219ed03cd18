"""Cross-activity reports over the five fact tables.

The fact tables are stacked into one narrow long table
``(kind, course_id, cmid, anon_user, ...)`` with ``unionByName`` and then
aggregated once, so each report costs one shuffle regardless of how many kinds
it covers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions import exact_mean, round_exact, round_half_even, utc_day
from coursepulse.plans.exports import CourseExport
from coursepulse.sources.tables import KINDS

KEY = ["course_id", "cmid"]

# The column holding each kind's event time.
EVENT_TIME = {
    "quiz": "started_unix",
    "assign": "submitted_unix",
    "h5pactivity": "started_unix",
    "forum": "created_unix",
    "data": "created_unix",
}


def stacked_facts(export: CourseExport, facts: dict[str, DataFrame] | None = None) -> DataFrame:
    """The fact tables (all five, or those given) as one long table with the columns the reports need."""
    parts = []
    for kind in KINDS if facts is None else facts:
        df = export.facts(kind) if facts is None else facts[kind]
        cols = df.columns
        parts.append(
            df.select(
                F.lit(kind).alias("kind"),
                "course_id",
                "cmid",
                "anon_user",
                F.col(EVENT_TIME[kind]).alias("event_unix"),
                (F.col("score_pct") if "score_pct" in cols and kind == "quiz" else F.lit(None).cast("double")).alias("quiz_score"),
                (F.col("submitted_unix") if kind == "assign" else F.lit(None).cast("long")).alias("submitted_unix"),
                (F.col("duedate") if kind == "assign" else F.lit(None).cast("long")).alias("duedate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def activity_participation(stacked: DataFrame) -> DataFrame:
    """Fact rows and exact distinct students per activity of every kind."""
    return stacked.groupBy("kind", *KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("anon_user").alias("students")
    )


def approx_unique_students(stacked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As participation, with a HyperLogLog estimate of distinct students, ``rsd`` its relative standard deviation.

    A sketch grows with an activity's students up to a fixed size, so the aggregate
    stays cheap for many small activities and for activities with many students.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return stacked.groupBy("kind", *KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("anon_user", size)).alias("students_est")
    )


def course_activity_overview(stacked: DataFrame, roster: DataFrame) -> DataFrame:
    """Per course: fact rows of each kind, distinct active students and enrolled users."""
    per_kind = [F.count_if(F.col("kind") == k).alias(f"{n}_rows") for k, n in zip(KINDS, ("quiz", "assign", "h5p", "forum", "data"))]
    agg = stacked.groupBy("course_id").agg(*per_kind, F.count_distinct("anon_user").alias("active_students"))
    enrolled = roster.groupBy("course_id").agg(F.count_distinct("userid").alias("enrolled"))
    return agg.join(enrolled, "course_id", "left").select(
        "course_id",
        "quiz_rows",
        "assign_rows",
        "h5p_rows",
        "forum_rows",
        "data_rows",
        "active_students",
        F.coalesce(F.col("enrolled"), F.lit(0)).cast("long").alias("enrolled"),
    )


def student_activity_profile(stacked: DataFrame) -> DataFrame:
    """Per course and pseudonymised student: activity counts of each kind and best quiz score."""
    kind = F.col("kind")
    late = (kind == "assign") & F.col("submitted_unix").isNotNull() & F.col("duedate").isNotNull() & (F.col("duedate") > 0) & (
        F.col("submitted_unix") > F.col("duedate")
    )
    return (
        stacked.where(F.col("anon_user").isNotNull())
        .groupBy("course_id", "anon_user")
        .agg(
            F.count_if(kind == "quiz").alias("quiz_attempts"),
            F.max("quiz_score").alias("best_score_pct"),
            F.count_if(kind == "assign").alias("submissions"),
            F.count_if(late).alias("late"),
            F.count_if(kind == "forum").alias("posts"),
            F.count_if(kind == "data").alias("entries"),
        )
    )


def daily_activity_volume(stacked: DataFrame) -> DataFrame:
    """Fact rows per course, UTC day and kind; rows without an event time are left out."""
    t = F.col("event_unix")
    return (
        stacked.where(t.isNotNull() & (t != 0))
        .select("course_id", utc_day(t).alias("day"), "kind")
        .groupBy("course_id", "day", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def activity_reach(activities: DataFrame, stacked: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of a course's enrolled users that appear in each selected activity's facts."""
    participants = stacked.groupBy("kind", *KEY).agg(F.count_distinct("anon_user").alias("participants"))
    enrolled = roster.groupBy("course_id").agg(F.count_distinct("userid").alias("enrolled"))
    joined = (
        activities.select("course_id", "kind", "cmid")
        .join(enrolled, "course_id", "left")
        .join(participants, ["kind", *KEY], "left")
    )
    enrolled_n = F.coalesce(F.col("enrolled"), F.lit(0)).cast("long")
    parts = F.coalesce(F.col("participants"), F.lit(0)).cast("long")
    return joined.select(
        "course_id",
        "kind",
        "cmid",
        enrolled_n.alias("enrolled"),
        parts.alias("participants"),
        round_exact(F.try_divide(F.lit(100.0) * parts.cast("double"), F.nullif(enrolled_n, F.lit(0)).cast("double")), 1).alias(
            "reach_pct"
        ),
    )


def quiz_attempt_progression(attempts: DataFrame) -> DataFrame:
    """Attempts and mean score per quiz and attempt number."""
    score = F.col("score_pct")
    agg = attempts.groupBy(*KEY, "attempt_no").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(score).alias("scored"), exact_mean(score, 3).alias("mean_raw")
    )
    return agg.select(*KEY, "attempt_no", "attempts", "scored", round_half_even(F.col("mean_raw"), 2).alias("mean_score_pct"))


def approx_score_quantiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of quiz scores per quiz from a fixed-size quantile sketch.

    ``percentile_approx`` merges bounded Greenwald-Khanna summaries, so a quiz
    with a third of all attempts costs no more memory than a small one.  With
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    score = F.col("score_pct")
    agg = attempts.where(score.isNotNull()).groupBy(*KEY).agg(
        F.count(score).alias("scored"), F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return agg.select(*KEY, "scored", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def fact_counts(stacked: DataFrame) -> DataFrame:
    """Fact rows per kind and activity."""
    return stacked.groupBy("kind", *KEY).agg(F.count(F.lit(1)).alias("rows"))


def export_audit(selection: DataFrame, modules: DataFrame, counts: DataFrame) -> DataFrame:
    """Status and rows saved for every selected cmid: saved, empty, wrong_kind or unknown."""
    joined = (
        selection.join(modules.select("course_id", "cmid", "modname"), ["course_id", "cmid"], "left")
        .join(counts, ["kind", "course_id", "cmid"], "left")
    )
    status: Column = (
        F.when(F.col("modname").isNull(), "unknown")
        .when(F.col("modname") != F.col("kind"), "wrong_kind")
        .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, "empty")
        .otherwise("saved")
    )
    return joined.select(
        "course_id",
        "kind",
        "cmid",
        status.alias("status"),
        F.when(status == "saved", F.col("rows")).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def export_report(audit: DataFrame) -> DataFrame:
    """Per course and kind: selected cmids, those exported and fact rows written."""
    return audit.groupBy("course_id", "kind").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("status") == "saved").alias("exported"),
        F.sum("rows").cast("long").alias("rows"),
    )


def quiz_attempt_states(attempts: DataFrame) -> DataFrame:
    """Attempts per quiz and state (finished, inprogress, abandoned, overdue, ...) and their share.

    The summaries count attempts in every state; this shows how much of a quiz's
    activity is unfinished.  ``state_pct`` rounds ``100 * attempts / quiz attempts``
    to one place by the exact value.
    """
    per_state = attempts.groupBy(*KEY, "state").agg(F.count(F.lit(1)).alias("attempts"))
    per_quiz = attempts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total"))
    return per_state.join(per_quiz, KEY, "inner").select(
        *KEY,
        "state",
        "attempts",
        round_exact(F.lit(100.0) * F.col("attempts").cast("double") / F.col("total").cast("double"), 1).alias("state_pct"),
    )


def assignment_submission_timing(submissions: DataFrame, last_day_seconds: int = 86400) -> DataFrame:
    """How early students submit: hours from opening to submission and last-day submissions.

    Over submissions with a known time to submit: ``timed`` rows, their mean and
    median hours (rounded half to even to 1 place).  Over submissions with a
    deadline (due date > 0): how many arrived in the last day up to the
    deadline, and their share.  Hours take many distinct values, so the exact
    median comes from per-value counts rather than an in-memory value map.
    """
    from coursepulse.operators.distribution import exact_median

    hours, submitted, due = F.col("time_to_submit_hours"), F.col("submitted_unix"), F.col("duedate")
    with_due = submitted.isNotNull() & due.isNotNull() & (due > 0)
    last_day = with_due & (submitted <= due) & (submitted > due - F.lit(last_day_seconds))
    agg = submissions.groupBy(*KEY).agg(
        F.count(hours).alias("timed"),
        exact_mean(hours, 3).alias("mean_raw"),
        F.count_if(with_due).alias("with_deadline"),
        F.count_if(last_day).alias("last_day"),
    )
    median = exact_median(submissions, KEY, "time_to_submit_hours")
    return agg.join(median, KEY, "left").select(
        *KEY,
        "timed",
        round_half_even(F.col("mean_raw"), 1).alias("mean_hours"),
        round_half_even(F.col("median"), 1).alias("median_hours"),
        "with_deadline",
        "last_day",
        round_exact(F.try_divide(F.lit(100.0) * F.col("last_day").cast("double"), F.nullif(F.col("with_deadline"), F.lit(0)).cast("double")), 1).alias(
            "last_day_pct"
        ),
    )


def export_audit_with_failures(activities: DataFrame, counts: DataFrame, failures: DataFrame) -> DataFrame:
    """Rows saved, failed calls and status per exported activity of courses fetched from the web service.

    ``saved`` when rows were written (some calls may still have failed),
    ``failed`` when nothing was written and calls failed, else ``empty``.
    """
    joined = (
        activities.select("course_id", "kind", "cmid", "instance")
        .join(counts, ["kind", "course_id", "cmid"], "left")
        .join(failures, ["course_id", "kind", "instance"], "left")
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    failed = F.coalesce(F.col("failed_calls"), F.lit(0)).cast("long")
    return joined.select(
        "course_id",
        "kind",
        "cmid",
        F.when(rows > 0, "saved").when(failed > 0, "failed").otherwise("empty").alias("status"),
        rows.alias("rows"),
        failed.alias("failed_calls"),
    )
