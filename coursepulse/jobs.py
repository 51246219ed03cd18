"""Runnable jobs: each takes a Spark session and the folder of landed raw tables.

Every job reads the raw tables (``CourseTables``), builds its plan with the
library's DataFrame functions and returns the result as a DataFrame.  Jobs
whose purpose includes writing (fact tables, summary files, chart data,
quarantine tables) write to a fresh folder under the shared output root (see
``coursepulse.session``) and return what they wrote, read back from storage.

Parameters come from the session: ``coursepulse.salt``, ``coursepulse.tz``
and ``coursepulse.output.dir``.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.functions import pseudonymise
from coursepulse.operators import catalog
from coursepulse.operators.threads import thread_depth, thread_sizes
from coursepulse.plans import analyses as A
from coursepulse.plans import charts as C
from coursepulse.plans import findings
from coursepulse.plans import reports as R
from coursepulse.plans.exports import FACT_COLUMNS, FACT_TYPES, FETCH_LOGS, CourseExport
from coursepulse.plans.quarantine import bad_records
from coursepulse.plans.requests import argument_text, as_requests, open_calls
from coursepulse.plans.requests import course_fetch_requests as fetch_requests
from coursepulse.session import job_salt, job_tz, new_run_dir, output_root
from coursepulse.sources import api, fetch
from coursepulse.sources import csv_files as csv
from coursepulse.sources.api_tables import LandedTables
from coursepulse.sources.store import FactStore
from coursepulse.sources.tables import KINDS, CourseTables

# Sort order of rows inside each per-activity CSV file.
FILE_ORDER = {
    "quiz": ["attemptid"],
    "assign": ["submissionid"],
    "h5pactivity": ["attemptid"],
    "forum": ["postid"],
    "data": ["entryid"],
}


log = logging.getLogger(__name__)
T_ = TypeVar("T_")

# Independent Spark jobs submitted at once from driver threads; the scheduler
# runs their tasks side by side, so small jobs do not leave executors idle.
PARALLEL_JOBS = 4

# Records of the attempt log that a task sorts at once, some 100 MB.
ATTEMPTS_PER_TASK = 250_000


def run_together(tasks: dict[str, Callable[[], T_]]) -> dict[str, T_]:
    """Run independent job-submitting callables concurrently; return their results by name."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PARALLEL_JOBS, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def course_export(spark: SparkSession, tables_dir: str) -> CourseExport:
    return CourseExport(CourseTables(spark, tables_dir), job_salt(spark), job_tz(spark))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table (cuts lineage, survives executor loss)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def export_run(spark: SparkSession, tables_dir: str) -> CourseExport:
    """An export whose selected activities are stored first: building, writing and reading facts each need them.

    The attempt log is spread over more tasks as it grows, so that each sorts about as many records.
    """
    export = course_export(spark, tables_dir)
    export.attempts_per_task = ATTEMPTS_PER_TASK
    export.activities = materialize(export.activities, os.path.join(new_run_dir(spark, "selected"), "activities"))
    return export


# --------------------------------------------------------------------------- catalog
def parse_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.parse_selection(CourseTables(spark, tables_dir).selections)


def select_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_export(spark, tables_dir).activities


def quiz_attempt_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return catalog.quiz_attempt_requests(export.activities, export.tables.roster())


def course_fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web-service call that a full export of the selected activities needs."""
    return fetch_requests(course_export(spark, tables_dir))


def resolve_listing_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return catalog.resolve_listing_instances(export.activities, export.tables.activity_settings)


def latest_activity_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.latest_settings(CourseTables(spark, tables_dir).activity_settings)


# --------------------------------------------------------------------------- exports
def fact_store(spark: SparkSession, kind: str, root: str | None = None) -> FactStore:
    """The lasting store of one kind's facts, under ``root`` or else the shared output folder."""
    return FactStore(spark, os.path.join(root or output_root(spark), "fact_stores", kind), StructType.fromDDL(FACT_TYPES[kind]))


def store_facts(spark: SparkSession, export: CourseExport, kind: str, root: str | None = None) -> DataFrame:
    """Export one kind into its store, replacing exactly the selected activities, and return their rows."""
    store = fact_store(spark, kind, root)
    activities = export.selected(kind).select("course_id", "cmid")
    store.write_activities(export.facts(kind), activities, run_id="export")
    return store.read(activities).select(*FACT_COLUMNS[kind])


def export_quiz_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiz attempt facts, stored partitioned by course and activity."""
    return store_facts(spark, export_run(spark, tables_dir), "quiz")


def export_assignment_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_facts(spark, export_run(spark, tables_dir), "assign")


def export_h5p_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_facts(spark, export_run(spark, tables_dir), "h5pactivity")


def export_forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_facts(spark, export_run(spark, tables_dir), "forum")


def export_database_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_facts(spark, export_run(spark, tables_dir), "data")


def _stored_facts(spark: SparkSession, export: CourseExport, root: str, kinds: tuple[str, ...] = KINDS) -> dict[str, DataFrame]:
    """The fact tables of ``kinds`` written once under ``root`` (one salt), partitioned by course, and read back.

    A whole-run store is partitioned by course: per-activity folders would
    multiply small files across every activity of every course.
    """
    return run_together(
        {kind: (lambda k=kind: materialize(export.facts(k), os.path.join(root, "facts", k), ["course_id"])) for kind in kinds}
    )


def export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    counts = R.fact_counts(R.stacked_facts(export))
    return R.export_audit(export.selection, export.modules, counts)


def run_course_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all five kinds for every course, write the per-activity audit, report per course and kind.

    A kind whose data cannot be exported is logged and marked ``failed`` in the audit,
    with no rows; the others are exported all the same.  Raises if every kind fails.
    """
    export = export_run(spark, tables_dir)

    def attempt(kind: str) -> DataFrame | Exception:
        try:
            return store_facts(spark, export, kind)
        except Exception as error:
            log.error("export of kind %s failed: %s", kind, error)
            return error

    results = run_together({kind: (lambda k=kind: attempt(k)) for kind in KINDS})
    facts = {kind: table for kind, table in results.items() if not isinstance(table, Exception)}
    if not facts:
        raise results[KINDS[0]]
    counts = R.fact_counts(R.stacked_facts(export, facts))
    failed = F.col("kind").isin([kind for kind in KINDS if kind not in facts]) & (F.col("status") == "empty")
    audit = R.export_audit(export.selection, export.modules, counts).withColumn("status", F.when(failed, "failed").otherwise(F.col("status")))
    return R.export_report(materialize(audit, os.path.join(new_run_dir(spark, "course_export"), "audit")))


def refresh_course_export(spark: SparkSession, tables_dir: str, root: str | None = None, since: datetime | None = None) -> DataFrame:
    """Bring the stored facts of all kinds up to date with the raw tables; reports the changes per activity.

    Only activities whose rows changed are written; a second refresh changes nothing.

    ``since`` is the latest fetch that the stores hold.  Quizzes and forums without
    records fetched after it are then neither rebuilt nor compared; changed enrolments,
    settings or selections reach their stored facts with the next refresh without
    ``since``.  The other kinds are always compared: grades, results and entries have
    no fetch time.
    """
    export, staged = export_run(spark, tables_dir), new_run_dir(spark, "refresh")

    def refresh(kind: str) -> DataFrame:
        current, touched = export, None
        if since is not None and kind in FETCH_LOGS:
            touched = materialize(export.fetched_activities(kind, since), os.path.join(staged, f"{kind}-touched"))
            current = export.narrowed(kind, touched)
        facts = materialize(current.facts(kind), os.path.join(staged, kind))
        return fact_store(spark, kind, root).refresh(facts, "refresh", touched).select(F.lit(kind).alias("kind"), "*")

    return reduce(DataFrame.unionByName, run_together({kind: (lambda k=kind: refresh(k)) for kind in KINDS}).values())


def erase_students(spark: SparkSession, users: DataFrame, root: str, cleaned_root: str) -> DataFrame:
    """Copy the fact stores under ``root`` to ``cleaned_root`` without the rows of ``users`` (``userid``).

    Reports the rows removed and kept per activity.  The session's salt must be that of
    the stored facts.  The stores under ``root`` still hold the erased rows: delete
    them as soon as the cleaned ones are in place.
    """
    gone = users.select(pseudonymise(F.col("userid"), job_salt(spark)).alias("anon_user")).distinct()

    def erase(kind: str) -> DataFrame:
        report = fact_store(spark, kind, root).copy_without(gone, fact_store(spark, kind, cleaned_root), run_id="erasure")
        return materialize(report.select(F.lit(kind).alias("kind"), "*"), os.path.join(cleaned_root, "erasure", kind))

    return reduce(DataFrame.unionByName, run_together({kind: (lambda k=kind: erase(k)) for kind in KINDS}).values())


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantined = bad_records(CourseTables(spark, tables_dir))
    return materialize(quarantined, os.path.join(new_run_dir(spark, "quarantine"), "bad_records"))


# --------------------------------------------------------------------------- analyses
def _analyse(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...], job: str) -> dict[str, DataFrame]:
    """Store facts, summaries, summary files and chart data of the given kinds; return the summaries.

    Three rounds of independent jobs: the facts of each kind, then the
    summaries, then summary files and chart tables, each round submitted at once.
    """
    export = course_export(spark, tables_dir)
    root = new_run_dir(spark, job)
    # The analysis only rereads its facts whole, so they are stored unpartitioned.
    facts = run_together({k: (lambda k=k: materialize(export.facts(k), os.path.join(root, "facts", k))) for k in kinds})

    plans = {
        "quiz": lambda: A.quiz_summary(facts["quiz"]),
        "assign": lambda: A.assignment_summary(facts["assign"]),
        "h5pactivity": lambda: A.h5p_summary(facts["h5pactivity"]),
        "forum": lambda: A.forum_summary(facts["forum"]),
        "forum_posts_per_user": lambda: A.forum_posts_per_user(facts["forum"]),
        "data": lambda: A.database_summary(facts["data"]),
    }
    wanted = [name for name in plans if (name if name != "forum_posts_per_user" else "forum") in kinds]
    out = run_together({n: (lambda n=n: materialize(plans[n](), os.path.join(root, "summary", n))) for n in wanted})

    files = os.path.join(root, "summary_files")
    writes: dict[str, Callable[[], object]] = {}
    charts: dict[str, DataFrame] = {}
    if "quiz" in out:
        writes["quizzes_file"] = lambda: csv.write_summary_file(out["quiz"], "quizzes", files).count()
        trend = C.time_score_trend(facts["quiz"])
        charts.update(
            quiz_score_histogram=C.quiz_score_histogram(facts["quiz"]),
            quiz_markers=C.histogram_markers(facts["quiz"], None, None),
            quiz_time_score_trend=trend,
            quiz_trend_line=C.trend_line_points(trend),
            quiz_scatter=C.scatter_points(facts["quiz"]),
        )
    if "assign" in out:
        writes["assignments_file"] = lambda: csv.write_summary_file(out["assign"], "assignments", files).count()
        charts.update(
            assignment_grade_histogram=C.assignment_grade_histogram(facts["assign"]),
            assignment_markers=C.histogram_markers(None, None, facts["assign"]),
        )
    if "h5pactivity" in out:
        charts.update(
            h5p_score_histogram=C.h5p_score_histogram(facts["h5pactivity"]),
            h5p_markers=C.histogram_markers(None, facts["h5pactivity"], None),
        )
    if "forum_posts_per_user" in out:
        writes["forum_posts_file"] = lambda: csv.write_summary_file(out["forum_posts_per_user"], "forum_posts", files).count()
    if any(k in out for k in ("quiz", "h5pactivity", "assign", "forum")):
        charts["two_way_splits"] = A.two_way_splits(out.get("quiz"), out.get("h5pactivity"), out.get("assign"), out.get("forum"))
    for name, df in charts.items():
        writes[name] = lambda n=name, df=df: df.write.mode("errorifexists").parquet(os.path.join(root, "charts", n))
    run_together(writes)
    return out


def analyse_quizzes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analyse(spark, tables_dir, ("quiz",), "analyse_quizzes")["quiz"].select(*A.QUIZ_SUMMARY_COLUMNS)


def analyse_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analyse(spark, tables_dir, ("assign",), "analyse_assignments")["assign"]


def analyse_h5p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analyse(spark, tables_dir, ("h5pactivity",), "analyse_h5p")["h5pactivity"]


def analyse_forums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analyse(spark, tables_dir, ("forum",), "analyse_forums")["forum"]


def analyse_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analyse(spark, tables_dir, ("data",), "analyse_databases")["data"]


def run_course_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five analyses for every course; one overview row per analysed activity."""
    s = _analyse(spark, tables_dir, KINDS, "course_analysis")
    return A.course_analysis(s["quiz"], s["assign"], s["h5pactivity"], s["forum"], s["data"])


def forum_posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.forum_posts_per_user(course_export(spark, tables_dir).forum_posts())


# --------------------------------------------------------------------------- chart data
def quiz_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.quiz_score_histogram(course_export(spark, tables_dir).quiz_attempts())


def assignment_grade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.assignment_grade_histogram(course_export(spark, tables_dir).assignment_submissions())


def h5p_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.h5p_score_histogram(course_export(spark, tables_dir).h5p_attempts())


def histogram_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return C.histogram_markers(export.quiz_attempts(), export.h5p_attempts(), export.assignment_submissions())


def two_way_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return A.two_way_splits(
        A.quiz_summary(export.quiz_attempts()),
        A.h5p_summary(export.h5p_attempts()),
        A.assignment_summary(export.assignment_submissions()),
        A.forum_summary(export.forum_posts()),
    )


def time_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.time_score_trend(course_export(spark, tables_dir).quiz_attempts())


def trend_line_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.trend_line_points(C.time_score_trend(course_export(spark, tables_dir).quiz_attempts()))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scatter_points(course_export(spark, tables_dir).quiz_attempts())


# --------------------------------------------------------------------------- reports
def activity_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.activity_participation(R.stacked_facts(course_export(spark, tables_dir)))


def approx_unique_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_unique_students(R.stacked_facts(course_export(spark, tables_dir)))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_score_quantiles(course_export(spark, tables_dir).quiz_attempts())


def course_activity_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return R.course_activity_overview(R.stacked_facts(export), export.tables.enrolments)


def student_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.student_activity_profile(R.stacked_facts(course_export(spark, tables_dir)))


def daily_activity_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_activity_volume(R.stacked_facts(course_export(spark, tables_dir)))


def quiz_attempt_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quiz_attempt_progression(course_export(spark, tables_dir).quiz_attempts())


def activity_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = course_export(spark, tables_dir)
    return R.activity_reach(export.activities, R.stacked_facts(export), export.tables.enrolments)


def forum_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thread_depth(CourseTables(spark, tables_dir).forum_post_log)


def forum_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = CourseTables(spark, tables_dir).forum_post_log
    return thread_sizes(thread_depth(log), log)


def activity_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding of the quiz, assignment, exercise and forum analyses as a sentence with its numbers."""
    summaries = _analyse(spark, tables_dir, ("quiz", "assign", "h5pactivity", "forum"), "activity_findings")
    return (
        findings.quiz_findings(summaries["quiz"])
        .unionByName(findings.assignment_findings(summaries["assign"]))
        .unionByName(findings.h5p_findings(summaries["h5pactivity"]))
        .unionByName(findings.forum_findings(summaries["forum"]))
    )


# --------------------------------------------------------------------------- landed API calls
def ingest_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landed call; land usable records per endpoint and quarantine failures."""
    root = new_run_dir(spark, "ingest_api_responses")
    raw = CourseTables(spark, tables_dir).api_responses
    classified = materialize(api.classify_calls(raw), os.path.join(root, "calls"))
    run_together(
        {
            "records": lambda: api.landed_records(classified)
            .hint("rebalance", "function")
            .write.partitionBy("function")
            .parquet(os.path.join(root, "records")),
            "quarantine": lambda: api.failed_calls(classified).write.parquet(os.path.join(root, "quarantine")),
        }
    )
    return api.ingest_report(classified)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.usable_calls(CourseTables(spark, tables_dir).api_responses)


def unwrap_response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.unwrap_report(api.unwrap_records(_usable(spark, tables_dir)))


def course_module_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.course_module_catalog(_usable(spark, tables_dir))


def enrolled_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.enrolled_roster(_usable(spark, tables_dir))


def latest_assignment_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.latest_assignment_grades(_usable(spark, tables_dir))


# --------------------------------------------------------------------------- CSV hand-off
def write_activity_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CSV per activity of all five fact tables; one row per file written."""
    export = course_export(spark, tables_dir)
    root = new_run_dir(spark, "activity_csv")
    written = run_together(
        {
            kind: (lambda k=kind: materialize(
                csv.write_activity_files(export.facts(k), k, root, FILE_ORDER[k]), os.path.join(root, "_files", k)
            ))
            for kind in KINDS
        }
    )
    out = written[KINDS[0]]
    for kind in KINDS[1:]:
        out = out.unionByName(written[kind])
    return out


def read_activity_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quiz facts as per-activity CSV files, then read the folder back as one table."""
    export = course_export(spark, tables_dir)
    root = new_run_dir(spark, "quiz_csv")
    csv.write_activity_files(export.quiz_attempts(), "quiz", root, FILE_ORDER["quiz"]).count()
    return csv.read_quiz_files(spark, root)


# The column that names an activity in each kind's files, and the name of one that has none.
FILE_NAMES = {
    "quiz": ("quiz_name", "Unknown Quiz"),
    "assign": ("assign_name", "Unknown Assignment"),
    "h5pactivity": ("h5p_name", "Unknown H5P"),
    "forum": ("forum_name", None),
    "data": ("database_name", "Unknown Database"),
}


def analyse_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse a folder of per-activity CSV files whose columns may differ; one row per file with data.

    ``students`` is NULL where a file has no ``anon_user`` column, and so are a forum's
    headline and label, which count users.  The folder itself is only read.
    """
    root = new_run_dir(spark, "csv_folder")
    files = run_together({k: (lambda k=k: materialize(csv.read_files_by_header(spark, folder, k), os.path.join(root, k))) for k in KINDS})
    counted = []
    for kind, (name, unknown) in FILE_NAMES.items():
        has_users = F.max(F.array_contains("header", "anon_user"))
        counted.append(
            files[kind].groupBy("course_id", "cmid").agg(
                F.coalesce(F.min(F.nullif(F.col(name), F.lit(""))), F.lit(unknown)).alias("name"),
                F.count("*").alias("rows"),
                F.when(has_users, F.count_distinct("anon_user")).alias("students"),
                (has_users | F.lit(kind != "forum")).alias("judged"),
            ).withColumn("kind", F.lit(kind))
        )
    overview = A.course_analysis(
        A.quiz_summary(files["quiz"]),
        A.assignment_summary(files["assign"]),
        A.h5p_summary(files["h5pactivity"]),
        A.forum_summary(files["forum"]),
        A.database_summary(files["data"]),
    ).select("kind", F.col("course_id").alias("_course"), F.col("cmid").alias("_cmid"), "headline_pct", "label")
    same = (F.col("f.kind") == F.col("o.kind")) & F.col("course_id").eqNullSafe(F.col("_course")) & F.col("cmid").eqNullSafe(F.col("_cmid")) & F.col("judged")
    joined = reduce(DataFrame.unionByName, counted).alias("f").join(overview.alias("o"), same, "left")
    return joined.select("f.kind", "course_id", "cmid", "name", "rows", "students", "headline_pct", "label")


def write_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiz, assignment and posts-per-user summary files per course; one row per data line."""
    export = course_export(spark, tables_dir)
    root = new_run_dir(spark, "summary_csv")
    summaries = {
        "quizzes": lambda: A.quiz_summary(export.quiz_attempts()),
        "assignments": lambda: A.assignment_summary(export.assignment_submissions()),
        "forum_posts": lambda: A.forum_posts_per_user(export.forum_posts()),
    }
    lines = run_together(
        {
            name: (lambda n=name: materialize(csv.write_summary_file(materialize(summaries[n](), os.path.join(root, "_summaries", n)), n, root), os.path.join(root, "_lines", n)))
            for name in summaries
        }
    )
    return lines["quizzes"].unionByName(lines["assignments"]).unionByName(lines["forum_posts"])


# --------------------------------------------------------------------------- courses known through landed calls
def landed_export(spark: SparkSession, tables_dir: str) -> CourseExport:
    """The export of the courses whose data exists only as landed web-service calls."""
    return CourseExport(LandedTables(CourseTables(spark, tables_dir).api_responses), job_salt(spark), job_tz(spark))


# Calls without which a course cannot be exported at all, or only with wrong rows.
NEEDED_CALLS = (
    "core_course_get_contents",
    "core_enrol_get_enrolled_users",
    "mod_quiz_get_quizzes_by_courses",
    "mod_assign_get_assignments",
    "mod_assign_get_grades",
    "mod_assign_get_submissions",
)


def export_landed_courses(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Facts of the selected activities of courses known only through landed calls, one row per fact row."""
    tables = CourseTables(spark, tables_dir)
    return export_calls(tables.api_responses, tables.read("landed_selections"), strict)


def export_calls(responses: DataFrame, selections: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Facts of the courses that landed calls describe, one row per fact row of all five kinds.

    Writes the five fact tables and the failed calls with their messages (their
    parameters hold user ids and stay out).  Without ``selections`` every activity is
    exported.  ``strict`` raises if a needed call failed.
    """
    spark = responses.sparkSession
    landed = LandedTables(responses, selections)
    export = CourseExport(landed, job_salt(spark), job_tz(spark))
    root = new_run_dir(spark, "landed_courses")
    failed = materialize(api.failed_calls(landed.calls).drop("params"), os.path.join(root, "failed_calls"))
    if strict:
        first = failed.where(F.col("function").isin(*NEEDED_CALLS)).orderBy("course_id", "seq").first()
        if first:
            raise RuntimeError(f"{first.function} failed for course {first.course_id}: {first.message or first.status}")
    facts = _stored_facts(spark, export, root)
    record = {"quiz": "attemptid", "assign": "submissionid", "h5pactivity": "attemptid", "forum": "postid", "data": "entryid"}
    parts = [
        facts[kind].select(
            "course_id",
            F.lit(kind).alias("kind"),
            "cmid",
            F.col(record[kind]).alias("record_id"),
            "anon_user",
            F.col(R.EVENT_TIME[kind]).alias("event_unix"),
            (F.col("score_pct") if kind in ("quiz", "h5pactivity") else F.lit(None).cast("double")).alias("score_pct"),
            (F.col("grade") if kind == "assign" else F.lit(None).cast("string")).alias("grade"),
        )
        for kind in KINDS
    ]
    return reduce(DataFrame.unionByName, parts)


def fetch_and_export_courses(requests: DataFrame, make_transport: Callable[[], fetch.Transport], landing: str, **settings) -> DataFrame:
    """Make the calls of ``requests``, land them under ``landing`` and export the courses they describe.

    Start it again after a stop: calls that landed are not repeated.  ``settings`` are
    those of ``land_calls``.
    """
    return export_calls(fetch.land_calls(requests, make_transport, landing, **settings))


def fetch_courses(selections: DataFrame, make_transport: Callable[[], fetch.Transport], landing: str, **settings) -> DataFrame:
    """Fetch all that the activities chosen in ``selections`` need, and return the landed calls.

    Answers name further calls: the contents name activities, listings name discussions,
    those name posts.  Each pass makes the calls that are open and have not been made;
    calls that failed stay open, and a fetch into a new folder tries them again.
    """
    spark = selections.sparkSession
    while True:
        landed = fetch.landed_calls(spark, landing)
        wanted = as_requests(calls_to_make(landed, selections)).join(landed.select(*api.CALL_KEY), api.CALL_KEY, "left_anti")
        wanted = materialize(wanted, os.path.join(new_run_dir(spark, "fetch"), "wanted"))
        if wanted.isEmpty():
            return landed
        fetch.land_calls(wanted, make_transport, landing, **settings)


def calls_to_make(responses: DataFrame, selections: DataFrame) -> DataFrame:
    """``course_id, function, arguments`` of the calls that the selected activities still lack."""
    spark = selections.sparkSession
    landed = LandedTables(responses, selections)
    return open_calls(CourseExport(landed, job_salt(spark), job_tz(spark)), landed.calls.where("status = 'ok'"))


def open_course_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls, with their arguments, that would complete the courses known only through landed calls."""
    tables = CourseTables(spark, tables_dir)
    missing = calls_to_make(tables.api_responses, tables.read("landed_selections"))
    return missing.select("course_id", "function", argument_text(F.col("arguments")).alias("arguments"))


def landed_course_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five analyses for the courses known only through landed calls (every activity exported)."""
    export = landed_export(spark, tables_dir)
    return A.course_analysis(
        A.quiz_summary(export.quiz_attempts()),
        A.assignment_summary(export.assignment_submissions()),
        A.h5p_summary(export.h5p_attempts()),
        A.forum_summary(export.forum_posts()),
        A.database_summary(export.database_entries()),
    )


def quiz_attempt_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quiz_attempt_states(course_export(spark, tables_dir).quiz_attempts())


def assignment_submission_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.assignment_submission_timing(course_export(spark, tables_dir).assignment_submissions())


def landed_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity of the courses known through landed calls: rows exported, failed calls, status."""
    from coursepulse.sources.api_tables import failed_activity_calls

    export = landed_export(spark, tables_dir)
    counts = R.fact_counts(R.stacked_facts(export))
    failures = failed_activity_calls(export.tables)
    return R.export_audit_with_failures(export.activities, counts, failures)
