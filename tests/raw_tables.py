"""Build a landing folder of raw LMS tables from a few hand-written rows.

Every table exists (empty unless rows are given), with the landing schema, so
the jobs run unchanged on it.  The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

L, S, D, I, TS = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

SCHEMAS = {
    "selections": [("course_id", L), ("quiz", S), ("assign", S), ("h5pactivity", S), ("forum", S), ("data", S)],
    "course_modules": [("course_id", L), ("section", I), ("seq", L), ("cmid", L), ("modname", S), ("instance", L), ("name", S)],
    "enrolments": [("course_id", L), ("userid", L), ("seq", L)],
    "activity_settings": [
        ("course_id", L), ("kind", S), ("seq", L), ("instance", L), ("name", S), ("sumgrades", D), ("grade", D),
        ("timeopen", L), ("timeclose", L), ("timelimit", L), ("attempts", L), ("allowsubmissionsfromdate", L),
        ("duedate", L), ("cutoffdate", L),
    ],
    "quiz_attempt_log": [
        ("course_id", L), ("quizid", L), ("userid", L), ("attemptid", L), ("attempt", L), ("state", S),
        ("timestart", L), ("timefinish", L), ("sumgrades", D), ("fetched_at", TS),
    ],
    "assign_submissions": [
        ("course_id", L), ("assignid", L), ("seq", L), ("submissionid", L), ("userid", S), ("status", S),
        ("timemodified", L), ("timecreated", L), ("fetched_at", TS),
    ],
    "assign_grades": [("course_id", L), ("assignid", L), ("seq", L), ("userid", S), ("grade", S)],
    "h5p_attempt_log": [
        ("course_id", L), ("h5pactivityid", L), ("attemptid", L), ("userid", L), ("timecreated", L),
        ("timestarted", L), ("timemodified", L), ("timefinished", L), ("fetched_at", TS),
    ],
    "h5p_results": [
        ("course_id", L), ("h5pactivityid", L), ("seq", L), ("id", L), ("attemptid", L), ("score", D), ("maxscore", D),
    ],
    "forum_post_log": [
        ("course_id", L), ("forumid", L), ("discussionid", L), ("postid", L), ("parent", L), ("userid", L),
        ("author", T.StructType([T.StructField("id", L)])), ("timecreated", L), ("subject", S), ("fetched_at", TS),
    ],
    "data_entries": [("course_id", L), ("databaseid", L), ("entryid", L), ("userid", L), ("timecreated", L), ("approved", I)],
    "api_responses": [
        ("course_id", L), ("function", S), ("params", T.MapType(S, S)), ("seq", L), ("body", S), ("error", S),
        ("attempts", I), ("landed_at", TS),
    ],
}

FETCHED = dt.datetime(2026, 1, 5, 12, 0, 0)


def schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in SCHEMAS[name]])


class RawTables:
    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def add(self, table: str, **values) -> RawTables:
        names = [n for n, _ in SCHEMAS[table]]
        unknown = set(values) - set(names)
        if unknown:
            raise KeyError(f"{table} has no column {unknown}")
        self.rows[table].append({n: values.get(n) for n in names})
        return self

    def write(self) -> str:
        for name in SCHEMAS:
            rows = [tuple(r[n] for n, _ in SCHEMAS[name]) for r in self.rows[name]]
            self.spark.createDataFrame(rows, schema(name)).coalesce(1).write.parquet(
                os.path.join(self.folder, name + ".parquet")
            )
        return self.folder
