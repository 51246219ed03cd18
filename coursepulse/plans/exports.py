"""The five pseudonymised fact tables, built for every selected activity of every course.

Each export is one lazy DataFrame plan:

    raw log --(de-duplicate)--> join selected activities (small, size-checked
    broadcast or shuffle) --> join settings / results / grades (keyed lookups,
    each reduced to one row per key first, so they never multiply facts)
    --> one projection of native column expressions.

No raw user id leaves a fact table: users are pseudonymised in the final
projection.  Hot activities (one practice quiz may hold a large share of all
attempts) only ever meet broadcast dimension rows or AQE's skew-split joins,
and their rows are never grouped together.
"""

from __future__ import annotations

from copy import copy
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions import (
    first_truthy,
    local_time,
    non_empty,
    nonzero_difference,
    parse_integer_text,
    per_unit,
    pseudonymise,
    scaled_grade,
    score_percent,
)
from coursepulse.operators.catalog import (
    listing_of,
    module_entries,
    parse_selection,
    select_activities,
)
from coursepulse.operators.lookup import keep_last
from coursepulse.sources.tables import CourseTables

QUIZ_COLUMNS = (
    "course_id", "cmid", "quizid", "quiz_name", "anon_user", "attemptid", "attempt_no", "state",
    "timestart", "timefinish", "started_unix", "finished_unix", "duration_seconds", "duration_minutes",
    "raw_score", "raw_max", "scaled_max", "score_pct", "scaled_grade", "timeopen", "timeclose",
    "timelimit_seconds", "attempts_allowed",
)
ASSIGN_COLUMNS = (
    "course_id", "cmid", "assignid", "assign_name", "anon_user", "submissionid", "status",
    "submitted_unix", "submitted_at", "allowsubmissionsfromdate", "duedate", "cutoffdate",
    "time_to_submit_seconds", "time_to_submit_hours", "grade",
)
H5P_COLUMNS = (
    "course_id", "cmid", "h5pactivityid", "h5p_name", "anon_user", "attemptid", "timestart",
    "timefinish", "started_unix", "finished_unix", "duration_seconds", "score", "maxscore", "score_pct",
)
FORUM_COLUMNS = (
    "course_id", "cmid", "forumid", "forum_name", "discussionid", "postid", "parentid", "anon_user",
    "created_unix", "created_at", "subject",
)
DATA_COLUMNS = (
    "course_id", "cmid", "databaseid", "database_name", "entryid", "anon_user", "created_unix",
    "created_at", "approved",
)

# Column types of the fact tables (for reading them back from text files).
FACT_TYPES = {
    "quiz": "course_id long, cmid long, quizid long, quiz_name string, anon_user string, attemptid long, attempt_no long, "
    "state string, timestart string, timefinish string, started_unix long, finished_unix long, duration_seconds long, "
    "duration_minutes double, raw_score double, raw_max double, scaled_max double, score_pct double, scaled_grade double, "
    "timeopen long, timeclose long, timelimit_seconds long, attempts_allowed long",
    "assign": "course_id long, cmid long, assignid long, assign_name string, anon_user string, submissionid long, status string, "
    "submitted_unix long, submitted_at string, allowsubmissionsfromdate long, duedate long, cutoffdate long, "
    "time_to_submit_seconds long, time_to_submit_hours double, grade string",
    "h5pactivity": "course_id long, cmid long, h5pactivityid long, h5p_name string, anon_user string, attemptid long, "
    "timestart string, timefinish string, started_unix long, finished_unix long, duration_seconds long, score double, "
    "maxscore double, score_pct double",
    "forum": "course_id long, cmid long, forumid long, forum_name string, discussionid long, postid long, parentid long, "
    "anon_user string, created_unix long, created_at string, subject string",
    "data": "course_id long, cmid long, databaseid long, database_name string, entryid long, anon_user string, "
    "created_unix long, created_at string, approved boolean",
}

FACT_COLUMNS = {
    "quiz": QUIZ_COLUMNS,
    "assign": ASSIGN_COLUMNS,
    "h5pactivity": H5P_COLUMNS,
    "forum": FORUM_COLUMNS,
    "data": DATA_COLUMNS,
}


# Logs whose new rows alone say which activities of a kind have new facts: table, activity and record columns.
FETCH_LOGS = {
    "quiz": ("quiz_attempt_log", "quizid", "attemptid"),
    "forum": ("forum_post_log", "forumid", "postid"),
}


class CourseExport:
    """The export of one landing folder with one salt and one time zone.

    Shared pieces (selection, module dimension, selected activities) are lazy
    DataFrames built once per instance, so all five exports share one salt and
    one definition of "selected".

    ``attempts_per_task`` says over how many tasks the stored attempt log is spread to
    find each attempt's latest state; None leaves it to the session's settings.
    """

    attempts_per_task: int | None = None

    def __init__(self, tables: CourseTables, salt: str, tz: str = "UTC"):
        if not salt:
            raise ValueError("a pseudonymisation salt is required")
        self.tables = tables
        self.salt = salt
        self.tz = tz

    # -- shared dimensions -------------------------------------------------
    @cached_property
    def selection(self) -> DataFrame:
        return parse_selection(self.tables.selections)

    @cached_property
    def modules(self) -> DataFrame:
        return module_entries(self.tables.course_modules)

    @cached_property
    def activities(self) -> DataFrame:
        return select_activities(self.selection, self.modules)

    def selected(self, kind: str) -> DataFrame:
        return self.activities.where(F.col("kind") == kind).drop("kind")

    def fetched_activities(self, kind: str, since: datetime) -> DataFrame:
        """``course_id, cmid`` of the selected activities with records fetched after ``since`` or at an unknown time.

        A record that moved counts for every activity it was ever logged in.
        """
        table, instance, record = FETCH_LOGS[kind]
        log = getattr(self.tables, table)
        fetched = log.where(F.coalesce(F.col("fetched_at") > F.lit(since), F.lit(True))).select(F.col(record).alias("_record")).distinct()
        places = log.join(fetched, F.col(record).eqNullSafe(F.col("_record")), "left_semi").select("course_id", F.col(instance).alias("instance"))
        return self.selected(kind).join(places, ["course_id", "instance"], "left_semi").select("course_id", "cmid").distinct()

    def narrowed(self, kind: str, activities: DataFrame) -> CourseExport:
        """This export for only the given activities (``course_id, cmid``) of a kind.

        Where they are a small part of the quizzes, the attempt log is first cut to the
        attempts ever logged in them.  For more, finding those attempts costs more than it saves.
        """
        table, instance, record = FETCH_LOGS[kind]
        export, log = copy(self), getattr(self.tables, table)
        export.activities = self.activities.where(F.col("kind") == kind).join(activities, ["course_id", "cmid"], "left_semi")
        if kind != "quiz" or export.activities.count() * 4 > self.selected(kind).count():
            return export
        places = export.activities.select("course_id", F.col("instance").alias(instance))
        records = log.join(places, ["course_id", instance], "left_semi").select(F.col(record).alias("_record")).distinct()
        export.tables, export.attempts_per_task = copy(self.tables), None
        setattr(export.tables, table, log.join(records, F.col(record).eqNullSafe(F.col("_record")), "left_semi"))
        return export

    def listed(self, kind: str, id_name: str, name_as: str) -> DataFrame:
        """Selected activities of a kind that have a listing record; name from the listing."""
        listing = listing_of(self.tables.activity_settings, kind).select(
            "course_id", "instance", F.col("name").alias(name_as)
        )
        return (
            self.selected(kind)
            .join(listing, ["course_id", "instance"], "inner")
            .select("course_id", "cmid", F.col("instance").alias(id_name), name_as)
        )

    # -- quiz attempts -----------------------------------------------------
    def current_attempts(self, attempt_log: DataFrame | None = None) -> DataFrame:
        """The latest fetched state of every attempt (one row per ``attemptid``)."""
        log = self.tables.quiz_attempt_log if attempt_log is None else attempt_log
        if self.attempts_per_task is not None:
            records = self.tables.quiz_attempt_log.count()  # from the files' footers
            log = log.repartition(max(log.sparkSession.sparkContext.defaultParallelism, records // self.attempts_per_task), "attemptid")
        return keep_last(
            log,
            ["attemptid"],
            ["fetched_at"],
            ["course_id", "quizid", "userid", "attempt", "state", "timestart", "timefinish", "sumgrades"],
        )

    def quiz_attempts(self, attempt_log: DataFrame | None = None, activities: DataFrame | None = None) -> DataFrame:
        """Current state of every attempt at a selected quiz by an enrolled user."""
        return self.attempt_facts(self.current_attempts(attempt_log), activities)

    def attempt_facts(self, current: DataFrame, activities: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows of attempt states that are already one per attempt (or signed changes of them).

        ``carry`` names extra input columns passed through unchanged.
        """
        quizzes = self.selected("quiz") if activities is None else activities
        settings = listing_of(self.tables.activity_settings, "quiz").select(
            F.col("course_id"),
            F.col("instance").alias("quizid"),
            F.col("name").alias("settings_name"),
            F.col("sumgrades").alias("raw_max"),
            F.col("grade").alias("scaled_max"),
            "timeopen",
            "timeclose",
            F.col("timelimit").alias("timelimit_seconds"),
            F.col("attempts").alias("attempts_allowed"),
        )
        selected = quizzes.select("course_id", "cmid", F.col("instance").alias("quizid"), F.col("name").alias("module_name"))
        # Quizzes meet their settings first, so that the attempts are joined (and perhaps sorted) once less.
        described = selected.join(settings, ["course_id", "quizid"], "left")
        # The roster grows with the students and takes some twenty times its file's size in memory: never broadcast it.
        enrolled = current.join(self.tables.roster().hint("shuffle_hash"), ["course_id", "userid"], "left_semi")
        joined = enrolled.join(described, ["course_id", "quizid"], "inner")
        duration = F.try_subtract("timefinish", "timestart")
        return joined.select(
            "course_id",
            "cmid",
            "quizid",
            F.coalesce(non_empty(F.col("settings_name")), F.col("module_name")).alias("quiz_name"),
            pseudonymise(F.col("userid"), self.salt).alias("anon_user"),
            "attemptid",
            F.col("attempt").alias("attempt_no"),
            "state",
            local_time(F.col("timestart"), self.tz).alias("timestart"),
            local_time(F.col("timefinish"), self.tz).alias("timefinish"),
            F.col("timestart").alias("started_unix"),
            F.col("timefinish").alias("finished_unix"),
            duration.alias("duration_seconds"),
            per_unit(duration, 60).alias("duration_minutes"),
            F.col("sumgrades").alias("raw_score"),
            "raw_max",
            "scaled_max",
            score_percent(F.col("sumgrades"), F.col("raw_max")).alias("score_pct"),
            scaled_grade(F.col("sumgrades"), F.col("raw_max"), F.col("scaled_max")).alias("scaled_grade"),
            "timeopen",
            "timeclose",
            "timelimit_seconds",
            "attempts_allowed",
            *carry,
        )

    # -- assignment submissions --------------------------------------------
    def current_grades(self) -> DataFrame:
        """One grade text per ``(course_id, assignid, user)``: the last record by ``seq``."""
        graded = self.tables.assign_grades.select(
            "course_id", "assignid", "seq", "grade", parse_integer_text(F.col("userid")).alias("user")
        ).where(F.col("user").isNotNull())
        return keep_last(graded, ["course_id", "assignid", "user"], ["seq"], ["grade"])

    def assignment_submissions(self) -> DataFrame:
        """Every submission record of a selected assignment, with timing and grade."""
        selected = self.selected("assign").select(
            "course_id", "cmid", F.col("instance").alias("assignid"), F.col("name").alias("assign_name")
        )
        dates = listing_of(self.tables.activity_settings, "assign").select(
            "course_id", F.col("instance").alias("assignid"), "allowsubmissionsfromdate", "duedate", "cutoffdate"
        )
        grades = self.current_grades().where(F.col("user") != 0)
        subs = self.tables.assign_submissions.select(
            "course_id", "assignid", "submissionid", "status", "timemodified", "timecreated",
            parse_integer_text(F.col("userid")).alias("user"),
        )
        described = selected.join(dates, ["course_id", "assignid"], "left")
        joined = subs.join(described, ["course_id", "assignid"], "inner").join(grades, ["course_id", "assignid", "user"], "left")
        # Times get columns of their own: the rounding names its input many times, and nested
        # expressions would grow past what the JVM compiles.
        timed = joined.withColumn("submitted_unix", first_truthy(F.col("timemodified"), F.col("timecreated"))).withColumn(
            "time_to_submit_seconds", nonzero_difference(F.col("submitted_unix"), F.col("allowsubmissionsfromdate"))
        )
        return timed.select(
            "course_id",
            "cmid",
            "assignid",
            "assign_name",
            pseudonymise(F.col("user"), self.salt).alias("anon_user"),
            "submissionid",
            "status",
            "submitted_unix",
            local_time(F.col("submitted_unix"), self.tz).alias("submitted_at"),
            "allowsubmissionsfromdate",
            "duedate",
            "cutoffdate",
            "time_to_submit_seconds",
            per_unit(F.col("time_to_submit_seconds"), 3600).alias("time_to_submit_hours"),
            "grade",
        )

    # -- H5P attempts --------------------------------------------------------
    def current_results(self) -> DataFrame:
        """One result per H5P attempt key (``attemptid``, else ``id``): the last by ``seq``."""
        keyed = self.tables.h5p_results.select(
            "course_id", "h5pactivityid", "seq", "score", "maxscore",
            F.coalesce(F.col("attemptid"), F.col("id")).alias("result_key"),
        )
        return keep_last(keyed, ["course_id", "h5pactivityid", "result_key"], ["seq"], ["score", "maxscore"])

    def h5p_attempts(self) -> DataFrame:
        """Distinct attempts at selected, listed H5P activities, with duration and score."""
        selected = self.listed("h5pactivity", "h5pactivityid", "h5p_name")
        log = self.tables.h5p_attempt_log
        attempts = log.join(selected, ["course_id", "h5pactivityid"], "inner").distinct()
        results = self.current_results()
        joined = attempts.join(
            results,
            (attempts["course_id"] == results["course_id"])
            & (attempts["h5pactivityid"] == results["h5pactivityid"])
            & attempts["attemptid"].eqNullSafe(results["result_key"]),
            "left",
        )
        started = first_truthy(F.col("timecreated"), F.col("timestarted"))
        finished = first_truthy(F.col("timemodified"), F.col("timefinished"))
        return joined.select(
            attempts["course_id"],
            "cmid",
            attempts["h5pactivityid"],
            "h5p_name",
            pseudonymise(F.col("userid"), self.salt).alias("anon_user"),
            "attemptid",
            local_time(started, self.tz).alias("timestart"),
            local_time(finished, self.tz).alias("timefinish"),
            started.alias("started_unix"),
            finished.alias("finished_unix"),
            F.try_subtract(finished, started).alias("duration_seconds"),
            "score",
            "maxscore",
            score_percent(F.col("score"), F.col("maxscore")).alias("score_pct"),
        )

    # -- forum posts ----------------------------------------------------------
    def forum_posts(self) -> DataFrame:
        """Distinct posts of selected, listed forums; bodies are never exported."""
        selected = self.listed("forum", "forumid", "forum_name")
        posts = self.tables.forum_post_log.join(selected, ["course_id", "forumid"], "inner").distinct()
        user = F.coalesce(F.col("userid"), F.col("author.id"))
        return posts.select(
            "course_id",
            "cmid",
            "forumid",
            "forum_name",
            "discussionid",
            "postid",
            F.col("parent").alias("parentid"),
            pseudonymise(user, self.salt).alias("anon_user"),
            F.col("timecreated").alias("created_unix"),
            local_time(F.col("timecreated"), self.tz).alias("created_at"),
            "subject",
        )

    # -- database entries -----------------------------------------------------
    def database_entries(self) -> DataFrame:
        """Distinct entries of selected, listed database activities, unapproved included."""
        selected = self.listed("data", "databaseid", "database_name")
        entries = self.tables.data_entries.join(selected, ["course_id", "databaseid"], "inner").distinct()
        return entries.select(
            "course_id",
            "cmid",
            "databaseid",
            "database_name",
            "entryid",
            pseudonymise(F.col("userid"), self.salt).alias("anon_user"),
            F.col("timecreated").alias("created_unix"),
            local_time(F.col("timecreated"), self.tz).alias("created_at"),
            F.when(F.col("approved") == 1, F.lit(True)).when(F.col("approved") == 0, F.lit(False)).alias("approved"),
        )

    def facts(self, kind: str) -> DataFrame:
        return {
            "quiz": self.quiz_attempts,
            "assign": self.assignment_submissions,
            "h5pactivity": self.h5p_attempts,
            "forum": self.forum_posts,
            "data": self.database_entries,
        }[kind]()
