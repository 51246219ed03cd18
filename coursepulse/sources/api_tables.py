"""Raw tables rebuilt from landed web-service calls.

Courses known only through landed calls (``api_responses``) get the same raw
tables the exports read -- course modules, roster, activity listings, attempt
logs, submissions, grades, results, posts and entries -- flattened from the
usable calls with ``posexplode`` and typed field access on the parsed body.
``LandedTables`` offers them under the names ``CourseTables`` uses, so
``CourseExport`` and every analysis run on them unchanged.

Per-request context comes from the call's ``params`` (a quiz attempt's user
and quiz, an H5P or database activity id, a forum or discussion id), exactly
as the web service defines the answer.  Listing order (``seq``) is the call
order, then the record's position, so "last record wins" rules keep working.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions import first_truthy
from coursepulse.session import new_run_dir
from coursepulse.sources import api
from coursepulse.sources.tables import KINDS

LISTINGS = {
    "quiz": "mod_quiz_get_quizzes_by_courses",
    "h5pactivity": "mod_h5pactivity_get_h5pactivities_by_courses",
    "forum": "mod_forum_get_forums_by_courses",
    "data": "mod_data_get_databases_by_courses",
}


def _get(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def _int(v: Column, path: str) -> Column:
    return api.integral(F.try_variant_get(v, path, "variant"))


def _order(*cols: str) -> Column:
    """An ordering key from call order and array positions, compared left to right."""
    return F.array(*[F.col(c).cast("long") for c in cols])


def read_responses(spark: SparkSession, path: str, function: str | None = None) -> DataFrame:
    """Landed calls stored as Parquet, optionally of one endpoint (pushed into the scan)."""
    calls = spark.read.parquet(path)
    return calls if function is None else calls.where(F.col("function") == function)


class LandedTables:
    """The raw tables of the courses in a set of landed calls.

    The calls are de-duplicated and parsed once and stored by endpoint; every table
    reads only the endpoints it needs.
    """

    def __init__(self, responses: DataFrame, chosen: DataFrame | None = None):
        """``chosen`` holds selection lists for the courses; without it, every activity is selected."""
        self.spark = responses.sparkSession
        self.chosen = chosen
        path = new_run_dir(self.spark, "landed_calls")
        classified = api.classify_calls(responses)
        classified.write.partitionBy("function").parquet(path)
        self.calls = self.spark.read.schema(classified.schema).parquet(path)

    def _records(self, function: str) -> DataFrame:
        """``course_id, seq, params, landed_at, pos, record`` of one endpoint's usable calls."""
        return api.unwrap_records(self.calls.where(F.col("function") == function))

    @cached_property
    def course_modules(self) -> DataFrame:
        sections = self._records("core_course_get_contents")
        modules = sections.select(
            "course_id", "seq", F.col("pos").alias("spos"),
            F.posexplode(_get(F.col("record"), "$.modules", "array<variant>")).alias("mpos", "m"),
        )
        m = F.col("m")
        return modules.select(
            "course_id",
            F.col("spos").cast("int").alias("section"),
            _order("seq", "spos", "mpos").alias("seq"),
            _int(m, "$.id").alias("cmid"),
            _get(m, "$.modname", "string").alias("modname"),
            _int(m, "$.instance").alias("instance"),
            _get(m, "$.name", "string").alias("name"),
        )

    @cached_property
    def selections(self) -> DataFrame:
        """The given selection lists, else every module of the five kinds."""
        if self.chosen is not None:
            return self.chosen
        mods = self.course_modules.where(F.col("cmid").isNotNull() & (F.col("cmid") != 0))
        lists = mods.groupBy("course_id").agg(
            *[
                F.concat_ws(",", F.sort_array(F.collect_set(F.when(F.col("modname") == k, F.col("cmid").cast("string"))))).alias(k)
                for k in KINDS
            ]
        )
        return lists

    @cached_property
    def enrolments(self) -> DataFrame:
        users = self._records("core_enrol_get_enrolled_users")
        return users.select("course_id", _int(F.col("record"), "$.id").alias("userid"), _order("seq", "pos").alias("seq")).where(
            F.col("userid").isNotNull()
        )

    def roster(self) -> DataFrame:
        return self.enrolments.select("course_id", "userid").distinct()

    @cached_property
    def activity_settings(self) -> DataFrame:
        parts = []
        for kind, function in LISTINGS.items():
            recs = self._records(function)
            r = F.col("record")
            quiz = kind == "quiz"

            def num(path: str, typ: str, keep: bool) -> Column:
                return _get(r, path, typ) if keep else F.lit(None).cast(typ)

            parts.append(
                recs.select(
                    "course_id",
                    F.lit(kind).alias("kind"),
                    _order("seq", "pos").alias("seq"),
                    _int(r, "$.id").alias("instance"),
                    _get(r, "$.name", "string").alias("name"),
                    num("$.sumgrades", "double", quiz).alias("sumgrades"),
                    num("$.grade", "double", quiz).alias("grade"),
                    num("$.timeopen", "bigint", quiz).alias("timeopen"),
                    num("$.timeclose", "bigint", quiz).alias("timeclose"),
                    num("$.timelimit", "bigint", quiz).alias("timelimit"),
                    num("$.attempts", "bigint", quiz).alias("attempts"),
                    F.lit(None).cast("bigint").alias("allowsubmissionsfromdate"),
                    F.lit(None).cast("bigint").alias("duedate"),
                    F.lit(None).cast("bigint").alias("cutoffdate"),
                )
            )
        courses = self._records("mod_assign_get_assignments")
        assigns = courses.select(
            "course_id", "seq", F.col("pos").alias("cpos"),
            F.posexplode(_get(F.col("record"), "$.assignments", "array<variant>")).alias("apos", "a"),
        )
        a = F.col("a")
        parts.append(
            assigns.select(
                "course_id",
                F.lit("assign").alias("kind"),
                _order("seq", "cpos", "apos").alias("seq"),
                _int(a, "$.id").alias("instance"),
                _get(a, "$.name", "string").alias("name"),
                *[F.lit(None).cast(t).alias(c) for c, t in (("sumgrades", "double"), ("grade", "double"), ("timeopen", "bigint"),
                                                            ("timeclose", "bigint"), ("timelimit", "bigint"), ("attempts", "bigint"))],
                _get(a, "$.allowsubmissionsfromdate", "bigint").alias("allowsubmissionsfromdate"),
                _get(a, "$.duedate", "bigint").alias("duedate"),
                _get(a, "$.cutoffdate", "bigint").alias("cutoffdate"),
            )
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def quiz_attempt_log(self) -> DataFrame:
        recs = self._records("mod_quiz_get_user_attempts")
        r = F.col("record")
        return recs.select(
            "course_id",
            F.col("params")["quizid"].try_cast("long").alias("quizid"),
            F.col("params")["userid"].try_cast("long").alias("userid"),
            _int(r, "$.id").alias("attemptid"),
            _int(r, "$.attempt").alias("attempt"),
            _get(r, "$.state", "string").alias("state"),
            _get(r, "$.timestart", "bigint").alias("timestart"),
            _get(r, "$.timefinish", "bigint").alias("timefinish"),
            _get(r, "$.sumgrades", "double").alias("sumgrades"),
            _order("seq", "pos").alias("fetched_at"),  # the later call holds the later state
        )

    def _per_assignment(self, function: str, inner: str) -> DataFrame:
        recs = self._records(function)
        items = recs.select(
            "course_id", "seq", "landed_at", "params", F.col("pos").alias("apos"),
            F.coalesce(_int(F.col("record"), "$.assignmentid"), F.col("params")["assignmentids[0]"].try_cast("long")).alias("assignid"),
            F.posexplode(_get(F.col("record"), f"$.{inner}", "array<variant>")).alias("ipos", "x"),
        )
        return items.withColumn("order", _order("seq", "apos", "ipos"))

    @cached_property
    def assign_submissions(self) -> DataFrame:
        subs = self._per_assignment("mod_assign_get_submissions", "submissions")
        x = F.col("x")
        return subs.select(
            "course_id",
            "assignid",
            F.col("order").alias("seq"),
            _int(x, "$.id").alias("submissionid"),
            api.json_text(_get(x, "$.userid", "variant")).alias("userid"),
            _get(x, "$.status", "string").alias("status"),
            _get(x, "$.timemodified", "bigint").alias("timemodified"),
            _get(x, "$.timecreated", "bigint").alias("timecreated"),
            F.col("landed_at").alias("fetched_at"),
        )

    @cached_property
    def assign_grades(self) -> DataFrame:
        grades = self._per_assignment("mod_assign_get_grades", "grades")
        x = F.col("x")
        return grades.select(
            "course_id",
            "assignid",
            F.col("order").alias("seq"),
            api.json_text(_get(x, "$.userid", "variant")).alias("userid"),
            api.json_text(_get(x, "$.grade", "variant")).alias("grade"),
        )

    @cached_property
    def h5p_attempt_log(self) -> DataFrame:
        recs = self._records("mod_h5pactivity_get_user_attempts")
        r = F.col("record")
        return recs.select(
            "course_id",
            F.col("params")["h5pactivityid"].try_cast("long").alias("h5pactivityid"),
            _int(r, "$.id").alias("attemptid"),
            _int(r, "$.userid").alias("userid"),
            *[F.coalesce(_get(r, f"$.{c}", "bigint"), F.lit(0)).alias(c) for c in ("timecreated", "timestarted", "timemodified", "timefinished")],
            F.col("landed_at").alias("fetched_at"),
        )

    @cached_property
    def h5p_results(self) -> DataFrame:
        recs = self._records("mod_h5pactivity_get_results")
        r = F.col("record")
        return recs.select(
            "course_id",
            F.col("params")["h5pactivityid"].try_cast("long").alias("h5pactivityid"),
            _order("seq", "pos").alias("seq"),
            _int(r, "$.id").alias("id"),
            _int(r, "$.attemptid").alias("attemptid"),
            _get(r, "$.score", "double").alias("score"),
            _get(r, "$.maxscore", "double").alias("maxscore"),
        )

    @cached_property
    def forum_discussions(self) -> DataFrame:
        """Discussions listed for each forum; their id is the field ``discussion``, unless that is unset."""
        listed = self._records("mod_forum_get_forum_discussions")
        return listed.select(
            "course_id",
            F.col("params")["forumid"].try_cast("long").alias("forumid"),
            first_truthy(_int(F.col("record"), "$.discussion"), _int(F.col("record"), "$.id")).alias("discussionid"),
        ).distinct()

    @cached_property
    def forum_post_log(self) -> DataFrame:
        """Forum -> discussions -> posts: two equi-joins on the request parameters."""
        posts = self._records("mod_forum_get_discussion_posts")
        r = F.col("record")
        flat = posts.select(
            "course_id",
            F.col("params")["discussionid"].try_cast("long").alias("discussionid"),
            _int(r, "$.id").alias("postid"),
            _int(r, "$.parent").alias("parent"),
            _int(r, "$.userid").alias("userid"),
            F.struct(_int(r, "$.author.id").alias("id")).alias("author"),
            _get(r, "$.timecreated", "bigint").alias("timecreated"),
            _get(r, "$.subject", "string").alias("subject"),
            F.col("landed_at").alias("fetched_at"),
        )
        author = F.when(F.col("author.id").isNotNull(), F.col("author")).otherwise(F.lit(None).cast(T.StructType([T.StructField("id", T.LongType())])))
        return flat.join(self.forum_discussions, ["course_id", "discussionid"], "inner").select(
            "course_id", "forumid", "discussionid", "postid", "parent", "userid", author.alias("author"), "timecreated", "subject", "fetched_at"
        )

    @cached_property
    def data_entries(self) -> DataFrame:
        recs = self._records("mod_data_get_entries")
        r = F.col("record")
        approved = _get(r, "$.approved", "variant")
        return recs.select(
            "course_id",
            F.col("params")["databaseid"].try_cast("long").alias("databaseid"),
            _int(r, "$.id").alias("entryid"),
            _int(r, "$.userid").alias("userid"),
            _get(r, "$.timecreated", "bigint").alias("timecreated"),
            F.when(F.schema_of_variant(approved) == "BOOLEAN", _get(approved, "$", "boolean").cast("int"))
            .otherwise(api.integral(approved).cast("int"))
            .alias("approved"),
        )


# Which activity a per-activity call is about: endpoint -> (kind, parameter holding the instance).
ACTIVITY_CALLS = {
    "mod_quiz_get_user_attempts": ("quiz", "quizid"),
    "mod_assign_get_submissions": ("assign", "assignmentids[0]"),
    "mod_assign_get_grades": ("assign", "assignmentids[0]"),
    "mod_h5pactivity_get_user_attempts": ("h5pactivity", "h5pactivityid"),
    "mod_h5pactivity_get_results": ("h5pactivity", "h5pactivityid"),
    "mod_forum_get_forum_discussions": ("forum", "forumid"),
    "mod_data_get_entries": ("data", "databaseid"),
}


def failed_activity_calls(tables: LandedTables) -> DataFrame:
    """Failed calls per activity: ``course_id, kind, instance, failed_calls``.

    Discussion-post calls name a discussion, which is mapped to its forum
    through the usable discussion listings.
    """
    classified = tables.calls.where(F.col("status") != "ok")
    direct = None
    for function, (kind, param) in ACTIVITY_CALLS.items():
        part = classified.where(F.col("function") == function).select(
            "course_id", F.lit(kind).alias("kind"), F.col("params")[param].try_cast("long").alias("instance")
        )
        direct = part if direct is None else direct.unionByName(part)
    discussions = tables.forum_discussions.withColumnRenamed("forumid", "instance")
    posts = (
        classified.where(F.col("function") == "mod_forum_get_discussion_posts")
        .select("course_id", F.col("params")["discussionid"].try_cast("long").alias("discussionid"))
        .join(discussions, ["course_id", "discussionid"], "inner")
        .select("course_id", F.lit("forum").alias("kind"), "instance")
    )
    return direct.unionByName(posts).groupBy("course_id", "kind", "instance").agg(F.count(F.lit(1)).alias("failed_calls"))
