"""The web-service calls that a full export of the selected activities needs, and their arguments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators import catalog
from coursepulse.plans.exports import CourseExport

# Calls made once per activity of a kind; the target is the activity's instance.
ACTIVITY_CALLS = {
    "h5pactivity": ("mod_h5pactivity_get_user_attempts", "mod_h5pactivity_get_results"),
    "forum": ("mod_forum_get_forum_discussions",),
    "data": ("mod_data_get_entries",),
}


def _calls(rows: DataFrame, functions: tuple[str, ...], target: str | Column, userid: str | None = None) -> DataFrame:
    user = F.lit(None).cast("long") if userid is None else F.col(userid)
    named = F.explode(F.array(*map(F.lit, functions))).alias("function")
    return rows.select("course_id", named, (F.col(target) if isinstance(target, str) else target).alias("target"), user.alias("userid"))


def course_fetch_requests(export: CourseExport) -> DataFrame:
    """``course_id, function, target, userid``: each call once, for all five kinds.

    Course-level calls have the course as target, attempt calls a quiz and a user (a
    raw id: keep inside the job), calls for posts a discussion, all others an activity.
    """
    tables, chosen, activities = export.tables, export.selection, export.activities
    settings = tables.activity_settings
    listed = catalog.resolve_listing_instances(activities, settings)
    named = lambda kind: chosen.where(F.col("kind") == kind)
    active = lambda kind: activities.where(F.col("kind") == kind)
    graded = catalog.listing_of(settings, "assign").select("course_id").distinct()
    forums = listed.where(F.col("kind") == "forum").select("course_id", F.col("instance").alias("forumid"))
    # One call per quiz and user, by far the most: each quiz counts once, so they need no comparison with each other.
    attempts = catalog.quiz_attempt_requests(activities.dropDuplicates(["course_id", "kind", "instance"]), tables.roster())
    calls = [
        _calls(tables.selections, ("core_course_get_contents",), "course_id"),
        _calls(named("quiz"), ("core_enrol_get_enrolled_users", "mod_quiz_get_quizzes_by_courses"), "course_id"),
        _calls(named("assign"), ("mod_assign_get_assignments",), "course_id"),
        _calls(named("assign").join(graded, "course_id", "left_semi"), ("mod_assign_get_grades",), "course_id"),
        _calls(named("forum"), ("mod_forum_get_forums_by_courses",), "course_id"),
        _calls(active("h5pactivity"), ("mod_h5pactivity_get_h5pactivities_by_courses",), "course_id"),
        _calls(active("data"), ("mod_data_get_databases_by_courses",), "course_id"),
        _calls(active("assign"), ("mod_assign_get_submissions",), "instance"),
        *[_calls(listed.where(F.col("kind") == kind), functions, "instance") for kind, functions in ACTIVITY_CALLS.items()],
        _calls(
            tables.forum_discussions.where("discussionid IS NOT NULL").join(forums, ["course_id", "forumid"], "left_semi"),
            ("mod_forum_get_discussion_posts",),
            "discussionid",
        ),
    ]
    return reduce(DataFrame.unionByName, calls).distinct().unionByName(_calls(attempts, ("mod_quiz_get_user_attempts",), "quizid", "userid"))


# The argument that holds a call's target; listings of whole courses take ``courseids[0]``.
TARGET_ARGUMENTS = {
    "core_course_get_contents": "courseid",
    "core_enrol_get_enrolled_users": "courseid",
    "mod_quiz_get_user_attempts": "quizid",
    "mod_assign_get_submissions": "assignmentids[0]",
    "mod_h5pactivity_get_user_attempts": "h5pactivityid",
    "mod_h5pactivity_get_results": "h5pactivityid",
    "mod_forum_get_forum_discussions": "forumid",
    "mod_forum_get_discussion_posts": "discussionid",
    "mod_data_get_entries": "databaseid",
}
GRADES = "mod_assign_get_grades"


def listed_assignments(activity_settings: DataFrame) -> DataFrame:
    """``course_id, assignments``: each course's assignments in the order in which they were first listed."""
    listed = activity_settings.where("kind = 'assign' AND instance IS NOT NULL AND instance != 0")
    first = listed.groupBy("course_id", "instance").agg(F.min("seq").alias("seq"))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "instance")))
    return first.groupBy("course_id").agg(F.transform(ordered, lambda a: a["instance"]).alias("assignments"))


def with_arguments(calls: DataFrame, activity_settings: DataFrame) -> DataFrame:
    """``course_id, function, arguments``: ``course_fetch_requests`` with each call's named arguments in order."""
    names = F.create_map(*[F.lit(x) for pair in TARGET_ARGUMENTS.items() for x in pair])
    argument = lambda name, value: F.struct(name.alias("name"), value.cast("string").alias("value"))
    target = argument(F.coalesce(names[F.col("function")], F.lit("courseids[0]")), F.col("target"))
    attempts = F.array(target, argument(F.lit("userid"), F.col("userid")), argument(F.lit("status"), F.lit("all")))
    grades = F.transform("assignments", lambda a, i: argument(F.concat(F.lit("assignmentids["), i.cast("string"), F.lit("]")), a))
    plain = calls.where(F.col("function") != GRADES)
    plain = plain.select("course_id", "function", F.when(F.col("userid").isNotNull(), attempts).otherwise(F.array(target)).alias("arguments"))
    graded = calls.where(F.col("function") == GRADES).join(listed_assignments(activity_settings), "course_id")
    return plain.unionByName(graded.select("course_id", "function", grades.alias("arguments")))


def open_calls(export: CourseExport, usable: DataFrame) -> DataFrame:
    """``course_id, function, arguments``: needed calls that no call of ``usable`` (``course_id, function, params``) has answered.

    A call answers another if it has all its arguments, whatever else it has; the place
    of an assignment in its list does not matter.
    """
    settings = export.tables.activity_settings
    needed = with_arguments(course_fetch_requests(export), settings)
    ids = F.map_values(F.map_filter("params", lambda k, _: k.startswith("assignmentids[")))
    of_assignments = F.col("function").startswith("mod_assign_get_") & (F.col("function") != "mod_assign_get_assignments")

    # Every other call is known by the values of its few arguments.
    named = F.coalesce(F.create_map(*[F.lit(x) for pair in TARGET_ARGUMENTS.items() for x in pair])[F.col("function")], F.lit("courseids[0]"))
    of_user = F.when(F.col("function") == "mod_quiz_get_user_attempts", F.concat_ws(" ", F.col("params")["userid"], F.col("params")["status"])).otherwise("")
    single = usable.where(~of_assignments).select("course_id", "function", F.col("params")[named].alias("of"), of_user.alias("user"))
    several = usable.where(of_assignments & (F.col("function") != GRADES)).select("course_id", "function", F.explode(ids).alias("of"), F.lit("").alias("user"))
    rest = F.array_join(F.transform(F.slice("arguments", 2, 2), lambda a: a["value"]), " ")
    asked = needed.where(F.col("function") != GRADES).withColumn("of", F.col("arguments")[0]["value"]).withColumn("user", rest)
    missing = asked.join(single.unionByName(several), ["course_id", "function", "of", "user"], "left_anti").select(needed.columns)

    grades = usable.where(F.col("function") == GRADES).select(F.col("course_id").alias("course"), ids.alias("ids"))
    covered = F.size(F.array_except(F.transform("arguments", lambda a: a["value"]), "ids")) == 0
    ungraded = needed.where(F.col("function") == GRADES).join(grades, (F.col("course_id") == F.col("course")) & covered, "left_anti")
    return missing.unionByName(ungraded)


def argument_text(arguments: Column) -> Column:
    """``name=value`` pairs joined by ``&``, as they are."""
    return F.array_join(F.transform(arguments, lambda a: F.concat(a["name"], F.lit("="), a["value"])), "&")


def as_requests(calls: DataFrame) -> DataFrame:
    """Calls with ``arguments`` as requests; equal calls get equal numbers, so a stopped fetch knows them again."""
    return calls.select("course_id", "function", F.map_from_entries("arguments").alias("params"), F.xxhash64(argument_text(F.col("arguments"))).alias("seq"))
