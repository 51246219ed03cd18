"""Which activities to export: selection lists, the module dimension and listings.

Everything here is small per course, but the number of courses grows without
bound, so all steps are joins and aggregates keyed by ``course_id`` rather than
driver-side dictionaries.  Spark broadcasts a side only when its estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks the
real size at run time; larger sides fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions import strip_text
from coursepulse.operators.lookup import keep_last
from coursepulse.sources.tables import KINDS

LISTING_COLUMNS = (
    "name",
    "sumgrades",
    "grade",
    "timeopen",
    "timeclose",
    "timelimit",
    "attempts",
    "allowsubmissionsfromdate",
    "duedate",
    "cutoffdate",
)


def parse_selection(selections: DataFrame) -> DataFrame:
    """One row per distinct ``(course_id, kind, cmid)`` named in the selection lists.

    Tokens are split on commas and trimmed; only all-digit tokens count
    (``007`` is 7, while ``-3``, ``4.0``, ``12a`` and blanks are dropped).
    """
    long_form = selections.unpivot(["course_id"], list(KINDS), "kind", "cmid_list")
    token = strip_text(F.col("token"))
    return (
        long_form.select("course_id", "kind", F.explode(F.split("cmid_list", ",")).alias("token"))
        .where(token.rlike("^[0-9]+$"))
        .select("course_id", "kind", token.try_cast("long").alias("cmid"))
        .where(F.col("cmid").isNotNull())
        .distinct()
    )


def module_entries(course_modules: DataFrame) -> DataFrame:
    """The module dimension: the last entry (by ``seq``) per course and cmid."""
    usable = course_modules.where(F.col("cmid").isNotNull() & (F.col("cmid") != 0))
    return keep_last(usable, ["course_id", "cmid"], ["seq"], ["modname", "instance", "name"])


def select_activities(selection: DataFrame, modules: DataFrame) -> DataFrame:
    """Selected cmids whose module entry exists in that course with the matching kind."""
    return (
        selection.join(modules, ["course_id", "cmid"], "inner")
        .where(F.col("modname") == F.col("kind"))
        .select("course_id", "kind", "cmid", "instance", "name")
    )


def latest_settings(activity_settings: DataFrame) -> DataFrame:
    """One current listing record per course, kind and instance (the last by ``seq``)."""
    usable = activity_settings.where(F.col("instance").isNotNull() & (F.col("instance") != 0))
    return keep_last(usable, ["course_id", "kind", "instance"], ["seq"], list(LISTING_COLUMNS))


def listing_of(activity_settings: DataFrame, kind: str) -> DataFrame:
    """Current listing records of one kind, keyed by ``(course_id, instance)``."""
    return latest_settings(activity_settings.where(F.col("kind") == kind)).drop("kind")


def resolve_listing_instances(activities: DataFrame, activity_settings: DataFrame) -> DataFrame:
    """Selected H5P, forum and database activities matched to their listing record.

    Activities without a listing in their course give no row.  ``listing_name``
    is the listing's (possibly NULL) name, ``module_name`` the module's.
    """
    wanted = activities.where(F.col("kind").isin("h5pactivity", "forum", "data"))
    listing = latest_settings(activity_settings.where(F.col("kind").isin("h5pactivity", "forum", "data")))
    return wanted.join(
        listing.select("course_id", "kind", "instance", F.col("name").alias("listing_name")),
        ["course_id", "kind", "instance"],
        "inner",
    ).select("course_id", "kind", "cmid", "instance", "listing_name", F.col("name").alias("module_name"))


def quiz_attempt_requests(activities: DataFrame, roster: DataFrame) -> DataFrame:
    """One attempt request per selected quiz and enrolled user of the same course.

    The output holds raw user ids: it feeds the fetch step and must not leave
    the job.
    """
    quizzes = activities.where(F.col("kind") == "quiz").select("course_id", "cmid", F.col("instance").alias("quizid"))
    return quizzes.join(roster, "course_id", "inner").select(
        "course_id",
        "cmid",
        "quizid",
        "userid",
        F.lit("mod_quiz_get_user_attempts").alias("function"),
        F.lit("all").alias("status"),
    )
