"""Access to the raw LMS tables landed as Parquet, one file or folder per table.

Reading goes through ``spark.read.parquet`` so that Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The raw tables the jobs read.
RAW_TABLES = (
    "selections",
    "course_modules",
    "enrolments",
    "activity_settings",
    "quiz_attempt_log",
    "assign_submissions",
    "assign_grades",
    "h5p_attempt_log",
    "h5p_results",
    "forum_post_log",
    "data_entries",
    "api_responses",
)

# The five activity kinds, as module names in the course contents.
KINDS = ("quiz", "assign", "h5pactivity", "forum", "data")


def read_if_there(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path; any other trouble is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class CourseTables:
    """Lazily opened raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        """The table stored as ``<name>.parquet`` or, where there is none, as ``<name>``."""
        path = f"{self.tables_dir.rstrip('/')}/{name}"
        table = read_if_there(self.spark, path + ".parquet")
        return self.spark.read.parquet(path) if table is None else table

    @cached_property
    def selections(self) -> DataFrame:
        return self.read("selections")

    @cached_property
    def course_modules(self) -> DataFrame:
        return self.read("course_modules")

    @cached_property
    def enrolments(self) -> DataFrame:
        return self.read("enrolments")

    @cached_property
    def activity_settings(self) -> DataFrame:
        return self.read("activity_settings")

    @cached_property
    def quiz_attempt_log(self) -> DataFrame:
        return self.read("quiz_attempt_log")

    @cached_property
    def assign_submissions(self) -> DataFrame:
        return self.read("assign_submissions")

    @cached_property
    def assign_grades(self) -> DataFrame:
        return self.read("assign_grades")

    @cached_property
    def h5p_attempt_log(self) -> DataFrame:
        return self.read("h5p_attempt_log")

    @cached_property
    def h5p_results(self) -> DataFrame:
        return self.read("h5p_results")

    @cached_property
    def forum_post_log(self) -> DataFrame:
        return self.read("forum_post_log")

    @cached_property
    def forum_discussions(self) -> DataFrame:
        """Discussions of each forum, as far as posts show them."""
        return self.forum_post_log.select("course_id", "forumid", "discussionid").distinct()

    @cached_property
    def data_entries(self) -> DataFrame:
        return self.read("data_entries")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.read("api_responses")

    def roster(self) -> DataFrame:
        """Distinct enrolled ``(course_id, userid)`` pairs."""
        return self.enrolments.select("course_id", "userid").where(F.col("userid").isNotNull()).distinct()
