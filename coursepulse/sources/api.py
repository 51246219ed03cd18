"""Landed web-service calls: validation, unwrapping and flattening into dimensions.

A landed call is one row ``(course_id, function, params, seq, body, error,
attempts, landed_at)``.  Bodies are parsed once per row into VARIANT records;
every later step reads typed fields from it
with ``try_variant_get``, so malformed or oddly typed values become NULL
instead of failing the job.  Array elements become rows with ``posexplode``,
keeping their position for "last occurrence wins" rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions import parse_integer_text
from coursepulse.operators.lookup import keep_last

# The array that holds each endpoint's records when the body is an object.
RECORD_KEYS = {
    "mod_quiz_get_quizzes_by_courses": "quizzes",
    "mod_quiz_get_user_attempts": "attempts",
    "mod_assign_get_assignments": "courses",
    "mod_assign_get_grades": "assignments",
    "mod_assign_get_submissions": "assignments",
    "mod_h5pactivity_get_h5pactivities_by_courses": "h5pactivities",
    "mod_h5pactivity_get_user_attempts": "attempts",
    "mod_h5pactivity_get_results": "results",
    "mod_forum_get_forum_discussions": "discussions",
    "mod_forum_get_discussion_posts": "posts",
    "mod_data_get_databases_by_courses": "databases",
    "mod_data_get_entries": "entries",
}

# Endpoints whose records are only read from the wrapping object, never from a bare array.
WRAPPED_ONLY = ("mod_h5pactivity_get_results", "mod_data_get_entries")

CALL_KEY = ["course_id", "function", "seq"]
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _as_array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def integral(value: Column) -> Column:
    """Integer value of a JSON field: an integral number or an integer-valued string, else NULL."""
    t = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    return (
        F.when(value.isNull(), F.lit(None).cast("long"))
        .when(t.isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(
            (t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & (as_double == F.floor(as_double)),
            as_double.try_cast("long"),
        )
        .when(t == "STRING", parse_integer_text(F.try_variant_get(value, "$", "string")))
    )


def truthy(value: Column) -> Column:
    """JSON truthiness: false for a missing field, null, false, 0, "" and empty containers."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.coalesce(F.try_variant_get(value, "$", "boolean"), F.lit(False)))
        .when(t == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), ~F.to_json(value).isin("{}", "[]"))
        .otherwise(F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(False)))
    )


def json_text(value: Column) -> Column:
    """A JSON scalar as text: strings unquoted, numbers as their JSON text, null as NULL."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def record_array(function: Column, body: Column) -> Column:
    """The array of records under the endpoint's key of an object body (NULL if none)."""
    branch = F.lit(None).cast("array<variant>")
    for name, key in RECORD_KEYS.items():
        branch = F.when(function == name, _as_array(body, f"$.{key}")).otherwise(branch)
    return branch


BODY_END = "end of body"


def parsed_body(body: Column) -> Column:
    """A list of two if the body is exactly one JSON value, which is then the first element.

    The parser stops after the first value.  The body is therefore read as an element of a
    list that ends with a mark: text after the value, a second value or a stray bracket
    leave no list of two with the mark at its end.  Bodies over 128 MiB count as invalid.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]')))


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per ``(course_id, function, seq)``: a call landed twice counts once."""
    return responses.dropDuplicates(CALL_KEY)


def classify_calls(responses: DataFrame) -> DataFrame:
    """Validate every distinct call: ``ok``, ``transport_error``, ``invalid_json`` or ``api_exception``.

    ``items`` holds the records of usable calls, parsed one by one, for later steps:
    a bare-array body is its own record array (except for endpoints read only from
    their wrapping object); an object body holds it under the endpoint's key.
    """
    v, fn = F.col("v"), F.col("function")
    bare, keyed = _as_array(v, "$"), record_array(fn, v)
    calls = with_status(distinct_calls(responses))
    items = F.when(F.col("status") == "ok", F.when(bare.isNull(), keyed).when(~fn.isin(*WRAPPED_ONLY), bare))
    records = F.when(F.col("status") == "ok", F.coalesce(F.size(bare), F.size(keyed), F.lit(0))).cast("long")
    return calls.select(*CALL_KEY, "params", "attempts", "landed_at", "status", "message", records.alias("records"), items.alias("items"))


def with_status(calls: DataFrame) -> DataFrame:
    """``calls`` with their parsed body ``v``, their ``status`` and the ``message`` of a failure."""
    # A repeated key is valid JSON; the last value counts.
    calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.col("parsed")
    whole = (F.size(_as_array(parsed, "$")) == 2) & (F.try_variant_get(parsed, "$[1]", "string") == BODY_END)
    calls = calls.withColumn("parsed", parsed_body(F.col("body"))).withColumn("v", F.when(whole, _field(parsed, "$[0]"))).drop("parsed")
    v = F.col("v")
    raised = F.schema_of_variant(v).startswith("OBJECT") & truthy(_field(v, "$.exception"))
    status = F.when(F.col("error").isNotNull(), "transport_error").when(v.isNull(), "invalid_json").when(raised, "api_exception").otherwise("ok")
    message = F.when(F.col("status") == "transport_error", F.col("error")).when(F.col("status") == "api_exception", json_text(_field(v, "$.message")))
    return calls.withColumn("status", status).withColumn("message", message)


def ingest_report(classified: DataFrame) -> DataFrame:
    return classified.select(*CALL_KEY, "status", "message", "records", "attempts")


def usable_calls(responses: DataFrame) -> DataFrame:
    return classify_calls(responses).where(F.col("status") == "ok")


def unwrap_records(calls: DataFrame) -> DataFrame:
    """One row per record of every usable call, with its 0-based position."""
    return calls.select(*CALL_KEY, "params", "landed_at", F.posexplode("items").alias("pos", "record"))


def unwrap_report(records: DataFrame) -> DataFrame:
    return records.select(*CALL_KEY, F.col("pos").cast("int").alias("pos"), integral(_field(F.col("record"), "$.id")).alias("record_id"))


def course_module_catalog(calls: DataFrame) -> DataFrame:
    """Module dimension from course-contents calls: the last occurrence of each id wins."""
    sections = unwrap_records(calls.where(F.col("function") == "core_course_get_contents"))
    modules = sections.select(
        "course_id",
        "seq",
        F.col("pos").alias("section_pos"),
        F.posexplode(_as_array(F.col("record"), "$.modules")).alias("module_pos", "m"),
    )
    m = F.col("m")
    flat = modules.select(
        "course_id",
        "seq",
        "section_pos",
        "module_pos",
        integral(_field(m, "$.id")).alias("cmid"),
        F.try_variant_get(m, "$.modname", "string").alias("modname"),
        integral(_field(m, "$.instance")).alias("instance"),
        F.try_variant_get(m, "$.name", "string").alias("name"),
    ).where(F.col("cmid").isNotNull() & (F.col("cmid") != 0))
    return keep_last(flat, ["course_id", "cmid"], ["seq", "section_pos", "module_pos"], ["modname", "instance", "name"])


def enrolled_roster(calls: DataFrame) -> DataFrame:
    """Distinct ``(course_id, userid)`` of enrolment calls.  Raw ids: keep inside the job."""
    users = unwrap_records(calls.where(F.col("function") == "core_enrol_get_enrolled_users"))
    return (
        users.select("course_id", integral(_field(F.col("record"), "$.id")).alias("userid"))
        .where(F.col("userid").isNotNull())
        .distinct()
    )


def latest_assignment_grades(calls: DataFrame) -> DataFrame:
    """One current grade text per course, assignment and user from grade calls."""
    assignments = unwrap_records(calls.where(F.col("function") == "mod_assign_get_grades"))
    grades = assignments.select(
        "course_id",
        "seq",
        F.col("pos").alias("assign_pos"),
        integral(_field(F.col("record"), "$.assignmentid")).alias("assignid"),
        F.posexplode(_as_array(F.col("record"), "$.grades")).alias("grade_pos", "g"),
    )
    flat = grades.select(
        "course_id",
        "assignid",
        "seq",
        "assign_pos",
        "grade_pos",
        integral(_field(F.col("g"), "$.userid")).alias("userid"),
        json_text(_field(F.col("g"), "$.grade")).alias("grade"),
    ).where(F.col("userid").isNotNull())
    return keep_last(flat, ["course_id", "assignid", "userid"], ["seq", "assign_pos", "grade_pos"], ["grade"])


def failed_calls(classified: DataFrame) -> DataFrame:
    """Calls that cannot be used, with their status and message, for the quarantine table."""
    return classified.where(F.col("status") != "ok").select(*CALL_KEY, "params", "status", "message", "attempts", "landed_at")


def landed_records(calls: DataFrame) -> DataFrame:
    """Usable records of every endpoint as JSON text, ready to land partitioned by endpoint."""
    return unwrap_records(calls).select(*CALL_KEY, "params", "pos", F.to_json(F.col("record")).alias("record"))
