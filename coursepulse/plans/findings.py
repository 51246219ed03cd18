"""The findings of the analyses as sentences for teachers, with the numbers they rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ("course_id", "kind", "cmid", "finding", "label", "sentence")


def _say(text: str, *numbers: str | Column) -> Column:
    return F.format_string(text, *numbers)


def _findings(summary: DataFrame, kind: str, findings: dict[str, tuple[str, Column]]) -> DataFrame:
    """One row per finding of each activity whose label is set; ``findings``: name -> (label column, sentence)."""
    rows = [F.struct(F.lit(name).alias("finding"), F.col(label).alias("label"), said.alias("sentence")) for name, (label, said) in findings.items()]
    told = summary.select("course_id", F.lit(kind).alias("kind"), "cmid", F.explode(F.array(*rows)).alias("f"))
    return told.select("course_id", "kind", "cmid", "f.*").where("label IS NOT NULL").select(*COLUMNS)


def quiz_findings(summary: DataFrame) -> DataFrame:
    label = F.col("score_label")
    score = (
        F.when(label == "performing_well", _say("The class does well: %.1f%% of attempts pass, with a mean score of %.1f%% and a median of %.1f%%.", "pass_rate_pct", "mean_short", "median_short"))
        .when(label == "marginal", _say("Most attempts pass (%.1f%%), but only just: the mean score is %.1f%%.", "pass_rate_pct", "mean_short"))
        .otherwise(_say("Only %.1f%% of attempts pass and the mean score is %.1f%%, so the material needs another look.", "pass_rate_pct", "mean_short"))
    )
    failed = F.col("scored") - F.col("passed")
    passed = F.when(
        F.col("pass_label") == "healthy", _say("%d attempts passed and %d failed, a healthy balance.", "passed", failed)
    ).otherwise(_say("%d attempts passed and %d failed; more practice would help.", "passed", failed))
    direction = F.col("time_label")
    time = (
        F.when(F.col("r").isNull() | F.isnan("r"), F.lit("The time spent says nothing about the score."))
        .when(direction == "positive", _say("Students who take longer tend to score higher (r = %+.2f).", "r"))
        .when(direction == "negative", _say("Students who take longer tend to score lower (r = %+.2f).", "r"))
        .otherwise(_say("The time spent hardly relates to the score (r = %+.2f).", "r"))
    )
    return _findings(summary, "quiz", {"score": ("score_label", score), "pass": ("pass_label", passed), "time": ("time_label", time)})


def assignment_findings(summary: DataFrame) -> DataFrame:
    grade = F.when(
        F.col("skew_label") == "clustered",
        _say("Grades lie close around a mean of %.1f and a median of %.1f, a %s result.", "mean_grade", "median_grade", "band_label"),
    ).otherwise(_say("A few high grades lift the mean to %.1f, while the median is %.1f.", "mean_grade", "median_grade"))
    timing = F.when(
        F.col("timing_label") == "low_ontime", _say("Only %.1f%% of submissions were on time; %d came late.", "ontime_pct", "n_late")
    ).otherwise(_say("Most submissions were on time (%.1f%%); %d came late.", "ontime_pct", "n_late"))
    told = summary.withColumn("skew_label", F.when(F.col("mean_grade").isNotNull(), F.col("skew_label")))
    return _findings(told, "assign", {"grade": ("skew_label", grade), "timing": ("timing_label", timing)})


def h5p_findings(summary: DataFrame) -> DataFrame:
    said = F.when(
        F.col("label") == "too_difficult", _say("Only %.1f%% of attempts pass, so the exercise may be too hard.", "pass_rate_pct")
    ).otherwise(_say("Students keep up with the exercise: %.1f%% of attempts pass.", "pass_rate_pct"))
    return _findings(summary, "h5pactivity", {"pass": ("label", said)})


def forum_findings(summary: DataFrame) -> DataFrame:
    said = F.when(
        F.col("label") == "minimal", _say("Few students return to the forum: %d of %d posted more than once.", "active_users", "total_users")
    ).otherwise(_say("A discussion is going on: %d students posted more than once, %d a single time.", "active_users", "single_post_users"))
    return _findings(summary, "forum", {"engagement": ("label", said)})
