"""Per-activity summaries and findings over the fact tables.

Each summary is a single ``groupBy(course_id, cmid).agg(...)``: counts and sums
aggregate partially on every partition before the shuffle; the exact median
keeps one value->count map per activity (bounded by the distinct values, not
the rows); distinct students are counted apart and joined by activity.  Findings are ``when``
chains over the *rounded* numbers, as the reports show them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions import exact_mean, non_empty, round_exact, round_half_even, to_number

KEY = ["course_id", "cmid"]
PASS_MARK = 50.0


def activity_name(col: str, default: str) -> Column:
    """The activity's first non-empty name, else a kind-specific default."""
    return F.coalesce(F.min(non_empty(F.col(col))), F.lit(default))


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded to ``places``; NULL when ``whole`` is 0."""
    return round_exact(F.try_divide(F.lit(100.0) * part.cast("double"), F.nullif(whole, F.lit(0)).cast("double")), places)


def with_students(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """``summary`` plus ``unique_students`` of each activity.

    Counted apart from the summary: together, Spark would keep the median's map of
    values for every student of every activity.
    """
    students = facts.where(F.col("anon_user").isNotNull()).select(*KEY, "anon_user").distinct().groupBy(*KEY).agg(F.count("*").alias("n"))
    return summary.join(students, KEY, "left").withColumn("unique_students", F.coalesce("n", F.lit(0))).drop("n")


def quiz_summary(attempts: DataFrame) -> DataFrame:
    """Attempts, students, score mean/median, pass rate, mean minutes and three finding labels."""
    score, minutes = F.col("score_pct"), F.col("duration_minutes")
    both = score.isNotNull() & minutes.isNotNull()
    agg = attempts.groupBy(*KEY).agg(
        activity_name("quiz_name", "Unknown Quiz").alias("quiz_name"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(score).alias("scored"),
        F.count_if(score >= PASS_MARK).alias("passed"),
        exact_mean(score, 3).alias("mean_raw"),
        F.median(score).alias("median_raw"),
        exact_mean(minutes, 3).alias("minutes_raw"),
        F.count_if(both).alias("pairs"),
        F.try_divide(F.regr_sxy(score, minutes), F.sqrt(F.regr_sxx(score, minutes) * F.regr_syy(score, minutes))).alias("r_raw"),
    )
    agg = with_students(agg, attempts)
    rate = F.col("pass_rate_pct")
    m = round_half_even(F.col("mean_raw"), 1)
    r = round_exact(F.col("r_raw"), 2)
    scored = F.col("scored") > 0
    return agg.select(
        *KEY,
        "quiz_name",
        "attempts",
        "unique_students",
        round_half_even(F.col("mean_raw"), 2).alias("mean_score_pct"),
        round_half_even(F.col("median_raw"), 2).alias("median_score_pct"),
        percent(F.col("passed"), F.col("scored")).alias("pass_rate_pct"),
        round_half_even(F.col("minutes_raw"), 2).alias("mean_duration_min"),
        m.alias("m"),
        round_half_even(F.col("median_raw"), 1).alias("median_short"),
        r.alias("r"),
        "pairs",
        "scored",
        "passed",
    ).select(
        *KEY,
        "quiz_name",
        "attempts",
        "unique_students",
        "mean_score_pct",
        "median_score_pct",
        "pass_rate_pct",
        "mean_duration_min",
        F.when(~scored, F.lit(None))
        .when((F.col("m") < 60) & (rate >= 50), "marginal")
        .when(rate < 50, "needs_review")
        .otherwise("performing_well")
        .alias("score_label"),
        F.when(~scored, F.lit(None)).when(rate < 70, "needs_practice").otherwise("healthy").alias("pass_label"),
        F.when(F.col("pairs") < 3, F.lit(None))
        .when(F.col("r") > 0.3, "positive")
        .when(F.col("r") < -0.3, "negative")
        .otherwise("unrelated")
        .alias("time_label"),
        "scored",
        "passed",
        F.col("m").alias("mean_short"),
        "median_short",
        "r",
    )


QUIZ_SUMMARY_COLUMNS = (
    "course_id", "cmid", "quiz_name", "attempts", "unique_students", "mean_score_pct", "median_score_pct",
    "pass_rate_pct", "mean_duration_min", "score_label", "pass_label", "time_label",
)


def graded_value(grade: Column) -> Column:
    """A grade read as a number, kept only when it is a real grade (>= 0; -1 is "ungraded")."""
    g = to_number(grade)
    return F.when(g >= 0, g)


def graded_decimal(grade: Column) -> Column:
    """The same grade as an exact decimal, for order-independent sums."""
    return F.when(to_number(grade) >= 0, grade.try_cast("decimal(30,8)"))


def assignment_summary(submissions: DataFrame) -> DataFrame:
    """Submissions, students, grade mean/median, deadline counts and finding labels."""
    graded = graded_value(F.col("grade"))
    graded_dec = graded_decimal(F.col("grade"))
    submitted, due = F.col("submitted_unix"), F.col("duedate")
    valid = submitted.isNotNull() & due.isNotNull() & (due > 0)
    agg = submissions.groupBy(*KEY).agg(
        activity_name("assign_name", "Unknown Assignment").alias("assign_name"),
        F.count(F.lit(1)).alias("submissions"),
        F.try_divide(F.sum(graded_dec).cast("double"), F.count(graded_dec).cast("double")).alias("mean_raw"),
        F.median(graded).alias("median_raw"),
        F.count(graded).alias("graded"),
        F.count_if(valid & (submitted <= due)).alias("n_ontime"),
        F.count_if(valid & (submitted > due)).alias("n_late"),
    )
    agg = with_students(agg, submissions)
    mean_grade, median_grade = F.col("mean_grade"), F.col("median_grade")
    has_grades = F.col("graded") > 0
    return agg.select(
        *KEY,
        "assign_name",
        "submissions",
        "unique_students",
        round_half_even(F.col("mean_raw"), 1).alias("mean_grade"),
        round_half_even(F.col("median_raw"), 1).alias("median_grade"),
        percent(F.col("n_ontime"), F.col("n_ontime") + F.col("n_late")).alias("ontime_pct"),
        "n_ontime",
        "n_late",
        "graded",
    ).select(
        *KEY,
        "assign_name",
        "submissions",
        "unique_students",
        "mean_grade",
        "median_grade",
        "ontime_pct",
        "n_ontime",
        "n_late",
        F.when(~has_grades, F.lit(None))
        .when(mean_grade >= 70, "strong")
        .when(mean_grade >= 50, "moderate")
        .otherwise("struggling")
        .alias("band_label"),
        F.when(~has_grades, F.lit(None))
        .when(median_grade < mean_grade - 10, "right_skewed")
        .otherwise("clustered")
        .alias("skew_label"),
        F.when(F.col("ontime_pct").isNull(), F.lit(None))
        .when(F.col("ontime_pct") < 60, "low_ontime")
        .otherwise("mostly_ontime")
        .alias("timing_label"),
    )


def h5p_summary(attempts: DataFrame) -> DataFrame:
    """Pass/fail counts, pass rate and difficulty label of every exercise with a score."""
    score = F.col("score_pct")
    agg = attempts.groupBy(*KEY).agg(
        activity_name("h5p_name", "Unknown H5P").alias("h5p_name"),
        F.count_if(score >= PASS_MARK).alias("passed"),
        F.count_if(score < PASS_MARK).alias("failed"),
    )
    rate = percent(F.col("passed"), F.col("passed") + F.col("failed"))
    return agg.where((F.col("passed") + F.col("failed")) > 0).select(
        *KEY,
        "h5p_name",
        "passed",
        "failed",
        rate.alias("pass_rate_pct"),
        F.when(rate < 50, "too_difficult").otherwise("engaged").alias("label"),
    )


def forum_posts_per_user(posts: DataFrame) -> DataFrame:
    """Posts (non-NULL post ids) per pseudonymised user and forum; NULL users left out."""
    return (
        posts.where(F.col("anon_user").isNotNull())
        .groupBy(*KEY, "anon_user")
        .agg(F.count("postid").alias("posts"))
    )


def forum_summary(posts: DataFrame) -> DataFrame:
    """Users posting more than once versus once, active share and label, per forum."""
    per_user = posts.where(F.col("anon_user").isNotNull()).groupBy(*KEY, "anon_user").agg(F.count(F.lit(1)).alias("n"))
    users = per_user.groupBy(*KEY).agg(
        F.count_if(F.col("n") >= 2).alias("active_users"),
        F.count_if(F.col("n") == 1).alias("single_post_users"),
        F.count(F.lit(1)).alias("total_users"),
    )
    totals = posts.groupBy(*KEY).agg(F.min("forum_name").alias("forum_name"), F.count(F.lit(1)).alias("posts"))
    active = percent(F.col("active_users"), F.col("total_users"))
    return users.join(totals, KEY, "inner").select(
        *KEY,
        "forum_name",
        "posts",
        "active_users",
        "single_post_users",
        "total_users",
        active.alias("active_pct"),
        F.when(active < 40, "minimal").otherwise("discussion").alias("label"),
    )


def database_summary(entries: DataFrame) -> DataFrame:
    """Entry count per database activity, approved or not."""
    return entries.groupBy(*KEY).agg(
        activity_name("database_name", "Unknown Database").alias("database_name"),
        F.count(F.lit(1)).alias("entries"),
    )


def course_analysis(quiz: DataFrame, assign: DataFrame, h5p: DataFrame, forum: DataFrame, data: DataFrame) -> DataFrame:
    """One overview row per analysed activity of every kind, from the five summaries."""
    def shape(df: DataFrame, kind: str, name: str, rows: Column, headline: Column, label: Column) -> DataFrame:
        return df.select(
            "course_id",
            F.lit(kind).alias("kind"),
            "cmid",
            F.col(name).alias("name"),
            rows.cast("long").alias("rows"),
            headline.cast("double").alias("headline_pct"),
            label.cast("string").alias("label"),
        )

    return (
        shape(quiz, "quiz", "quiz_name", F.col("attempts"), F.col("pass_rate_pct"), F.col("score_label"))
        .unionByName(shape(assign, "assign", "assign_name", F.col("submissions"), F.col("ontime_pct"), F.col("timing_label")))
        .unionByName(shape(h5p, "h5pactivity", "h5p_name", F.col("passed") + F.col("failed"), F.col("pass_rate_pct"), F.col("label")))
        .unionByName(shape(forum, "forum", "forum_name", F.col("posts"), F.col("active_pct"), F.col("label")))
        .unionByName(shape(data, "data", "database_name", F.col("entries"), F.lit(None), F.lit(None)))
    )


def two_way_splits(
    quiz: DataFrame | None, h5p: DataFrame | None, assign: DataFrame | None, forum: DataFrame | None
) -> DataFrame:
    """The two-part shares behind the split bars, from the summaries' counts (any may be omitted)."""
    def split(df: DataFrame, name: str, first_label: str, first: Column, second_label: str, second: Column) -> DataFrame:
        total = (first + second).cast("double")
        return df.select(
            F.lit(name).alias("split"),
            "course_id",
            "cmid",
            F.lit(first_label).alias("first_label"),
            first.cast("long").alias("first_n"),
            (F.lit(100.0) * first / total).alias("first_pct"),
            F.lit(second_label).alias("second_label"),
            second.cast("long").alias("second_n"),
            (F.lit(100.0) * second / total).alias("second_pct"),
        ).where((first + second) > 0)

    parts = []
    if quiz is not None:
        parts.append(split(quiz, "quiz_pass", "pass", F.col("passed"), "fail", F.col("scored") - F.col("passed")))
    if h5p is not None:
        parts.append(split(h5p, "h5p_pass", "pass", F.col("passed"), "fail", F.col("failed")))
    if assign is not None:
        parts.append(split(assign, "assign_timing", "on_time", F.col("n_ontime"), "late", F.col("n_late")))
    if forum is not None:
        parts.append(split(forum, "forum_activity", "active", F.col("active_users"), "single", F.col("single_post_users")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
