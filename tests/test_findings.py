"""Sentences of the findings, for every label, on hand-made summaries."""

from __future__ import annotations

from coursepulse.plans import findings


def told(frame):
    return {(r.cmid, r.finding): (r.label, r.sentence) for r in frame.collect()}


def has(sentence, *parts):
    return all(p in sentence for p in parts)


def test_quiz_findings(spark):
    columns = "course_id long, cmid long, scored long, passed long, pass_rate_pct double, mean_short double, median_short double, r double, score_label string, pass_label string, time_label string"
    rows = [
        (1, 1, 10, 8, 80.0, 71.5, 70.0, 0.451, "performing_well", "healthy", "positive"),
        (1, 2, 10, 6, 60.0, 55.0, 54.0, -0.5, "marginal", "needs_practice", "negative"),
        (1, 3, 10, 2, 20.0, 30.0, 31.0, 0.0, "needs_review", "needs_practice", "unrelated"),
        (1, 4, 3, 3, 100.0, 90.0, 90.0, None, "performing_well", "healthy", "unrelated"),
        (1, 5, 0, 0, None, None, None, None, None, None, None),
    ]
    got = told(findings.quiz_findings(spark.createDataFrame(rows, columns)))
    assert len(got) == 12 and not any(cmid == 5 for cmid, _ in got)
    assert has(got[1, "score"][1], "80.0", "71.5", "70.0") and has(got[2, "score"][1], "60.0", "55.0") and has(got[3, "score"][1], "20.0", "30.0")
    assert has(got[1, "pass"][1], "8 ", "2 ") and got[1, "pass"][0] == "healthy" and has(got[3, "pass"][1], "2 ", "8 ")
    assert has(got[1, "time"][1], "+0.45", "higher") and has(got[2, "time"][1], "-0.50", "lower") and "+0.00" in got[3, "time"][1]
    assert not any(c.isdigit() for c in got[4, "time"][1])


def test_other_findings(spark):
    assign = spark.createDataFrame(
        [(1, 1, 72.0, 71.0, 90.0, 1, "strong", "clustered", "mostly_ontime"), (1, 2, 60.0, 40.0, 50.0, 5, "moderate", "right_skewed", "low_ontime"), (1, 3, None, None, None, 0, None, None, None)],
        "course_id long, cmid long, mean_grade double, median_grade double, ontime_pct double, n_late long, band_label string, skew_label string, timing_label string",
    )
    got = told(findings.assignment_findings(assign))
    assert len(got) == 4
    assert has(got[1, "grade"][1], "72.0", "71.0", "strong") and has(got[2, "grade"][1], "60.0", "40.0")
    assert has(got[1, "timing"][1], "90.0", "1 ") and has(got[2, "timing"][1], "50.0", "5 ")
    h5p = spark.createDataFrame([(1, 1, 49.9, "too_difficult"), (1, 2, 75.0, "engaged")], "course_id long, cmid long, pass_rate_pct double, label string")
    got = told(findings.h5p_findings(h5p))
    assert "49.9" in got[1, "pass"][1] and "75.0" in got[2, "pass"][1]
    forum = spark.createDataFrame([(1, 1, 2, 9, 11, "minimal"), (1, 2, 7, 3, 10, "discussion")], "course_id long, cmid long, active_users long, single_post_users long, total_users long, label string")
    got = told(findings.forum_findings(forum))
    assert has(got[1, "engagement"][1], "2 ", "11 ") and has(got[2, "engagement"][1], "7 ", "3 ")
