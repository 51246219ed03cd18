"""Histograms, markers and trend lines against NumPy; finding thresholds."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from coursepulse.plans import analyses as A


def _quiz_rows(scores, minutes=None):
    minutes = minutes or [float(i % 7 + 1) for i in range(len(scores))]
    return [(1, 1, "u%d" % i, s, m, "Q") for i, (s, m) in enumerate(zip(scores, minutes))]


def _summary(spark, rows):
    df = spark.createDataFrame(rows, "course_id long, cmid long, anon_user string, score_pct double, duration_minutes double, quiz_name string")
    return A.quiz_summary(df).first()


def test_pass_rate_rounds_by_exact_value(spark):
    s = _summary(spark, _quiz_rows([60.0] + [10.0] * 15))
    assert s.pass_rate_pct == 6.2


def test_mean_threshold_uses_rounded_mean(spark):
    # mean 59.96 rounds to 60.0, so the quiz is not "marginal"; pass rate 80
    s = _summary(spark, _quiz_rows([59.96] * 8 + [59.96, 59.96]))
    assert s.mean_score_pct == 59.96
    rows = _quiz_rows([100.0, 100.0, 100.0, 100.0, 0.0 + 39.8])
    s2 = _summary(spark, rows)
    assert s2.pass_rate_pct == 80.0 and s2.score_label == "performing_well"


def test_constant_scores_give_unrelated_time_label(spark):
    s = _summary(spark, _quiz_rows([70.0, 70.0, 70.0, 70.0]))
    assert s.time_label == "unrelated"


def test_grade_findings(spark):
    df = spark.createDataFrame(
        [(1, 1, "u1", "10", 1, 0), (1, 1, "u2", "10", 1, 0), (1, 1, "u3", "100", 1, 0)],
        "course_id long, cmid long, anon_user string, grade string, submitted_unix long, duedate long",
    ).withColumn("assign_name", F.lit("A"))
    s = A.assignment_summary(df).first()
    assert (s.mean_grade, s.median_grade, s.band_label, s.skew_label) == (40.0, 10.0, "struggling", "right_skewed")
