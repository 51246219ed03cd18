"""Sketch-based aggregates against brute-force exact answers."""

from __future__ import annotations

import math
import os

from test_plans import physical_plan

from coursepulse import jobs
from coursepulse.plans.reports import approx_unique_students


def test_approx_unique_students_error_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {(r.kind, r.course_id, r.cmid): (r.rows, r.students) for r in jobs.activity_participation(spark, tables).collect()}
    approx = {(r.kind, r.course_id, r.cmid): (r.rows, r.students_est) for r in jobs.approx_unique_students(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for key, (rows, students) in exact.items():
        a_rows, est = approx[key]
        assert a_rows == rows and est >= 0
        if students == 0:
            assert est == 0
        if abs(est - students) <= 0.05 * students:
            within += 1
    assert within >= 0.95 * len(exact)


def test_small_activities_have_small_sketches(spark):
    """Counting a few students in each of many activities needs no full-sized sketch for each."""
    stacked = spark.range(0, 6000, 1, 2).selectExpr("'quiz' AS kind", "1L AS course_id", "id % 3000 AS cmid", "concat('u_', id) AS anon_user")
    counted = approx_unique_students(stacked)
    assert counted.where("rows = 2 AND students_est = 2").count() == 3000
    assert "approx_count_distinct" not in physical_plan(spark, counted)


def test_approx_quartiles_rank_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    facts = jobs.course_export(spark, tables).quiz_attempts().where("score_pct IS NOT NULL")
    values = {}
    for r in facts.select("course_id", "cmid", "score_pct").collect():
        values.setdefault((r.course_id, r.cmid), []).append(r.score_pct)
    for r in jobs.approx_score_quantiles(spark, tables).collect():
        v = sorted(values[(r.course_id, r.cmid)])
        n = len(v)
        assert r.scored == n and r.q25 <= r.q50 <= r.q75
        slack = max(1, 0.01 * n)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
