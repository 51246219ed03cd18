"""The two sample quizzes of the LMS exporter's documented run: their attempt rows (users and names
made up) must give the published summary numbers, and the trend, bins and labels derived from them."""

from __future__ import annotations

import pytest
from raw_tables import FETCHED

from coursepulse import jobs

# (cmid, user, raw score, maximum, seconds taken) of the sample attempts.
SAMPLE = [
    (2641, 1, 5.75, 9.0, 154), (2641, 2, 8.0, 9.0, 122), (2641, 3, 3.5, 9.0, 77), (2641, 4, 2.25, 9.0, 107), (2641, 4, 4.75, 9.0, 96),
    (2657, 1, 9.0, 15.0, 82), (2657, 2, 6.0, 15.0, 87), (2657, 3, 8.0, 15.0, 81), (2657, 3, 0.0, 15.0, 3600),
    (2657, 4, 6.0, 15.0, 70), (2657, 4, 15.0, 15.0, 99),
]


@pytest.fixture()
def sample(raw):
    instance = {2641: 1, 2657: 2}
    raw.add("selections", course_id=1, quiz="2641,2657")
    for seq, (cmid, inst) in enumerate(instance.items()):
        raw.add("course_modules", course_id=1, section=1, seq=seq, cmid=cmid, modname="quiz", instance=inst, name=f"Quiz {cmid}")
    for cmid, inst in instance.items():
        maximum = 9.0 if cmid == 2641 else 15.0
        raw.add("activity_settings", course_id=1, kind="quiz", seq=inst, instance=inst, name=f"Quiz {cmid}", sumgrades=maximum, grade=maximum)
    for u in (1, 2, 3, 4):
        raw.add("enrolments", course_id=1, userid=u, seq=u)
    for i, (cmid, user, score, _max, seconds) in enumerate(SAMPLE):
        raw.add("quiz_attempt_log", course_id=1, quizid=instance[cmid], userid=user, attemptid=100 + i, attempt=1, state="finished",
                timestart=1760083239, timefinish=1760083239 + seconds, sumgrades=score, fetched_at=FETCHED)
    return raw.write()


def test_row_values(spark, sample):
    facts = {(r.cmid, r.raw_score, r.duration_seconds): (r.score_pct, r.duration_minutes) for r in jobs.export_quiz_attempts(spark, sample).collect()}
    assert facts[(2641, 5.75, 154)] == (63.889, 2.567)
    assert facts[(2641, 4.75, 96)] == (52.778, 1.6)
    assert facts[(2657, 8.0, 81)] == (53.333, 1.35)
    assert facts[(2657, 0.0, 3600)] == (0.0, 60.0)


def test_summary_numbers_and_labels(spark, sample):
    s = {r.cmid: r for r in jobs.analyse_quizzes(spark, sample).collect()}
    a, b = s[2641], s[2657]
    assert (a.attempts, a.unique_students, a.mean_score_pct, a.median_score_pct, a.pass_rate_pct, a.mean_duration_min) == (
        5, 4, 53.89, 52.78, 60.0, 1.85)
    assert (b.attempts, b.unique_students, b.mean_score_pct, b.median_score_pct, b.pass_rate_pct, b.mean_duration_min) == (
        6, 4, 48.89, 46.67, 50.0, 11.16)
    assert (a.score_label, a.pass_label, a.time_label) == ("marginal", "needs_practice", "positive")
    assert (b.score_label, b.pass_label, b.time_label) == ("marginal", "needs_practice", "negative")


def test_trend_and_bins(spark, sample):
    trend = {r.cmid: r for r in jobs.time_score_trend(spark, sample).collect()}
    assert trend[2641].r == 0.51 and trend[2657].r == -0.73
    assert round(trend[2641].slope, 3) == 25.954 and round(trend[2641].intercept, 3) == 5.791
    assert round(trend[2657].slope, 3) == -0.996 and round(trend[2657].intercept, 3) == 60.010
    bins = {}
    for r in jobs.quiz_score_histogram(spark, sample).collect():
        bins.setdefault(r.cmid, {})[r.bin] = (r.n, r.bin_lo, r.bin_hi)
    assert [bins[2641][i][0] for i in range(10)] == [1, 0, 1, 0, 1, 0, 1, 0, 0, 1]
    assert [bins[2657][i][0] for i in range(10)] == [1, 0, 0, 0, 2, 1, 1, 0, 0, 1]
    assert bins[2641][0][1] == 25.0 and bins[2641][9][2] == 88.889
    assert bins[2657][0][1] == 0.0 and bins[2657][9][2] == 100.0


# (cmid, submitted, opens, due, grade) of the sample submissions; every row has status "new".
ASSIGN_SAMPLE = [
    (2652, 1759220277, 1755986400, 1756591200, None), (2659, 1759132985, 1754776800, 0, None),
    (2660, 1759220488, 1754776800, 0, None), (2664, 1760189285, 1755036000, 1755640800, None),
    (2665, 1759214169, 1755036000, 0, None), (2667, 1758005189, 1755036000, 1755640800, "-1.00000"),
    (2667, 1760347795, 1755036000, 1755640800, None), (2673, 1760347820, 1755986400, 1756591200, None),
]


def test_assignment_sample(spark, raw):
    cmids = sorted({row[0] for row in ASSIGN_SAMPLE})
    raw.add("selections", course_id=1, assign=",".join(str(c) for c in cmids))
    for seq, cmid in enumerate(cmids):
        raw.add("course_modules", course_id=1, section=1, seq=seq, cmid=cmid, modname="assign", instance=cmid, name=f"A{cmid}")
    for cmid in cmids:
        opens, due = next((o, d) for c, _s, o, d, _g in ASSIGN_SAMPLE if c == cmid)
        raw.add("activity_settings", course_id=1, kind="assign", seq=cmid, instance=cmid, name=f"A{cmid}",
                allowsubmissionsfromdate=opens, duedate=due, cutoffdate=0)
    for i, (cmid, submitted, _o, _d, grade) in enumerate(ASSIGN_SAMPLE):
        raw.add("assign_submissions", course_id=1, assignid=cmid, seq=i, submissionid=i + 1, userid=str(i + 1), status="new",
                timemodified=submitted, timecreated=submitted - 60, fetched_at=FETCHED)
        if grade is not None:
            raw.add("assign_grades", course_id=1, assignid=cmid, seq=i, userid=str(i + 1), grade=grade)
    folder = raw.write()
    hours = sorted(r.time_to_submit_hours for r in jobs.export_assignment_submissions(spark, folder).collect())
    assert hours == sorted([898.299, 1210.051, 1234.358, 1431.468, 1160.602, 824.775, 1475.499, 1211.506])
    s = {r.cmid: r for r in jobs.analyse_assignments(spark, folder).collect()}
    for cmid in (2652, 2664, 2673):
        assert (s[cmid].submissions, s[cmid].unique_students, s[cmid].ontime_pct, s[cmid].n_ontime, s[cmid].n_late) == (1, 1, 0.0, 0, 1)
    for cmid in (2659, 2660, 2665):
        assert (s[cmid].submissions, s[cmid].ontime_pct, s[cmid].n_ontime, s[cmid].n_late) == (1, None, 0, 0)
    assert (s[2667].submissions, s[2667].unique_students, s[2667].ontime_pct, s[2667].n_ontime, s[2667].n_late) == (2, 2, 0.0, 0, 2)
    assert all(r.mean_grade is None and r.median_grade is None for r in s.values())
