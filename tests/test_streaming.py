"""Streaming jobs: out-of-order arrival, a stop, and a resume from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from raw_tables import schema

from coursepulse import jobs
from coursepulse.streaming import pipelines as P

T0 = dt.datetime(2026, 1, 1)


def _attempt(aid, state, day, sumgrades=None):
    return (1, 5, 7, aid, 1, state, 100, 0 if state != "finished" else 200, sumgrades, T0 + dt.timedelta(days=day))


def test_attempt_state_survives_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    s = schema("quiz_attempt_log")
    batches = [
        [_attempt(1, "finished", 5, 8.0), _attempt(2, "inprogress", 1)],
        [_attempt(1, "inprogress", 1), _attempt(2, "inprogress", 1)],  # older state arrives late; exact repeat
        [_attempt(2, "finished", 9, 4.0), _attempt(3, "abandoned", 2)],
    ]
    spark.createDataFrame(batches[0], s).coalesce(1).write.mode("append").parquet(landing)
    P.attempt_state_stream(spark, landing, s, table, ckpt, files_per_batch=1).awaitTermination()
    for b in batches[1:]:
        spark.createDataFrame(b, s).coalesce(1).write.mode("append").parquet(landing)
    P.attempt_state_stream(spark, landing, s, table, ckpt, files_per_batch=1).awaitTermination()
    got = {r.attemptid: r.state for r in P.current_attempts(spark, table, s).collect()}
    assert got == {1: "finished", 2: "finished", 3: "abandoned"}


def test_forum_daily_posts_count_repeats_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    s = schema("forum_post_log")
    day = 1704067200
    def post(pid, t, fetched):
        return (1, 2, 3, pid, 0, 4, None, t, "s", T0 + dt.timedelta(days=fetched))

    spark.createDataFrame([post(1, day, 0), post(2, day + 10, 0)], s).coalesce(1).write.mode("append").parquet(landing)
    P.forum_daily_posts_stream(spark, landing, s, table, ckpt).awaitTermination()
    spark.createDataFrame([post(1, day, 0), post(3, day + 20, 30), post(None, day, 1)], s).coalesce(1).write.mode("append").parquet(landing)
    P.forum_daily_posts_stream(spark, landing, s, table, ckpt).awaitTermination()
    got = [(str(r.day), r.posts) for r in P.current_forum_daily_posts(spark, table).collect()]
    assert got == [("2024-01-01", 3)]


def test_quiz_counts_follow_corrected_and_late_attempts(spark, raw):
    raw.add("selections", course_id=1, quiz="50")
    raw.add("course_modules", course_id=1, section=1, seq=1, cmid=50, modname="quiz", instance=5, name="Q")
    raw.add("activity_settings", course_id=1, kind="quiz", seq=0, instance=5, name="Q", sumgrades=10.0, grade=100.0)
    for user in (7, 8, 9):
        raw.add("enrolments", course_id=1, userid=user, seq=user)
    raw.add("quiz_attempt_log", course_id=1, quizid=5, userid=7, attemptid=0, attempt=1, state="x", timestart=1, timefinish=1, fetched_at=T0)
    export = jobs.course_export(spark, raw.write())
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    s = schema("quiz_attempt_log")

    def attempt(aid, user, day, score, minutes):
        return (1, 5, user, aid, 1, "finished", 60, 60 + 60 * minutes, score, T0 + dt.timedelta(days=day))

    def run(*rows):
        spark.createDataFrame(rows, s).coalesce(1).write.mode("append").parquet(landing)
        P.quiz_summary_stream(spark, export, landing, s, table, ckpt, files_per_batch=1).awaitTermination()
        return [tuple(r)[2:] for r in P.current_quiz_summary(spark, table).collect()]

    assert run(attempt(1, 7, 1, None, 1), attempt(2, 8, 1, 4.0, 2), attempt(2, 8, 1, 4.0, 2)) == [(2, 2, 40.0, 40.0, 0.0, 1.5)]
    # Attempt 1 is graded, attempt 2 turns out to be of student 7, and an older state of it comes late.
    assert run(attempt(1, 7, 3, 9.0, 1), attempt(2, 7, 3, 6.0, 4), attempt(2, 8, 2, 1.0, 9)) == [(2, 1, 75.0, 75.0, 100.0, 2.5)]
    assert run(attempt(2, 8, 2, 1.0, 9), attempt(3, 9, 1, 1.0, 1)) == [(3, 2, 53.33, 60.0, 66.7, 2.0)]
    last = os.path.join(table, "counts", "updates", "batch_id=2")
    assert spark.read.parquet(last).count() == 4
