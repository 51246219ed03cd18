"""CSV hand-off round trip, per-activity files, and the activity-replacing fact store."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os
import pathlib
import re
import tempfile

from compare import diff
from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.sources.store import FactStore, export_resumable

QUIZ_COLS = "course_id long, cmid long, attemptid long, quiz_name string, anon_user string, raw_score double, score_pct double, duration_seconds long"


def test_store_replaces_only_given_activities(spark):
    schema = "course_id long, cmid long, attemptid long, state string"
    store = FactStore(spark, tempfile.mkdtemp(prefix="store-"), spark.createDataFrame([], schema).schema)
    first = spark.createDataFrame([(1, 10, 1, "inprogress"), (1, 10, 2, "finished"), (1, 11, 3, "finished"), (1, 12, 4, "x")], schema)
    store.write_activities(first, first.select("course_id", "cmid").distinct(), "first")
    second = spark.createDataFrame([(1, 10, 1, "finished")], schema)
    replaced = spark.createDataFrame([(1, 10), (1, 12)], "course_id long, cmid long")
    store.write_activities(second, replaced, "second")
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == [(1, 10, 1, "finished"), (1, 11, 3, "finished")]


def test_many_activities_share_few_folders(spark):
    facts = spark.range(900).selectExpr("id % 20 AS course_id", "id % 300 AS cmid", "id AS attemptid")
    store = FactStore(spark, tempfile.mkdtemp(prefix="store-many-"), facts.schema)
    store.write_activities(facts, facts.select("course_id", "cmid"), "first")
    folders = {file.parent for file in pathlib.Path(store.facts_path).rglob("*.parquet")}
    assert 1 < len(folders) <= 16
    places = spark.read.parquet(store.facts_path).groupBy("course_id", "cmid").agg(F.count_distinct("activities").alias("n"))
    assert places.where("n > 1").isEmpty()
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, facts.collect()))


class Stop(Exception):
    pass


def test_resumable_export_neither_loses_nor_doubles(spark):
    schema = "course_id long, cmid long, attemptid long"
    facts = spark.range(200).select(F.lit(1).cast("long").alias("course_id"), (F.col("id") % 9).alias("cmid"), F.col("id").alias("attemptid"))
    activities = facts.select("course_id", "cmid").distinct()
    store = FactStore(spark, tempfile.mkdtemp(prefix="resume-"), spark.createDataFrame([], schema).schema)

    def build(subset):
        return facts.join(subset, ["course_id", "cmid"], "left_semi")

    def stop(batch):
        if batch == 0:
            raise Stop()

    try:
        export_resumable(store, build, activities, "run", batches=3, after_batch=stop)
    except Stop:
        pass
    partial = store.read().count()
    assert 0 < partial < 200
    export_resumable(store, build, activities, "run", batches=3)
    got = sorted(r.attemptid for r in store.read().collect())
    assert got == list(range(200))


def test_failed_write_exposes_nothing_and_rerun_completes(spark):
    schema = "course_id long, cmid long, attemptid long"
    facts = spark.range(300).select(F.lit(1).cast("long").alias("course_id"), (F.col("id") % 6).alias("cmid"), F.col("id").alias("attemptid"))
    activities = facts.select("course_id", "cmid").distinct()
    store = FactStore(spark, tempfile.mkdtemp(prefix="store-fail-"), spark.createDataFrame([], schema).schema)
    store.write_activities(facts.where("cmid = 0"), activities.where("cmid = 0"), "run")
    # A task fails part-way through the second write (a made-up failure for the test).
    failing = facts.where("cmid > 0").withColumn(
        "attemptid", F.when(F.col("attemptid") == 299, F.raise_error(F.lit("disk lost"))).otherwise(F.col("attemptid"))
    )
    try:
        store.write_activities(failing, activities.where("cmid > 0"), "run")
    except Exception:
        pass
    assert sorted(r.attemptid for r in store.read().collect()) == list(range(0, 300, 6))
    export_resumable(store, lambda subset: facts.join(subset, ["course_id", "cmid"], "left_semi"), activities, "run", batches=2)
    assert sorted(r.attemptid for r in store.read().collect()) == list(range(300))


def new_store(spark, name, schema):
    return FactStore(spark, tempfile.mkdtemp(prefix=f"store-{name}-"), spark.createDataFrame([], schema).schema)


def test_refresh_writes_only_what_changed(spark):
    schema = "course_id long, cmid long, attemptid long, state string"
    store = new_store(spark, "refresh", schema)
    first = spark.createDataFrame([(1, 10, 1, "inprogress"), (1, 10, 2, None), (1, 11, 3, "x"), (1, 11, 3, "x"), (1, 12, 4, "x")], schema)
    store.write_activities(first, first.select("course_id", "cmid"), "first")
    now = spark.createDataFrame([(1, 10, 1, "finished"), (1, 10, 2, None), (1, 11, 3, "x"), (1, 11, 3, "x"), (1, 13, 5, "x")], schema)
    changes = {r.cmid: (r.rows_before, r.rows_after, r.added, r.removed) for r in store.refresh(now, "second").collect()}
    assert changes == {10: (2, 2, 1, 1), 11: (2, 2, 0, 0), 12: (1, 0, 0, 1), 13: (0, 1, 1, 0)}
    assert sorted(map(str, store.read().collect())) == sorted(map(str, now.collect()))
    assert {r.cmid: r.run_id for r in store.current().collect()} == {10: "second", 11: "first", 12: "second", 13: "second"}
    assert all(r.added == r.removed == 0 for r in store.refresh(now, "third").collect())
    assert store.manifest().where("run_id = 'third'").count() == 0


def test_refresh_sees_a_value_move_to_another_column(spark):
    schema = "course_id long, cmid long, raw_max double, scaled_max double"
    store = new_store(spark, "moved", schema)
    first = spark.createDataFrame([(1, 10, 5.0, None)], schema)
    store.write_activities(first, first.select("course_id", "cmid"), "first")
    now = spark.createDataFrame([(1, 10, None, 5.0)], schema)
    assert [(r.added, r.removed) for r in store.refresh(now, "second").collect()] == [(1, 1)]
    assert store.read().collect() == now.collect()


def test_refresh_of_some_activities_reads_no_others(spark):
    schema = "course_id long, cmid long, attemptid long"
    store = new_store(spark, "partial", schema)
    for cmid in (10, 11, 12):
        rows = spark.createDataFrame([(1, cmid, cmid), (1, cmid, 99)], schema)
        store.write_activities(rows, rows.select("course_id", "cmid"), f"run-{cmid}")
    touched = spark.createDataFrame([(1, 10), (1, 11)], "course_id long, cmid long")
    now = spark.createDataFrame([(1, 10, 10), (1, 11, 11), (1, 11, 99)], schema)
    untouched = store.current().where("cmid = 12").first().write_id
    for file in pathlib.Path(store.facts_path, f"write_id={untouched}").rglob("*.parquet"):
        file.write_bytes(b"made up for the test: reading this file fails")
    changes = {r.cmid: (r.rows_before, r.rows_after, r.added, r.removed) for r in store.refresh(now, "second", touched).collect()}
    assert changes == {10: (2, 1, 0, 1), 11: (2, 2, 0, 0), 12: (2, 2, 0, 0)}
    assert {r.cmid: r.run_id for r in store.current().collect()} == {10: "second", 11: "run-11", 12: "run-12"}


def test_refresh_since_a_fetch_rebuilds_what_new_records_touch(spark, raw):
    """Quiz 2 gets a new attempt, and one attempt moves from quiz 3 to quiz 4; quizzes 1 and 5 get nothing."""
    raw.add("selections", course_id=3, quiz="1,2,3,4,5")
    raw.add("enrolments", course_id=3, userid=7, seq=1)
    for n in range(1, 6):
        raw.add("course_modules", course_id=3, section=1, seq=n, cmid=n, modname="quiz", instance=10 + n, name="Q")
    attempt = lambda quiz, number, day: raw.add(
        "quiz_attempt_log", course_id=3, quizid=quiz, userid=7, attemptid=number, state="finished", fetched_at=dt.datetime(2026, 1, day)
    )
    for quiz in (11, 12, 13, 14):
        attempt(quiz, quiz, 1)
    root = tempfile.mkdtemp(prefix="stores-since-")
    export = jobs.course_export(spark, raw.write())
    for kind in jobs.KINDS:
        jobs.store_facts(spark, export, kind, root)
    attempt(12, 20, 3)
    attempt(14, 13, 3)
    raw.folder = tempfile.mkdtemp(prefix="raw-later-")
    tables, since = raw.write(), dt.datetime(2026, 1, 2)
    export = jobs.course_export(spark, tables)
    touched = export.fetched_activities("quiz", since)
    assert sorted(r.cmid for r in touched.collect()) == [2, 3, 4]
    changes = jobs.refresh_course_export(spark, tables, root, since).collect()
    assert {r.cmid: (r.rows_before, r.rows_after, r.added, r.removed) for r in changes} == {1: (1, 1, 0, 0), 2: (1, 2, 1, 0), 3: (1, 0, 0, 1), 4: (1, 2, 1, 0)}
    store = jobs.fact_store(spark, "quiz", root)
    assert sorted(map(str, store.read().collect())) == sorted(map(str, export.facts("quiz").collect()))
    assert {r.cmid for r in store.current().where("run_id = 'refresh'").collect()} == {2, 3, 4}
    assert all(r.added == r.removed == 0 for r in jobs.refresh_course_export(spark, tables, root).collect())


def test_the_attempt_log_is_cut_only_for_few_quizzes(spark, raw):
    raw.add("selections", course_id=3, quiz="1,2,3,4,5")
    raw.add("enrolments", course_id=3, userid=7, seq=1)
    for n in range(1, 6):
        raw.add("course_modules", course_id=3, section=1, seq=n, cmid=n, modname="quiz", instance=10 + n, name="Q")
        raw.add("quiz_attempt_log", course_id=3, quizid=10 + n, userid=7, attemptid=n, state="finished", fetched_at=dt.datetime(2026, 1, 1))
    export = jobs.export_run(spark, raw.write())
    for wanted, cut in (([2], True), ([1, 2, 3], False)):
        narrowed = export.narrowed("quiz", export.selected("quiz").where(F.col("cmid").isin(wanted)).select("course_id", "cmid"))
        assert (narrowed.tables is not export.tables) == cut
        assert sorted(r.cmid for r in narrowed.facts("quiz").collect()) == wanted


def test_the_attempt_log_is_spread_over_more_tasks_as_it_grows(spark, raw, monkeypatch):
    for n in range(60):
        raw.add("quiz_attempt_log", course_id=3, quizid=1, userid=7, attemptid=n, state="finished", fetched_at=dt.datetime(2026, 1, 1))
    monkeypatch.setattr(jobs, "ATTEMPTS_PER_TASK", 2)
    current = jobs.export_run(spark, raw.write()).current_attempts()
    assert current.rdd.getNumPartitions() == 30
    assert current.count() == 60


def test_copy_leaves_erased_users_behind(spark):
    schema = "course_id long, cmid long, anon_user string"
    store, target = new_store(spark, "full", schema), new_store(spark, "clean", schema)
    rows = [(1, 10, "u_1"), (1, 10, "u_2"), (1, 10, None), (1, 11, "u_1"), (2, 12, "u_3")]
    facts = spark.createDataFrame(rows, schema)
    store.write_activities(facts, facts.select("course_id", "cmid"), "first")
    users = spark.createDataFrame([("u_1",), ("u_9",)], "anon_user string")
    report = {r.cmid: (r.removed, r.kept) for r in store.copy_without(users, target, "erasure").collect()}
    assert report == {10: (1, 2), 11: (1, 0), 12: (0, 1)}
    assert sorted(map(tuple, target.read().collect()), key=str) == sorted([r for r in rows if r[2] != "u_1"], key=str)


def test_exports_replace_activities_in_one_store(spark, data_root):
    from coursepulse import jobs

    tables = os.path.join(data_root, "odd")
    export, root = jobs.course_export(spark, tables), tempfile.mkdtemp(prefix="stores-")
    store = jobs.fact_store(spark, "data", root)
    other = export.facts("data").limit(1).withColumn("course_id", F.lit(-1).cast("long"))
    store.write_activities(other, other.select("course_id", "cmid"), "other")
    first = sorted(map(str, jobs.store_facts(spark, export, "data", root).collect()))
    assert sorted(map(str, jobs.store_facts(spark, export, "data", root).collect())) == first
    assert store.read().count() == len(first) + 1
    for kind in jobs.KINDS:
        assert export.facts(kind).dtypes == [(f.name, f.dataType.simpleString()) for f in jobs.fact_store(spark, kind, root).schema]


def test_fact_plans_stay_small_enough_for_the_jvm_to_compile(spark, raw, capsys):
    """The JVM interprets methods of more than 8000 bytes, many times slower."""
    export = jobs.course_export(spark, raw.write())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for kind in jobs.KINDS:
            export.facts(kind).explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000, (kind, sizes)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_run_computes_its_selected_activities_once(spark, raw):
    raw.add("selections", course_id=3, quiz="1")
    raw.add("course_modules", course_id=3, section=1, seq=1, cmid=1, modname="quiz", instance=11, name="Q")
    tables = raw.write()
    export = jobs.export_run(spark, tables)
    assert [r.cmid for r in export.selected("quiz").collect()] == [1]
    assert not any(file.startswith(f"file://{tables}") for file in export.selected("quiz").inputFiles())


def test_an_empty_store_starts_no_python_workers(spark):
    store = new_store(spark, "empty", "course_id long, cmid long, attemptid long")
    for table in (store.manifest(), store.read()):
        assert table.isEmpty() and "ExistingRDD" not in table._jdf.queryExecution().toString()
    assert store.read().dtypes == [("course_id", "bigint"), ("cmid", "bigint"), ("attemptid", "bigint")]


def test_only_folders_of_this_run_are_removed(spark):
    import pytest

    from coursepulse.session import new_run_dir, remove_run_dir

    path = new_run_dir(spark, "removable")
    spark.range(3).write.parquet(path)
    remove_run_dir(spark, path)
    assert not os.path.exists(path)
    with pytest.raises(ValueError):
        remove_run_dir(spark, tempfile.mkdtemp(prefix="kept-"))


def test_summary_files_by_course_and_forum(spark, raw, tmp_path):
    raw.add("selections", course_id=3, forum="9,10")
    for cmid, instance in ((9, 1), (10, 2)):
        raw.add("course_modules", course_id=3, section=1, seq=cmid, cmid=cmid, modname="forum", instance=instance, name="F")
        raw.add("activity_settings", course_id=3, kind="forum", seq=cmid, instance=instance, name="F")
    for post, (forum, user) in enumerate([(1, 7), (1, 7), (1, 8), (2, 7)]):
        raw.add("forum_post_log", course_id=3, forumid=forum, discussionid=forum, postid=post, parent=0, userid=user, timecreated=5, subject="s", fetched_at=dt.datetime(2026, 1, 1))
    shared = spark.conf.get("coursepulse.output.dir")
    spark.conf.set("coursepulse.output.dir", str(tmp_path))
    lines = jobs.write_summary_csv(spark, raw.write()).collect()
    spark.conf.set("coursepulse.output.dir", shared)
    names = {7: "u_" + hashlib.sha256(b"test-salt7").hexdigest()[:12], 8: "u_" + hashlib.sha256(b"test-salt8").hexdigest()[:12]}
    both = sorted(names.values())
    assert sorted(map(tuple, lines)) == [(3, "forum_10_summary", 1, names[7], 10), (3, "forum_9_summary", 1, both[0], 9), (3, "forum_9_summary", 2, both[1], 9)]
    written = {f.name: f.read_bytes().decode("utf-8-sig").split() for f in pathlib.Path(tmp_path).rglob("3/*.csv")}
    posts = {names[7]: 2, names[8]: 1}
    assert written == {"forum_9_summary.csv": ["anon_user,posts", *[f"{u},{posts[u]}" for u in both]], "forum_10_summary.csv": ["anon_user,posts", f"{names[7]},1"]}
