"""Structured Streaming jobs over landing folders of raw LMS records.

Common shape: ``readStream`` of a Parquet landing folder with the table's
schema -> a stateful operator keyed by the record's identity (no watermark:
late rows must still count, so state is kept for every key; use the RocksDB
state store provider on a cluster) -> ``foreachBatch`` sink that writes the
micro-batch's updates to ``<table>/updates/batch_id=<id>``.  Re-running a
batch after a failure overwrites exactly that folder, so the sink is
idempotent and a restart from the checkpoint neither loses nor doubles rows.

The current table is read merge-on-read: the latest update per key
(``current_*`` functions), which is the "upsert" without rewriting the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions import round_half_even, utc_day
from coursepulse.operators.lookup import keep_last
from coursepulse.plans.analyses import PASS_MARK, percent
from coursepulse.plans.exports import CourseExport
from coursepulse.sources import api
from coursepulse.sources.tables import read_if_there

ATTEMPT_COLUMNS = ["course_id", "quizid", "userid", "attemptid", "attempt", "state", "timestart", "timefinish", "sumgrades", "fetched_at"]
SUMMARY_COLUMNS = [
    "course_id", "cmid", "attempts", "unique_students", "mean_score_pct", "median_score_pct", "pass_rate_pct", "mean_duration_min",
]


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _write_updates(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table, "updates", f"batch_id={batch_id}"))


def _updates(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    path = os.path.join(table, "updates")
    stored = read_if_there(spark, path, full)
    return spark.createDataFrame([], full) if stored is None else stored


def _start(stream: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------------------- attempt state
def attempt_state_stream(
    spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest fetched state of every quiz attempt as fetches stream in."""
    latest = (
        _source(spark, landing, schema, files_per_batch)
        .groupBy("attemptid")
        .agg(F.max_by(F.struct(*[c for c in ATTEMPT_COLUMNS if c != "attemptid"]), F.col("fetched_at")).alias("s"))
        .select("attemptid", "s.*")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_updates(batch.select(*ATTEMPT_COLUMNS), table, batch_id)

    return _start(latest, sink, checkpoint, "update", available_now)


def current_attempts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The upserted current-state table: one row per attempt, its latest fetch."""
    cols = [c for c in ATTEMPT_COLUMNS if c != "attemptid"]
    return keep_last(_updates(spark, table, schema), ["attemptid"], ["fetched_at", "batch_id"], cols).select(
        *ATTEMPT_COLUMNS
    )


# --------------------------------------------------------------------------- quiz summary
COUNT_KEY = ["course_id", "cmid", "measure", "student", "value"]
COUNT_TYPES = "course_id long, cmid long, measure string, student string, value double, n long"


def signed_counts(facts: DataFrame) -> DataFrame:
    """What attempt facts with a signed ``change`` add to the counts of their quiz.

    Counted are attempts, and how often each student, score and duration occurs.
    """
    entry = lambda measure, student=F.lit(None), value=F.lit(None): F.struct(
        F.lit(measure).alias("measure"), student.cast("string").alias("student"), value.cast("double").alias("value")
    )
    entries = F.array(
        entry("attempts"),
        entry("students", student=F.col("anon_user")),
        entry("scores", value=F.col("score_pct")),
        entry("minutes", value=F.col("duration_minutes")),
    )
    rows = facts.select("course_id", "cmid", "change", F.explode(entries).alias("e")).select("course_id", "cmid", "e.*", "change")
    rows = rows.where("measure = 'attempts' OR student IS NOT NULL OR value IS NOT NULL")
    return rows.groupBy(*COUNT_KEY).agg(F.sum("change").alias("n")).where("n != 0")


def quiz_summary_stream(
    spark: SparkSession, export: CourseExport, landing: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep counts per quiz from which its exact summary is read, medians and students included.

    An attempt that arrives in a later state takes its earlier one out of the counts, so
    a batch writes no more rows than its attempts ask for, however many a quiz has.
    A batch that is run again sees only earlier batches and writes the same rows.
    """
    attempts_table, counts_table = os.path.join(table, "attempts"), os.path.join(table, "counts")
    cols = [c for c in ATTEMPT_COLUMNS if c != "attemptid"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = keep_last(batch, ["attemptid"], ["fetched_at"], cols)
        before = _updates(spark, attempts_table, schema).where(F.col("batch_id") < batch_id)
        before = keep_last(before.join(arrived.select("attemptid"), "attemptid", "left_semi"), ["attemptid"], ["fetched_at", "batch_id"], cols)
        known = before.select("attemptid", F.col("fetched_at").alias("known_at"))
        newer = arrived.join(known, "attemptid", "left").where("known_at IS NULL OR fetched_at > known_at")
        _write_updates(newer.select(*ATTEMPT_COLUMNS), attempts_table, batch_id)
        newer = spark.read.schema(schema).parquet(os.path.join(attempts_table, "updates", f"batch_id={batch_id}")).select(*ATTEMPT_COLUMNS)
        replaced = before.join(newer.select("attemptid"), "attemptid", "left_semi").select(*ATTEMPT_COLUMNS)
        changes = newer.withColumn("change", F.lit(1)).unionByName(replaced.withColumn("change", F.lit(-1)))
        _write_updates(signed_counts(export.attempt_facts(changes, carry=("change",))), counts_table, batch_id)

    return _start(_source(spark, landing, schema, files_per_batch), sink, checkpoint, "append", available_now)


def current_quiz_summary(spark: SparkSession, table: str) -> DataFrame:
    """The summary of every quiz with attempts, from the counts of all batches."""
    counts = _updates(spark, os.path.join(table, "counts"), T.StructType.fromDDL(COUNT_TYPES)).groupBy(*COUNT_KEY).agg(F.sum("n").alias("n")).where("n > 0")
    value, n = F.col("value"), F.col("n")
    of = lambda measure, x: F.when(F.col("measure") == measure, x)
    times = lambda measure: F.coalesce(F.sum(of(measure, n)), F.lit(0))
    mean = lambda measure: F.try_divide(F.sum(of(measure, value.cast("decimal(20,3)") * n)).cast("double"), times(measure).cast("double"))
    summary = counts.groupBy("course_id", "cmid").agg(
        times("attempts").alias("attempts"),
        F.count_if(F.col("measure") == "students").alias("unique_students"),
        round_half_even(mean("scores"), 2).alias("mean_score_pct"),
        round_half_even(F.percentile(of("scores", value), F.lit(0.5), F.coalesce(of("scores", n), F.lit(0))), 2).alias("median_score_pct"),
        percent(F.sum(F.when((F.col("measure") == "scores") & (value >= PASS_MARK), n).otherwise(0)), times("scores")).alias("pass_rate_pct"),
        round_half_even(mean("minutes"), 2).alias("mean_duration_min"),
    )
    return summary.where("attempts > 0").select(*SUMMARY_COLUMNS)


# --------------------------------------------------------------------------- forum posts per day
DAILY_KEY = ["course_id", "forumid", "day"]


def forum_daily_posts_stream(
    spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Distinct posts per forum and UTC day of creation, corrected as late posts arrive."""
    posts = (
        _source(spark, landing, schema, files_per_batch)
        .where(F.col("postid").isNotNull())
        .select("course_id", "forumid", utc_day(F.col("timecreated")).alias("day"), "postid")
        .dropDuplicates([*DAILY_KEY, "postid"])
        .groupBy(*DAILY_KEY)
        .agg(F.count(F.lit(1)).alias("posts"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_updates(batch, table, batch_id)

    return _start(posts, sink, checkpoint, "update", available_now)


def current_forum_daily_posts(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("course_id", T.LongType()),
            T.StructField("forumid", T.LongType()),
            T.StructField("day", T.DateType()),
            T.StructField("posts", T.LongType()),
        ]
    )
    return keep_last(_updates(spark, table, schema), DAILY_KEY, ["batch_id"], ["posts"])


# --------------------------------------------------------------------------- response landing
def response_landing_stream(
    spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Validate raw calls as they land: usable records per endpoint, failures quarantined.

    A call landed twice (in the same or a later batch) passes the stateful
    de-duplication once.
    """
    calls = _source(spark, landing, schema, files_per_batch).dropDuplicates(api.CALL_KEY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = api.classify_calls(batch).persist()
        try:
            _write_updates(api.ingest_report(classified), os.path.join(table, "calls"), batch_id)
            usable = classified.where(F.col("status") == "ok")
            api.landed_records(usable).write.mode("overwrite").partitionBy("function").parquet(
                os.path.join(table, "records", f"batch_id={batch_id}")
            )
            _write_updates(api.failed_calls(classified), os.path.join(table, "quarantine"), batch_id)
        finally:
            classified.unpersist()

    return _start(calls, sink, checkpoint, "append", available_now)


def landed_calls(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("course_id", T.LongType()),
            T.StructField("function", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("records", T.LongType()),
            T.StructField("attempts", T.IntegerType()),
        ]
    )
    return _updates(spark, os.path.join(table, "calls"), schema).drop("batch_id")
