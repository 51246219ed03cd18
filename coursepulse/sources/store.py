"""A fact store partitioned by course and activity, replaced one activity at a time.

Layout under the store folder:

* ``facts/write_id=<w>/activities=<n>/*.parquet`` -- every write goes to a new
  folder, so a write never touches rows another write made.  It is partitioned by
  a hash of course and activity: an activity's rows share a folder and lie together
  in its files, and the number of folders and files follows the size of the facts,
  not the number of activities;
* ``manifest/`` -- an append-only Parquet log with one row per activity per
  completed write: ``course_id, cmid, run_id, write_id, rows, sequence``.

An activity's visible rows are those of its latest manifest entry; writes are
numbered, so clocks do not matter.  A manifest row is appended only after the
activity's files are fully written, so a stop part-way never exposes half an
activity; rows of an interrupted write are simply never referenced.
Re-exporting some activities appends a write and manifest rows for exactly those
activities; an activity whose new export is empty gets a manifest row with 0 rows
and so shows nothing.  Reads list only the folders of writes that still show
something.  One process at a time may write to a store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators.lookup import keep_last
from coursepulse.session import checkpoint_dir
from coursepulse.sources.tables import read_if_there

ACTIVITY = ["course_id", "cmid"]

# The partition folder of an activity's rows.  Stored writes depend on the number of folders.
FOLDER = "activities"
FOLDERS = 16


def activity_folder() -> Column:
    return F.pmod(F.xxhash64(*ACTIVITY), F.lit(FOLDERS)).cast("int")


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("cmid", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("write_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sequence", T.LongType()),
    ]
)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table, made without starting Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema])


class FactStore:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.facts_path = os.path.join(path, "facts")
        self.manifest_path = os.path.join(path, "manifest")

    def manifest(self) -> DataFrame:
        stored = read_if_there(self.spark, self.manifest_path, MANIFEST_SCHEMA)
        return no_rows(self.spark, MANIFEST_SCHEMA) if stored is None else stored

    def current(self) -> DataFrame:
        """The write each activity currently shows."""
        return keep_last(self.manifest(), ACTIVITY, ["sequence"], ["run_id", "write_id", "rows"])

    def completed(self, run_id: str) -> DataFrame:
        return self.manifest().where(F.col("run_id") == run_id).select(*ACTIVITY).distinct()

    def write_activities(self, facts: DataFrame, activities: DataFrame, run_id: str) -> str:
        """Store ``facts`` as the new content of every activity in ``activities``.

        ``activities`` (``course_id, cmid``) lists what this write replaces,
        including activities whose new content is empty.
        """
        write_id = uuid.uuid4().hex
        sequence = (self.manifest().agg(F.max("sequence")).first()[0] or 0) + 1
        placed = facts.withColumn(FOLDER, activity_folder()).hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, *ACTIVITY)
        placed.write.partitionBy(FOLDER).parquet(f"{self.facts_path}/write_id={write_id}")
        written = self._facts([write_id]).groupBy(*ACTIVITY).agg(F.count(F.lit(1)).alias("rows"))
        entries = activities.select(*ACTIVITY).distinct().join(written, ACTIVITY, "left").select(
            *ACTIVITY,
            F.lit(run_id).alias("run_id"),
            F.lit(write_id).alias("write_id"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.lit(sequence).cast("long").alias("sequence"),
        )
        entries.write.mode("append").parquet(self.manifest_path)
        return write_id

    def _facts(self, writes: list[str]) -> DataFrame:
        schema = T.StructType(list(self.schema.fields) + [T.StructField("write_id", T.StringType()), T.StructField(FOLDER, T.IntegerType())])
        paths = [f"{self.facts_path}/write_id={w}" for w in writes]
        return self.spark.read.schema(schema).option("basePath", self.facts_path).parquet(*paths)

    def read(self, activities: DataFrame | None = None) -> DataFrame:
        """Current rows of every activity in the store, or of those in ``activities``."""
        visible = self.current().where(F.col("rows") > 0).select(*ACTIVITY, "write_id", activity_folder().alias(FOLDER))
        if activities is not None:
            visible = visible.join(activities, ACTIVITY, "left_semi")
        writes = [r["write_id"] for r in visible.select("write_id").distinct().collect()]  # one for each export still in use
        if not writes:
            return no_rows(self.spark, self.schema)
        return self._facts(writes).join(visible, [*ACTIVITY, "write_id", FOLDER], "left_semi").select(*self.schema.fieldNames())

    def refresh(self, facts: DataFrame, run_id: str, activities: DataFrame | None = None) -> DataFrame:
        """Make the store equal ``facts`` (a stored table), writing only the activities that changed.

        With ``activities`` (``course_id, cmid``), ``facts`` are those activities' rows and
        no others can have changed: their rows are not read.  Activities are told apart by a
        digest of their rows; only those that differ are compared row by row.

        Returns ``course_id, cmid, rows_before, rows_after, added, removed`` per activity with
        rows before or after.  Equal rows are matched one to one; a changed row counts as
        one removed and one added.
        """
        checkpoint_dir(self.spark)
        columns = self.schema.fieldNames()
        before, facts = self.read(activities), facts.select(*columns)
        digests = _digests(before, columns, "old").join(_digests(facts, columns, "new"), ACTIVITY, "full").checkpoint()
        same = F.col("old").eqNullSafe(F.col("new"))
        changed = digests.where(~same).select(*ACTIVITY)
        kept = digests.where(same).select(*ACTIVITY, F.col("old.rows").alias("rows"))
        if activities is not None:
            others = self.current().where(F.col("rows") > 0).join(activities, ACTIVITY, "left_anti")
            kept = kept.unionByName(others.select(*ACTIVITY, "rows"))
        unchanged = kept.select(
            *ACTIVITY, F.col("rows").alias("rows_before"), F.col("rows").alias("rows_after"), F.lit(0).alias("added"), F.lit(0).alias("removed")
        )
        changes = unchanged.unionByName(self._row_changes(before, facts, changed)).checkpoint()
        if not changed.isEmpty():
            self.write_activities(facts.join(changed, ACTIVITY, "left_semi"), changed, run_id)
        return changes

    def _row_changes(self, before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
        """Rows added to and removed from each of the ``changed`` activities.

        Rows are told apart by 128 bits of hashes over all columns, so only those are shuffled.
        """
        columns = self.schema.fieldNames()
        hashes = [row_hash(columns).alias("_hash"), row_hash(columns, seed=1).alias("_other_hash")]
        old = before.select(*ACTIVITY, *hashes, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
        new = after.select(*ACTIVITY, *hashes, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
        sides = old.unionByName(new).join(changed, ACTIVITY, "left_semi")
        rows = sides.groupBy(*ACTIVITY, "_hash", "_other_hash").agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))
        return rows.groupBy(*ACTIVITY).agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
            F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        )

    def copy_without(self, users: DataFrame, target: FactStore, run_id: str) -> DataFrame:
        """Copy the current rows to an empty store, except those of ``users`` (``anon_user``).

        Returns ``course_id, cmid, removed, kept`` per activity with rows.  Rows without a
        user are kept.  Nothing but current rows is copied, so the copy holds no trace of
        the users; this store still does.
        """
        before = self.current().where(F.col("rows") > 0).select(*ACTIVITY, F.col("rows").alias("before"))
        target.write_activities(self.read().join(users, "anon_user", "left_anti"), before, run_id)
        kept = target.current().select(*ACTIVITY, F.col("rows").alias("kept"))
        return before.join(kept, ACTIVITY).select(*ACTIVITY, (F.col("before") - F.col("kept")).alias("removed"), "kept")


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """64-bit hash of a row.  ``xxhash64`` passes over NULLs, so which columns are NULL is hashed too."""
    nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") * F.lit(2**i) for i, c in enumerate(columns)])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def _digests(facts: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per activity, the number of its rows and two order-free sums of their hashes, as one struct ``name``."""
    hashed = facts.select(*ACTIVITY, row_hash(columns).alias("_hash"))
    sums = F.struct(F.count("*").alias("rows"), F.bit_xor("_hash").alias("mixed"), F.sum(F.shiftright("_hash", 32)).alias("total"))
    return hashed.groupBy(*ACTIVITY).agg(sums.alias(name))


def activity_batches(activities: DataFrame, batches: int) -> Callable[[int], DataFrame]:
    """Split activities into ``batches`` stable groups by a hash of their key."""
    bucket = F.pmod(F.xxhash64("course_id", "cmid"), F.lit(batches))
    return lambda b: activities.where(bucket == b)


def export_resumable(
    store: FactStore,
    build: Callable[[DataFrame], DataFrame],
    activities: DataFrame,
    run_id: str,
    batches: int = 4,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Export ``activities`` into ``store`` in batches, skipping those this run already committed.

    ``build(subset)`` returns the facts of a subset of activities.  Restarting
    with the same ``run_id`` after a stop finishes the remaining activities;
    nothing is lost or doubled.
    """
    checkpoint_dir(store.spark)
    remaining = activities.select(*ACTIVITY).distinct().join(store.completed(run_id), ACTIVITY, "left_anti")
    remaining = remaining.checkpoint()
    pick = activity_batches(remaining, batches)
    for b in range(batches):
        subset = pick(b).checkpoint()
        store.write_activities(build(subset), subset, run_id)
        if after_batch is not None:
            after_batch(b)
