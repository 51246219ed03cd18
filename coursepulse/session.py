"""Session settings, job parameters and output locations.

Jobs read their parameters from the Spark session so that the same code runs
from a notebook, a scheduler or a test:

* ``coursepulse.salt`` -- pseudonymisation salt, required (or in the environment
  as ``COURSEPULSE_SALT``).  Keep it secret; the same salt links a student across
  all tables.
* ``coursepulse.tz`` -- time zone of the display-time columns (default UTC).
* ``coursepulse.output.dir`` -- shared folder where jobs write files and tables.
  When unset, jobs write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SALT_KEY = "coursepulse.salt"
TZ_KEY = "coursepulse.tz"
OUTPUT_KEY = "coursepulse.output.dir"
SALT_VARIABLE = "COURSEPULSE_SALT"

DEFAULT_TZ = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "coursepulse") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_salt(spark: SparkSession) -> str:
    """The session's salt, else that of the environment; there is no default, as anyone could undo it."""
    salt = spark.conf.get(SALT_KEY, None) or os.environ.get(SALT_VARIABLE)
    if not salt:
        raise ValueError(f"set {SALT_KEY} or {SALT_VARIABLE} to a secret salt")
    return salt


def job_tz(spark: SparkSession) -> str:
    return spark.conf.get(TZ_KEY, DEFAULT_TZ) or DEFAULT_TZ


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The session's setting wins.  Only a local session (``local[...]`` master)
    with none set gets a fresh folder of its own; on a cluster a machine-local
    folder would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or coursepulse.output.dir) to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="coursepulse-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_KEY, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "coursepulse-output")


_run_dirs: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared output root."""
    path = os.path.join(output_root(spark).rstrip("/"), f"{job}-{uuid.uuid4().hex[:12]}")
    _run_dirs.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` gave out in this process; any other path is refused."""
    if path not in _run_dirs:
        raise ValueError(f"not a folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
