"""Distributed calls to the LMS web service, one call per request row, each landed once.

Requests are rows ``(course_id, function, params, seq)``; ``params`` holds the
call's arguments with list arguments spelled ``name[0]``, ``name[1]``, ...
Each task calls the service for its rows through a *transport* -- a function
``(function, params) -> body text`` that raises on transport errors.  Each call is tried
up to ``tries`` times, ``pause_seconds`` apart; an answer that is no JSON or whose object
carries a truthy ``exception`` is retried too.  After the last try the answer is kept as
it is: an exception body as ``body``, a transport failure as ``error``.

``land_calls`` is the way to run many calls: it works through them in batches, lands
each batch before it starts the next, and never repeats a call that has landed.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.session import new_run_dir
from coursepulse.sources.api import CALL_KEY
from coursepulse.sources.tables import read_if_there

Transport = Callable[[str, dict], str | None]

RESPONSE_SCHEMA = (
    "course_id long, function string, params map<string,string>, seq long, "
    "body string, error string, attempts int, landed_at timestamp"
)
CALLS_PER_BATCH = 20_000  # at most about this many calls are made again after a stop


class CallFailed(Exception):
    """Raised by a transport whose message should land as it is."""


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


def _failed(body: str | None) -> bool:
    """Whether an answer is absent, no JSON (cut off, say) or names an exception."""
    if body is None:
        return True
    try:
        data = json.loads(body, parse_constant=_no_number)
    except ValueError:
        return True
    return isinstance(data, dict) and bool(data.get("exception"))


def call_with_retries(transport: Transport, function: str, params: dict, tries: int, pause_seconds: float) -> tuple[str | None, str | None, int]:
    """``(body, error, attempts)`` of one call."""
    body, error = None, None
    for attempt in range(1, tries + 1):
        try:
            body, error = transport(function, params), None
            if not _failed(body):
                return body, None, attempt
        except CallFailed as failure:
            body, error = None, str(failure)
        except Exception as failure:
            body, error = None, f"{type(failure).__name__}: {failure}"
        if attempt < tries and pause_seconds > 0:
            time.sleep(pause_seconds)
    return body, error, tries


def fetch_responses(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    calls_in_flight: int = 8,
    tries: int = 3,
    pause_seconds: float = 3.0,
) -> DataFrame:
    """One landed-call row per request row (lazy: land it once with ``land_responses``)."""

    def call_partition(batches):
        import pandas as pd

        transport = make_transport()
        for pdf in batches:
            out = []
            for course_id, function, params, seq in zip(pdf["course_id"], pdf["function"], pdf["params"], pdf["seq"]):
                args = dict(params) if params is not None else {}
                body, error, attempts = call_with_retries(transport, function, args, tries, pause_seconds)
                out.append((course_id, function, args, seq, body, error, attempts, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=["course_id", "function", "params", "seq", "body", "error", "attempts", "landed_at"])

    return (
        requests.select("course_id", "function", "params", "seq")
        .repartition(calls_in_flight)
        .mapInPandas(call_partition, RESPONSE_SCHEMA)
    )


def landed_calls(spark: SparkSession, path: str) -> DataFrame:
    """The calls landed under ``path`` so far, each once; none if there is no such folder."""
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    landed = read_if_there(spark, path, schema)
    return spark.createDataFrame([], schema) if landed is None else landed.dropDuplicates(CALL_KEY)


def land_calls(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    path: str,
    calls_per_batch: int = CALLS_PER_BATCH,
    after_batch: Callable[[int], None] | None = None,
    **settings,
) -> DataFrame:
    """Make the calls of ``requests`` that have not landed under ``path`` yet, and return all that have.

    A request listed twice is made once.  Start it again after a stop: batches that
    landed are not repeated, so a stop or a lost executor costs one batch at most.
    ``after_batch`` is called with the number of each landed batch; ``settings`` are those
    of ``fetch_responses``.
    """
    spark = requests.sparkSession
    wanted = requests.select("course_id", "function", "params", "seq").dropDuplicates(CALL_KEY)
    still_open = wanted.join(landed_calls(spark, path).select(*CALL_KEY), CALL_KEY, "left_anti")
    staged = new_run_dir(spark, "open_calls")
    still_open.write.parquet(staged)
    still_open = spark.read.schema(wanted.schema).parquet(staged)
    batches = -(-still_open.count() // calls_per_batch)
    for batch in range(batches):
        own = still_open.where(F.pmod(F.xxhash64(*CALL_KEY), F.lit(batches)) == batch)
        fetch_responses(own, make_transport, **settings).write.mode("append").parquet(path)
        if after_batch:
            after_batch(batch)
    return landed_calls(spark, path)
