"""Every job that has result SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows

from coursepulse import jobs
from coursepulse.result_sql import result_queries

NAMES = sorted(n for n in result_queries("") if hasattr(jobs, n))
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(tables, result_queries(spark.conf.get("coursepulse.salt"))[name])
    actual = [tuple(r) for r in getattr(jobs, name)(spark, tables).select(*cols).collect()]
    problems = diff(expected, actual)
    assert not problems, "\n".join(problems)
