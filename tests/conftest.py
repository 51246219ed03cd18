"""Shared fixtures: one local Spark session, the test-data root and a builder of
small hand-made raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from raw_tables import RawTables

from coursepulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    # Python workers import functions defined in test modules by name.
    here = os.path.dirname(os.path.abspath(__file__))
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (here, os.path.dirname(here), os.environ.get("PYTHONPATH")) if p)
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="coursepulse-tests")
    session.conf.set("coursepulse.output.dir", tempfile.mkdtemp(prefix="coursepulse-test-out-"))
    session.conf.set("coursepulse.salt", "test-salt")
    yield session


@pytest.fixture()
def raw(spark) -> RawTables:
    return RawTables(spark, tempfile.mkdtemp(prefix="coursepulse-test-raw-"))
