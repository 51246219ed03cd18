"""Scalar expressions: the two roundings, pseudonyms, local time, integer parsing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.functions import (
    first_truthy,
    local_time,
    parse_integer_text,
    pseudonymise,
    round_exact,
    round_half_even,
    scaled_grade,
    score_percent,
)


def _values(n: int = 4000) -> list[float]:
    rng = random.Random(7)
    out = [2.675, 53.85, 0.125, 0.375, 1.005, 2.5, -2.5, 1e-7, -0.0004, 63.8885, 88.8885]
    for _ in range(n):
        k = rng.randint(-10**7, 10**7)
        out.append(k / 1000 + rng.choice([0.0, 0.0005, -0.0005, 0.00005, 0.05, 0.005]))
        out.append(rng.uniform(-1000, 1000))
    return out


def test_round_exact_matches_python_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (1, 2, 3):
        got = [r[0] for r in df.select(round_exact(F.col("x"), places)).collect()]
        want = [round(v, places) + 0.0 for v in values]
        assert got == want, places


def test_round_half_even_matches_numpy(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (1, 2):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), places)).collect()]
        want = [float(np.round(np.float64(v), places)) + 0.0 for v in values]
        assert got == want, places


def test_rounding_examples(spark):
    row = spark.range(1).select(
        round_exact(F.lit(2.675), 2).alias("a"),
        round_half_even(F.lit(2.675), 2).alias("b"),
        round_exact(F.lit(53.85), 1).alias("c"),
        round_half_even(F.lit(53.85), 1).alias("d"),
        round_exact(F.lit(100.0 / 16), 1).alias("e"),
        round_exact(F.lit(None).cast("double"), 1).alias("f"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == (2.67, 2.68, 53.9, 53.8, 6.2, None)


def test_pseudonymise_vector_and_nulls(spark):
    df = spark.createDataFrame([(12345,), (0,), (None,)], "u long")
    got = [r[0] for r in df.select(pseudonymise(F.col("u"), "salt")).collect()]
    assert got[0] == "u_8138490863c5"
    assert got[1].startswith("u_") and len(got[1]) == 14
    assert got[2] is None


def test_local_time(spark):
    df = spark.createDataFrame([(1760083239,), (0,), (None,)], "t long")
    berlin = [r[0] for r in df.select(local_time(F.col("t"), "Europe/Berlin")).collect()]
    utc = [r[0] for r in df.select(local_time(F.col("t"), "UTC")).collect()]
    assert berlin == ["2025-10-10 10:00:39", None, None]
    assert utc[0] == "2025-10-10 08:00:39"


@pytest.mark.parametrize(
    "text,value",
    [(" 12", 12), ("12", 12), ("-3", -3), ("+4", 4), ("12.0", None), ("x", None), ("", None), ("n/a", None),
     ("1e3", None), ("0", 0), (" 500014 ", 500014), (None, None)],
)
def test_parse_integer_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_integer_text(F.col("s"))).first()[0] == value


@pytest.mark.parametrize("text,value", [("12\n", 12), ("12\u2028", 12), ("\u00a07", 7), ("0" * 20 + "5", 5), ("9" * 18, 10**18 - 1), ("9" * 20, None)])
def test_parse_integer_text_with_odd_edges_and_lengths(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(parse_integer_text(F.col("s"))).first()[0] == value


def test_first_truthy_and_scores(spark):
    df = spark.createDataFrame(
        [(0, 500, 3.0, 9.0, 10.0), (700, 500, 3.0, 0.0, 10.0), (None, 5, None, 9.0, 0.0)],
        "a long, b long, s double, m double, g double",
    )
    rows = df.select(
        first_truthy(F.col("a"), F.col("b")).alias("t"),
        score_percent(F.col("s"), F.col("m")).alias("p"),
        scaled_grade(F.col("s"), F.col("m"), F.col("g")).alias("g"),
    ).collect()
    assert [tuple(r) for r in rows] == [(500, 33.333, 3.333), (700, None, None), (5, None, None)]
