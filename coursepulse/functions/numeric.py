"""Numeric column expressions: the two report roundings and safe number parsing.

Every number the reports show is rounded in one of two ways, and Spark's own
``round`` / ``bround`` match neither (they round the shortest decimal string of
a double, not its exact binary value):

* ``round_exact(x, n)`` -- the n-place value nearest to the *exact* binary value
  of ``x``, ties to even.  This is what rounding a Python float gives, and is
  used for row values, rates and correlations.
* ``round_half_even(x, n)`` -- scale by ``10^n`` in double arithmetic, round half
  to even, unscale.  This is what rounding a NumPy float gives, and is used for
  means and medians.

Both are plain Column arithmetic, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dekker's splitting constant 2^27 + 1: splits a double into two halves whose
# products with a small power of ten are exact.
_SPLIT = 134217729.0

# A decimal number or infinity, with white space around it.
_DECIMAL = r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?)\s*$"


def _no_negative_zero(x: Column) -> Column:
    return F.when(x == 0.0, F.lit(0.0)).otherwise(x)


def round_half_even(x: Column, places: int) -> Column:
    """``rint(x * 10^places) / 10^places`` in doubles (NumPy-style rounding)."""
    m = float(10**places)
    return _no_negative_zero(F.rint(x * F.lit(m)) / F.lit(m))


def round_exact(x: Column, places: int) -> Column:
    """Round to ``places`` decimals by the exact binary value of ``x``, ties to even.

    ``p = x*m`` is rounded to the nearest integer.  The only case where the
    floating-point product misleads is when it lands exactly on ``k + 0.5``
    while the exact product does not; Dekker's error term ``err = x*m - p``
    (computed exactly) tells which way the exact value lies.
    """
    m = F.lit(float(10**places))
    p = x * m
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    err = (hi * m - p) + (x - hi) * m
    nearest = F.rint(p)
    fixed = (
        F.when((F.abs(p - nearest) == 0.5) & (err > 0), p + 0.5)
        .when((F.abs(p - nearest) == 0.5) & (err < 0), p - 0.5)
        .otherwise(nearest)
    )
    return _no_negative_zero(fixed / m)


def nan_to_null(x: Column) -> Column:
    """SQL NULL instead of NaN, so NaN never passes a ``>=`` test."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def to_number(text: Column) -> Column:
    """Read text as a double; junk, blanks and NaN become NULL.

    Only decimal notation counts: a cast alone would also read ``90d`` and ``0x1p3``.
    """
    return F.when(text.rlike(_DECIMAL), nan_to_null(text.try_cast("double")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def exact_mean(x: Column, scale: int) -> Column:
    """Mean of a column whose values carry at most ``scale`` decimals.

    Values are summed as decimals, so the result does not depend on how rows
    are split across partitions, then the exact sum is divided as a double.
    """
    total = F.sum(x.cast(f"decimal(32,{scale})"))
    return F.try_divide(total.cast("double"), F.count(x).cast("double"))
