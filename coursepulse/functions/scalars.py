"""Row-level column expressions used by the fact-table exports.

All are native Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.functions.numeric import round_exact, safe_ratio

# White space removed around list tokens and user-id text: Unicode white space
# plus the ASCII information separators, matching what str.strip() removes.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_integer_text(text: Column) -> Column:
    """Integer value of text that is, after trimming, an optional sign and digits.

    ``' 12'`` gives 12; ``'12.0'``, ``'x'``, ``''`` and ``'1e3'`` give NULL.
    """
    t = strip_text(text)
    trimmed = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long")).otherwise(trimmed)  # most ids need no trimming


def pseudonymise(user_id: Column, salt: str, length: int = 12) -> Column:
    """``'u_'`` + the first ``length`` hex digits of SHA-256(salt + decimal id).

    NULL stays NULL (``concat`` propagates it); 0 is a real id and is hashed.
    Whoever holds the salt can re-identify users, so keep it secret.
    """
    digest = F.sha2(F.concat(F.lit(salt), user_id.cast("string")), 256)
    return F.concat(F.lit("u_"), F.substring(digest, 1, length))


def _utc_wall(epoch_seconds: Column) -> Column:
    """UTC wall-clock time; NULL outside the years 1 to 9999 (a day less at either end, for time zones)."""
    known = F.when(epoch_seconds.between(-62135510400, 253402214400), epoch_seconds)
    return F.timestamp_add("SECOND", known, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_time(epoch_seconds: Column, tz: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``tz``; NULL for NULL, 0 and impossible times.

    Built on TIMESTAMP_NTZ, so the result does not depend on the session time zone.
    """
    wall = _utc_wall(epoch_seconds)
    local = wall if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return F.when(epoch_seconds != 0, F.date_format(local, "yyyy-MM-dd HH:mm:ss"))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value; NULL for impossible times."""
    return F.to_date(_utc_wall(epoch_seconds))


def first_truthy(primary: Column, fallback: Column) -> Column:
    """``fallback`` when ``primary`` is NULL or 0, else ``primary``."""
    return F.coalesce(F.nullif(primary, F.lit(0)), fallback)


def nonzero_difference(later: Column, earlier: Column) -> Column:
    """``later - earlier`` when both are non-NULL and non-zero, else NULL (also where no long holds it)."""
    return F.try_subtract(F.nullif(later, F.lit(0)), F.nullif(earlier, F.lit(0)))


def score_percent(score: Column, maximum: Column) -> Column:
    """``score / maximum * 100`` rounded to 3 places; NULL if the maximum is NULL or 0."""
    return round_exact(safe_ratio(score, maximum) * F.lit(100.0), 3)


def scaled_grade(score: Column, maximum: Column, scale: Column) -> Column:
    """``score / maximum * scale`` rounded to 3 places; NULL if max or scale is NULL or 0."""
    return round_exact(safe_ratio(score, maximum) * F.nullif(scale, F.lit(0.0)), 3)


def per_unit(seconds: Column, unit_seconds: float) -> Column:
    """Seconds expressed in a larger unit, rounded to 3 places."""
    return round_exact(seconds / F.lit(float(unit_seconds)), 3)


def non_empty(text: Column) -> Column:
    """NULL for NULL or the empty string, else the text."""
    return F.nullif(text, F.lit(""))
