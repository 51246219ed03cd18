"""Column expressions shared by every job."""

from coursepulse.functions.numeric import (
    exact_mean,
    nan_to_null,
    round_exact,
    round_half_even,
    safe_ratio,
    to_number,
)
from coursepulse.functions.scalars import (
    first_truthy,
    local_time,
    non_empty,
    nonzero_difference,
    parse_integer_text,
    per_unit,
    pseudonymise,
    scaled_grade,
    score_percent,
    strip_text,
    utc_day,
)

__all__ = [
    "exact_mean",
    "first_truthy",
    "local_time",
    "nan_to_null",
    "non_empty",
    "nonzero_difference",
    "parse_integer_text",
    "per_unit",
    "pseudonymise",
    "round_exact",
    "round_half_even",
    "safe_ratio",
    "scaled_grade",
    "score_percent",
    "strip_text",
    "to_number",
    "utc_day",
]
