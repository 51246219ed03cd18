"""Order-aware de-duplication of lookup tables.

LMS listings repeat keys; the record that came last in the response wins, even
when its values are NULL.  ``keep_last`` expresses that as one hash aggregate
(``max_by`` over a struct), which Spark computes partially on each partition
before the shuffle, so no key's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the largest ``order``.

    ``order`` columns are compared left to right.  Ties in ``order`` must be
    exact copies for the result to be deterministic.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), order_key).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_last")[c].alias(c) for c in values])
