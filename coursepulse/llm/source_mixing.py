"""Mixing documents of several sources to target weights by systematic sampling.

Every document of a source expects the same number of copies.  Documents are laid
out by size, their expected copies are summed up in that order from one random
offset, and a document is taken once for each whole number its part of the line
crosses.  Neighbours have similar sizes, so the words taken come close to target.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.expressions import words
from coursepulse.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5  # words of the mix for each word of the input
MAX_COPIES = 2.0  # a source gives at most this many times its words
SEED = 17
LANES = 16  # least parts of a size class; a class holding most of a source still spreads over tasks
LANE_ROWS = 1 << 20  # there is a part more for each so many documents, so none outgrows a task


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES
) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources take the weights in turn, ordered by code point with NULL last, and share
    ``total_share`` of all words by weight.  No target exceeds ``max_copies`` times
    its source's words; what that cuts off is shared again among the others by weight.

    With rows ordered by the share at which a source fills up, the final share per
    weight is the largest of what is left for each source once those before it are full.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = totals.withColumn("share", left / open_weight).withColumn("level", F.max("share").over(everything))
    return shares.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """``docs`` (``doc_id, source, size`` and any other columns) plus source_size, target and ``copies``.

    ``size`` is the document's words; NULL counts as 0.  ``copies`` is how often the mix takes
    the document: its source's target over its source's size, rounded down or up.  The same
    input gives the same copies again; ties are ordered by doc_id, and rows equal in
    size and doc_id are interchangeable.  Sources without words have target 0 and
    give nothing.  Columns of ``docs`` with the name of a new column are replaced.
    ``mix`` goes to ``source_targets``.
    """
    docs = docs.drop("source_size", "target", "copies")
    size = F.coalesce("size", F.lit(0))
    lanes = LANES + docs.count() // LANE_ROWS
    laid = docs.withColumns(
        {
            "_size": size,
            "_class": F.floor(8 * F.log2(size + F.lit(1.0))).cast("int"),
            "_lane": F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int"),
        }
    )
    counts = stored(
        laid.groupBy("source", "_class", "_lane").agg(F.count("*").alias("documents"), F.sum("_size").alias("size")), "mixing-counts"
    )
    order = Window.partitionBy("source").orderBy("_class", "_lane").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.withColumn("_ahead", F.coalesce(F.sum("documents").over(order), F.lit(0)))
    strata = stored(
        ahead.alias("c")
        .join(source_targets(counts, **mix).alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select(F.col("c.source").alias("_source"), F.col("_class").alias("_c"), F.col("_lane").alias("_l"), "_ahead", "source_size", "target"),
        "mixing-strata",
    )
    placed = laid.join(strata, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_c")) & (F.col("_lane") == F.col("_l")))
    rank = F.row_number().over(Window.partitionBy("source", "_class", "_lane").orderBy("_size", "doc_id")) + F.col("_ahead")
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = placed.withColumn("_rank", rank)
    copies = F.floor(F.col("_rank") * expected + offset) - F.floor((F.col("_rank") - 1) * expected + offset)
    return ranked.withColumn("copies", copies.cast("int")).select(*docs.columns, "source_size", "target", "copies")


def mix_sources(docs: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as taken, with its number in ``copy`` (from 1).

    All columns of ``docs`` stay; if one is named ``copy``, the number goes to ``copy_number``,
    or to the first of ``copy_number_2``, ``copy_number_3`` and so on that is free.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    taken = with_copies(rows, seed, **mix).where("copies > 0")
    names = chain(["copy", "copy_number"], (f"copy_number_{i}" for i in count(2)))
    number = next(name for name in names if name not in docs.columns)
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number))
