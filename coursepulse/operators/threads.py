"""Forum reply trees: each post's thread root and depth, by parallel pointer jumping.

A post points at its parent.  Following parents one at a time would need as
many joins as the deepest thread is long, so instead every round replaces each
pointer by its target's pointer (and adds the distances): after ``k`` rounds a
post has jumped ``2^k`` links.  The number of rounds is logarithmic in the
depth; each round is one equi-join on the post id.  A round in which no post
reaches a root proves the remaining posts can never reach one (they lie on a
cycle or lead into one), so iteration stops there.

Lineage is cut after every round with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_dir


def post_nodes(post_log: DataFrame) -> DataFrame:
    """Distinct non-NULL post ids with their (smallest) parent and discussion."""
    return (
        post_log.where(F.col("postid").isNotNull())
        .groupBy("postid")
        .agg(F.min("parent").alias("parent"), F.min("discussionid").alias("discussionid"))
    )


def thread_depth(post_log: DataFrame) -> DataFrame:
    """``postid, discussionid, root, depth, orphan`` for every post.

    depth counts the links followed to the root; a post whose parent is neither
    0 nor a known post is an orphan and its own root.  Posts that never reach a
    root (cycles) get NULL root and depth and orphan false.
    """
    spark = post_log.sparkSession
    checkpoint_dir(spark)
    nodes = post_nodes(post_log)
    known = nodes.select(F.col("postid").alias("parent"), F.lit(True).alias("parent_known"))
    start = nodes.join(known, "parent", "left").select(
        "postid",
        "discussionid",
        # Either a pointer to follow, or a finished walk.
        F.when(F.col("parent_known").isNotNull() & (F.col("parent") != 0), F.col("parent")).alias("next"),
        F.when(F.col("parent_known").isNotNull() & (F.col("parent") != 0), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (F.col("parent_known").isNull() & (F.col("parent") != 0)).alias("orphan"),
        F.when(F.col("parent_known").isNull() | (F.col("parent") == 0), F.col("postid")).alias("root"),
    )
    state = start.checkpoint()
    pending = state.where(F.col("root").isNull()).count()
    while pending > 0:
        target = state.select(
            F.col("postid").alias("next"),
            F.col("next").alias("t_next"),
            F.col("dist").alias("t_dist"),
            F.col("orphan").alias("t_orphan"),
            F.col("root").alias("t_root"),
        )
        done = state.where(F.col("root").isNotNull())
        moving = state.where(F.col("root").isNull()).join(target, "next", "inner").select(
            "postid",
            "discussionid",
            F.col("t_next").alias("next"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_orphan").alias("orphan"),
            F.col("t_root").alias("root"),
        )
        state = done.unionByName(moving).checkpoint()
        still = state.where(F.col("root").isNull()).count()
        if still == pending:
            break
        pending = still
    resolved = F.col("root").isNotNull()
    return state.select(
        "postid",
        "discussionid",
        "root",
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.when(resolved, F.col("orphan")).otherwise(F.lit(False)).alias("orphan"),
    )


def thread_sizes(depth: DataFrame, post_log: DataFrame) -> DataFrame:
    """Posts, deepest level, orphans and distinct authors of every discussion."""
    shape = depth.groupBy("discussionid").agg(
        F.count_distinct("postid").alias("posts"),
        F.max("depth").alias("max_depth"),
        F.count_if(F.col("orphan")).alias("orphans"),
    )
    authors = (
        post_log.select("discussionid", F.coalesce(F.col("userid"), F.col("author.id")).alias("user"))
        .groupBy("discussionid")
        .agg(F.count_distinct("user").alias("authors"))
    )
    return shape.join(authors, "discussionid", "left").select(
        "discussionid", "posts", "max_depth", "orphans", F.coalesce(F.col("authors"), F.lit(0)).cast("long").alias("authors")
    )
