"""Reply trees: chains, orphans and cycles (made-up posts)."""

from __future__ import annotations

from coursepulse.operators.threads import thread_depth, thread_sizes


def test_thread_depth_and_sizes(spark):
    rows = [
        # discussion 1: 1 <- 2 <- 3 <- 4, and 5 replying to 1
        (1, 1, 0, 10, None), (1, 2, 1, None, 11), (1, 3, 2, 12, None), (1, 4, 3, 10, None), (1, 5, 1, 13, None),
        # discussion 2: an orphan (parent 99 unknown) with a reply
        (2, 6, 99, 10, None), (2, 7, 6, 14, None),
        # discussion 3: a cycle 8 <-> 9 and a post hanging off it
        (3, 8, 9, 10, None), (3, 9, 8, 11, None), (3, 10, 9, 12, None),
        # a repeated post id with two parents: the smallest wins
        (4, 11, 0, 15, None), (4, 11, 3, 15, None),
        (4, None, 0, 16, None),
    ]
    df = spark.createDataFrame(
        [(d, p, par, u, {"id": a} if a else None) for d, p, par, u, a in rows],
        "discussionid long, postid long, parent long, userid long, author struct<id:long>",
    )
    got = {r.postid: (r.root, r.depth, r.orphan) for r in thread_depth(df).collect()}
    assert got[1] == (1, 0, False) and got[4] == (1, 3, False) and got[5] == (1, 1, False)
    assert got[6] == (6, 0, True) and got[7] == (6, 1, True)
    assert got[8] == (None, None, False) and got[9] == (None, None, False) and got[10] == (None, None, False)
    assert got[11] == (11, 0, False)
    sizes = {r.discussionid: r for r in thread_sizes(thread_depth(df), df).collect()}
    assert (sizes[1].posts, sizes[1].max_depth, sizes[1].orphans, sizes[1].authors) == (5, 3, 0, 4)
    assert (sizes[2].orphans, sizes[3].max_depth) == (2, None)
    assert sizes[4].authors == 2
