WITH RECURSIVE nodes AS (
    SELECT postid, min(parent) AS parent, min(discussionid) AS discussionid
    FROM forum_post_log WHERE postid IS NOT NULL GROUP BY postid
),
limit_depth AS (SELECT count(*) + 1 AS n FROM nodes),
walk(postid, cur, depth) AS (
    SELECT postid, postid, 0 FROM nodes
    UNION ALL
    SELECT w.postid, n.parent, w.depth + 1
    FROM walk w JOIN nodes n ON n.postid = w.cur
    WHERE n.parent <> 0 AND n.parent IN (SELECT postid FROM nodes) AND w.depth <= (SELECT n FROM limit_depth)
),
ends AS (
    SELECT postid, arg_max(cur, depth) AS root, max(depth) AS depth FROM walk GROUP BY postid
)
SELECT e.postid, n.discussionid,
    CASE WHEN e.depth <= (SELECT n - 1 FROM limit_depth) THEN e.root END AS root,
    CASE WHEN e.depth <= (SELECT n - 1 FROM limit_depth) THEN e.depth END::INTEGER AS depth,
    CASE WHEN e.depth <= (SELECT n - 1 FROM limit_depth) THEN r.parent <> 0 ELSE false END AS orphan
FROM ends e JOIN nodes n ON n.postid = e.postid LEFT JOIN nodes r ON r.postid = e.root
