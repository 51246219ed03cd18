-- uses shared
, counts AS (SELECT kind, course_id, cmid, count(*) AS n FROM all_facts GROUP BY ALL)
SELECT s.course_id, s.kind, s.cmid,
    CASE WHEN m.modname IS NULL THEN 'unknown' WHEN m.modname <> s.kind THEN 'wrong_kind'
         WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'saved' END AS status,
    CASE WHEN m.modname = s.kind THEN coalesce(c.n, 0) ELSE 0 END AS rows
FROM selection s
LEFT JOIN modules m ON m.course_id = s.course_id AND m.cmid = s.cmid
LEFT JOIN counts c ON c.kind = s.kind AND c.course_id = s.course_id AND c.cmid = s.cmid
