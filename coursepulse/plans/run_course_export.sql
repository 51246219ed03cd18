-- uses shared
, counts AS (SELECT kind, course_id, cmid, count(*) AS n FROM all_facts GROUP BY ALL)
SELECT s.course_id, s.kind, count(*) AS selected, count(c.n) AS exported, coalesce(sum(c.n), 0) AS rows
FROM selection s
LEFT JOIN counts c ON c.kind = s.kind AND c.course_id = s.course_id AND c.cmid = s.cmid
GROUP BY s.course_id, s.kind
