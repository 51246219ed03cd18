-- uses shared
, enrolled AS (SELECT course_id, count(DISTINCT userid) AS n FROM enrolments GROUP BY ALL),
parts AS (SELECT kind, course_id, cmid, count(DISTINCT anon_user) AS p FROM all_facts GROUP BY ALL)
SELECT a.course_id, a.kind, a.cmid, coalesce(e.n, 0) AS enrolled, coalesce(p.p, 0) AS participants,
    printf('%.1f', 100.0::DOUBLE * coalesce(p.p, 0) / nullif(e.n, 0))::DOUBLE AS reach_pct
FROM activities a
LEFT JOIN enrolled e ON e.course_id = a.course_id
LEFT JOIN parts p ON p.kind = a.kind AND p.course_id = a.course_id AND p.cmid = a.cmid
