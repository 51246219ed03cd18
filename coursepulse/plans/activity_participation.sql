-- uses shared
SELECT kind, course_id, cmid, count(*) AS rows, count(DISTINCT anon_user) AS students
FROM all_facts GROUP BY ALL
