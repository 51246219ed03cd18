-- uses shared
SELECT kind, course_id, cmid, count(*) AS rows FROM all_facts GROUP BY ALL
