-- uses shared
, pairs AS (
    SELECT course_id, cmid, attemptid, duration_minutes AS x, score_pct AS y FROM quiz_facts
    WHERE duration_minutes IS NOT NULL AND score_pct IS NOT NULL
)
SELECT course_id, cmid, attemptid, x, y FROM pairs
WHERE (course_id, cmid) IN (SELECT course_id, cmid FROM pairs GROUP BY ALL HAVING count(*) >= 3)
