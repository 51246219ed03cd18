-- uses shared
SELECT course_id, anon_user,
    count(*) FILTER (WHERE kind = 'quiz') AS quiz_attempts,
    max(quiz_score) AS best_score_pct,
    count(*) FILTER (WHERE kind = 'assign') AS submissions,
    count(*) FILTER (WHERE kind = 'assign' AND duedate > 0 AND submitted_unix > duedate) AS late,
    count(*) FILTER (WHERE kind = 'forum') AS posts,
    count(*) FILTER (WHERE kind = 'data') AS entries
FROM all_facts WHERE anon_user IS NOT NULL GROUP BY ALL
