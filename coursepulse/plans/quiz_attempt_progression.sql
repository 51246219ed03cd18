-- uses shared
SELECT course_id, cmid, attempt_no, count(*) AS attempts, count(score_pct) AS scored,
    round_even(sum(score_pct::DECIMAL(32, 3))::DOUBLE / nullif(count(score_pct), 0) * 100, 0) / 100 AS mean_score_pct
FROM quiz_facts GROUP BY ALL
