-- uses shared
SELECT course_id, cmid, state, count(*) AS attempts,
    printf('%.1f', 100.0::DOUBLE * count(*) / any_value(total))::DOUBLE AS state_pct
FROM (SELECT *, count(*) OVER (PARTITION BY course_id, cmid) AS total FROM quiz_facts)
GROUP BY course_id, cmid, state
