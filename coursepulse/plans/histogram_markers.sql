-- uses shared
, vals AS (
    SELECT 'quiz' AS series, course_id, cmid, score_pct AS v, score_pct::DECIMAL(32, 8) AS d FROM quiz_facts WHERE score_pct IS NOT NULL
    UNION ALL SELECT 'h5p', course_id, cmid, score_pct, score_pct::DECIMAL(32, 8) FROM h5p_facts WHERE score_pct IS NOT NULL
    UNION ALL SELECT 'grade', course_id, cmid, TRY_CAST(grade AS DOUBLE), TRY_CAST(grade AS DECIMAL(32, 8)) FROM assign_facts
        WHERE TRY_CAST(grade AS DOUBLE) >= 0
), agg AS (
    SELECT series, course_id, cmid, sum(d)::DOUBLE / count(*) AS mean, list_sort(list(v)) AS s, max(v) AS vmax,
        count(*) AS nv, count(*) FILTER (WHERE v >= 50) AS npass
    FROM vals GROUP BY ALL
)
SELECT series, course_id, cmid, mean, 0.5 * s[(len(s) + 1) // 2] + 0.5 * s[len(s) // 2 + 1] AS median,
    CASE WHEN series <> 'grade' AND vmax <= 101 THEN 50.0::DOUBLE END AS threshold,
    CASE WHEN series <> 'grade' AND vmax <= 101 THEN 100.0::DOUBLE * npass / nv END AS pass_pct
FROM agg
