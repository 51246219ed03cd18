-- uses shared
, pairs AS (
    SELECT course_id, cmid, duration_minutes AS x, score_pct AS y FROM quiz_facts
    WHERE duration_minutes IS NOT NULL AND score_pct IS NOT NULL
)
SELECT course_id, cmid, count(*) AS n,
    CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
    printf('%.2f', regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0))::DOUBLE AS r,
    min(x) AS x_min, max(x) AS x_max
FROM pairs GROUP BY ALL HAVING count(*) >= 3
